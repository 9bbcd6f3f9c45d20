"""Sources and sinks: declared raw schemas, raw readers, Parquet tables, Avro shards."""
