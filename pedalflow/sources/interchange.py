"""Sharded Avro interchange files.

The raw tables travel between systems as Avro shards: self-describing,
row-oriented, one folder per table.  The Avro source ships with Spark but is
registered under its class name in this build, so it is named that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def export_table(df: DataFrame, path: str, shards: int | None = None) -> None:
    """Write ``df`` whole as Avro shards into ``path``, replacing its contents.

    ``shards`` fixes the number of files; by default each input partition
    becomes one shard, so no shuffle is added.
    """
    out = df.repartition(shards) if shards else df
    out.write.format(AVRO).mode("overwrite").save(path)


def load_export(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every Avro shard of ``path``, optionally with a declared schema."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def shard_count(spark: SparkSession, path: str) -> int:
    """Number of Avro data files in an export folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(folder) if st.getPath().getName().endswith(".avro"))


def remove_export(spark: SparkSession, path: str) -> None:
    """Delete an export folder that this run wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
