"""Structured Streaming ingest of the hourly export feed.

Export batches land as Parquet files in a folder.  A file stream reads them
(``maxFilesPerTrigger`` bounds a micro-batch) and ``foreachBatch`` writes each
micro-batch into stored logs partitioned by ``batch_id`` with dynamic
partition overwrite.  Spark logs a batch's input files in the checkpoint
before running it and re-runs an unfinished batch with the same id and the
same files after a restart, so a re-run replaces its own partition: no row
is lost or stored twice.

Two consumers read the feed, each with its own checkpoint:

* ``ingest``: valid rows go to the version log, invalid rows (no rental id,
  no start time, negative duration) to the quarantine table with a reason;
* ``departures``: rows exported more than 48 hours after they started, or
  without start time or rental id, go to a side table; the rest to the
  departure log.

Current state is derived from a log by a grouped ``max_by`` per rental id
(latest export wins), so results do not depend on batch boundaries, replays
or the order in which batches were read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from pedalflow.operators import feed as feed_ops
from pedalflow.operators import staging
from pedalflow.sources import schemas
from pedalflow.sources.tables import path_exists, replace_partitions

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamStore:
    """Folders of one stream consumer: its checkpoint and its output logs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def feed_stream(
    spark: SparkSession, landing: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the export files in ``landing`` with the declared feed schema."""
    reader = spark.readStream.schema(schemas.FEED).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _write_batch(df: DataFrame, batch_id: int, lanes: dict[str, F.Column], store: StreamStore) -> None:
    tagged = df.withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
    try:
        for name, cond in lanes.items():
            replace_partitions(tagged.where(cond), store.table(name), [BATCH])
    finally:
        tagged.unpersist()


def _run(stream: DataFrame, lanes: dict[str, F.Column], store: StreamStore, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: _write_batch(df, batch_id, lanes, store)
    ).option("checkpointLocation", store.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to read everything, then release it.

    ``stop`` after termination makes sure the query is deregistered before the
    same checkpoint is used again.
    """
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_ingest(stream: DataFrame, store: StreamStore, available_now: bool = True) -> StreamingQuery:
    """Quarantine invalid feed rows and log the valid ones, per micro-batch."""
    with_reason = stream.withColumn("reason", feed_ops.quarantine_reason())
    lanes = {
        "versions": F.col("reason").isNull(),
        "quarantine": F.col("reason").isNotNull(),
    }
    return _run(with_reason, lanes, store, available_now)


def start_departures(stream: DataFrame, store: StreamStore, available_now: bool = True) -> StreamingQuery:
    """Set aside late rows and rows without start or id; log the rest."""
    aside = F.coalesce(feed_ops.departure_side_output(), F.lit(True))
    lanes = {"departures": ~aside, "late_side": aside}
    return _run(stream, lanes, store, available_now)


def _log(spark: SparkSession, store: StreamStore, name: str, schema: StructType = schemas.FEED) -> DataFrame:
    """A stream log as written so far; empty before the first batch."""
    path = store.table(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_versions(spark: SparkSession, store: StreamStore) -> DataFrame:
    """Latest valid version of every rental read so far."""
    latest = feed_ops.latest_versions(_log(spark, store, "versions"))
    rest = [c for c in feed_ops.FEED_COLUMNS if c not in ("exported_at", "rental_id")]
    return latest.select("rental_id", "exported_at", *rest)


def quarantine(spark: SparkSession, store: StreamStore) -> DataFrame:
    """Every rejected feed row read so far, with its reason."""
    schema = StructType([StructField("reason", StringType()), *schemas.FEED.fields])
    return _log(spark, store, "quarantine", schema).select("reason", *feed_ops.FEED_COLUMNS)


def late_side_output(spark: SparkSession, store: StreamStore) -> DataFrame:
    """Rows the departure stream set aside."""
    return _log(spark, store, "late_side")


def hourly_departures(spark: SparkSession, store: StreamStore, stg_stations: DataFrame) -> DataFrame:
    """Distinct rentals departing per resolved start station and start hour.

    Each rental counts once, in the group of its latest non-late row; the
    station is resolved from id or name against the registry exactly as in
    staging.  A NULL station is its own group.
    """
    latest = feed_ops.latest_versions(_log(spark, store, "departures"))
    resolved = staging.resolve_stations(latest.select(*schemas.RAW_TRIP_COLUMNS), stg_stations)
    return (
        resolved.select(
            F.col("start_id_staged").alias("start_station_id"),
            F.date_trunc("hour", F.timestamp_micros("start_date")).alias("hour_start"),
            "rental_id",
        )
        .groupBy("start_station_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
