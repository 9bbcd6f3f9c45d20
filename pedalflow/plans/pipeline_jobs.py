"""Jobs of the data-quality suites, the refresh pipeline and the export feed.

Each job takes ``(spark, data_dir)`` like the report jobs.  Jobs that store
tables use their own folder under the warehouse root of ``data_dir``, so runs
of different jobs never overwrite each other's tables.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import feed, quality, staging, star
from pedalflow.plans import refresh
from pedalflow.plans.dashboard_tables import Choices, write_dashboard
from pedalflow.plans.inputs import Inputs
from pedalflow.sources import raw
from pedalflow.sources.tables import file_version, warehouse_root
from pedalflow.streaming import feed_stream

# Tolerances of the raw not-null report: station ids may be missing in up to 2% of rows.
RAW_NOT_NULL_MOSTLY = {"start_station_id": 0.98, "end_station_id": 0.98}
# Range check of raw durations in seconds, and its tolerance.
DURATION_RANGE = (0, 86400)
DURATION_MOSTLY = 0.995
# Run id of the ad-hoc run that ``validation_history`` stores; rerunning replaces that run.
ADHOC_RUN = "adhoc"


def _layout(spark: SparkSession, data_dir: str, job: str) -> refresh.Layout:
    return refresh.Layout(os.path.join(warehouse_root(spark, data_dir), job))


def _new_run_id() -> str:
    """An id of its own for each unscheduled run, so the history keeps them all."""
    return f"{ADHOC_RUN}-{uuid4().hex}"


# --- data quality ----------------------------------------------------------------


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null check of every raw trip column; station ids tolerate 2% NULLs."""
    return quality.not_null_report(Inputs(spark, data_dir).raw_trips, RAW_NOT_NULL_MOSTLY)


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw durations within [0, 86400] s for 99.5% of non-NULL rows."""
    lo, hi = DURATION_RANGE
    return quality.between_report(Inputs(spark, data_dir).raw_trips, "duration", lo, hi, DURATION_MOSTLY)


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start station ids of raw and of staged trips against the registry ids."""
    inp = Inputs(spark, data_dir)
    keys = staging.valid_station_keys(inp.stg_stations)
    raw_rep = quality.in_set_report(inp.raw_trips, "start_station_id", keys, "station_id")
    stg_rep = quality.in_set_report(inp.stg_trips, "start_station_id", keys, "station_id")
    return raw_rep.select(F.lit("raw").alias("relation"), "*").unionByName(
        stg_rep.select(F.lit("staged").alias("relation"), "*")
    )


def duplicate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rental ids occurring more than once, with their number of distinct versions."""
    return quality.duplicate_keys(Inputs(spark, data_dir).raw_trips, "rental_id")


def unexpected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 smallest failing values of the raw duration and start-id checks."""
    inp = Inputs(spark, data_dir)
    lo, hi = DURATION_RANGE
    d = F.col("duration")
    bad_duration = inp.raw_trips.where(d.isNotNull() & ((d < lo) | (d > hi))).select(d.alias("value"))
    keys = staging.valid_station_keys(inp.stg_stations)
    bad_ids = (
        inp.raw_trips.where(F.col("start_station_id").isNotNull())
        .join(keys, F.col("start_station_id") == F.col("station_id"), "left_anti")
        .select(F.col("start_station_id").alias("value"))
    )
    return quality.unexpected_sample(bad_duration, quality.BETWEEN).unionByName(
        quality.unexpected_sample(bad_ids, quality.IN_SET)
    )


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of the raw suite (on raw trips) and the staging suite (on staged trips)."""
    inp = Inputs(spark, data_dir)
    raw_res = refresh.run_suite(inp.raw_trips, inp.checks, quality.RAW_SUITE)
    stg_res = refresh.run_suite(inp.stg_trips, inp.checks, quality.STAGING_SUITE)
    cols = [
        "check_id",
        "suite",
        "expectation_type",
        "column",
        "element_count",
        "missing_count",
        "missing_percent",
        "unexpected_count",
        "unexpected_percent",
        "success",
    ]
    return raw_res.select(*cols).unionByName(stg_res.select(*cols))


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per suite: checks evaluated, passed, failed and overall success."""
    return quality.suite_summary(validate_suite(spark, data_dir))


# Relations named by the model tests; a name missing here has no model.
def _model_relations(inp: Inputs) -> dict[str, DataFrame]:
    return {
        "stg_trips": inp.stg_trips,
        "stg_stations": inp.stg_stations,
        "fact_trips": inp.fact,
        "dim_stations": inp.dim_stations,
        "dim_dates": star.dim_dates(inp.stg_trips),
    }


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared not-null and unique tests on the staged and star relations."""
    inp = Inputs(spark, data_dir)
    relations = _model_relations(inp)
    tests = (
        inp.checks.where(F.col("suite") == quality.MODEL_TESTS)
        .select("check_id", "table_name", "column_name", "expectation_type")
        .orderBy("check_id")
        .collect()
    )
    meta = spark.createDataFrame(
        [(cid, table, column, test) for cid, table, column, test in tests],
        "check_id long, table_name string, column string, test string",
    )
    # All tests of one relation are evaluated together, from one scan of it.
    by_table: dict[str, list[tuple[int, str, str]]] = {}
    for check_id, table, column, test in tests:
        if table in relations:
            by_table.setdefault(table, []).append((check_id, test, column))
    failures = spark.createDataFrame([], "check_id long, failures long")
    for table, table_tests in by_table.items():
        failures = failures.unionByName(quality.relation_test_failures(relations[table], table_tests))
    # Tests naming a relation that has no model get a NULL count.
    out = meta.join(failures, "check_id", "left").select("check_id", "table_name", "column", "test", "failures")
    status = (
        F.when(F.col("failures").isNull(), "missing_model").when(F.col("failures") == 0, "pass").otherwise("fail")
    )
    return out.withColumn("status", status)


def station_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of NULL, unknown, repaired and unresolved station ids per role."""
    return quality.station_repair_summary(Inputs(spark, data_dir).resolved)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw suite on the raw trips, stored in the validation history; blocks nothing."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "quality_runs")
    return refresh.raw_quality_report(inp.raw_trips, inp.checks, layout.history, _new_run_id())


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging suite on the staged trips and the gate decision, stored in the history."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "quality_runs")
    return refresh.staging_quality_gate(inp.stg_trips, inp.checks, layout.history, _new_run_id()).results


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History after one ad-hoc run of both suites (a rerun replaces, never duplicates)."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "history_runs")
    refresh.raw_quality_report(inp.raw_trips, inp.checks, layout.history, ADHOC_RUN)
    refresh.staging_quality_gate(inp.stg_trips, inp.checks, layout.history, ADHOC_RUN)
    return refresh.read_history(spark, layout.history)


# --- refresh pipeline ----------------------------------------------------------------


def _load_raw(spark: SparkSession, data_dir: str, layout: refresh.Layout) -> DataFrame:
    return refresh.raw_load(spark, raw.table_file(data_dir, raw.TRIPS), raw.table_file(data_dir, raw.STATIONS), layout)


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip and station exports of ``data_dir`` into the raw tables."""
    return _load_raw(spark, data_dir, _layout(spark, data_dir, "load"))


def export_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both raw tables as Avro shards and count the rows read back."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "export")
    return refresh.export_raw_tables(
        spark, {raw.TRIPS: inp.raw_trips, raw.STATIONS: inp.raw_stations}, layout
    )


def raw_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source tables into the raw tables through Avro shards."""
    inp = Inputs(spark, data_dir)
    return refresh.raw_transfer({raw.TRIPS: inp.raw_trips, raw.STATIONS: inp.raw_stations}, _layout(spark, data_dir, "transfer"))


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables and write the station and date dimensions and the trip fact."""
    inp = Inputs(spark, data_dir)
    return refresh.star_build(inp.raw_trips, inp.raw_stations, _layout(spark, data_dir, "star_build"))


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star once, then the eleven analytics tables from the stored star."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "analytics_refresh")
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    return refresh.analytics_refresh(spark, layout)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly refresh over the exports in ``data_dir``."""
    inp = Inputs(spark, data_dir)
    return refresh.scheduled_refresh(
        spark,
        raw.table_file(data_dir, raw.TRIPS),
        raw.table_file(data_dir, raw.STATIONS),
        inp.checks,
        _layout(spark, data_dir, "scheduled"),
    )


def refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables, refresh them again with the feed merged in, and undo the second refresh."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, f"rollback-{uuid4().hex}")
    refresh.refresh_tables(inp.raw_trips, inp.raw_stations, inp.checks, layout, "first")
    good = layout.store(spark).latest()
    refresh.refresh_tables(feed.merge_feed(inp.raw_trips, inp.feed), inp.raw_stations, inp.checks, layout, "second")
    return refresh.undo_refresh(spark, layout, good)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    hour: int = 8,
    year_month: int | None = None,
    year: int | None = None,
    n_stations: int = 10,
    n_areas: int = 5,
) -> DataFrame:
    """Build the analytics tables, then the dashboard's tables for the user's choices.

    ``year_month`` is a number such as 202408; without it and ``year`` the
    latest twelve months and all years are shown.
    """
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "dashboard")
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    refresh.analytics_refresh(spark, layout)
    return write_dashboard(layout.store(spark), Choices(hour, year_month, year, n_stations, n_areas))


# --- export feed ------------------------------------------------------------------------


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the raw trips, merge the feed, and list the rows that changed in each table."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "incremental")
    _load_raw(spark, data_dir, layout)
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    refresh.analytics_refresh(spark, layout)
    return refresh.incremental_refresh(spark, inp.feed, inp.checks, layout, _new_run_id())


def incremental_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with the feed upserted by rental id, newest export winning, as stored after the merge."""
    layout = _layout(spark, data_dir, "merge")
    _load_raw(spark, data_dir, layout)
    draft = layout.store(spark).draft()
    refresh.merge_trips(draft, Inputs(spark, data_dir).feed)
    draft.publish()
    return draft.read(raw.TRIPS)


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields the feed's latest versions change, per rental id."""
    inp = Inputs(spark, data_dir)
    return feed.feed_corrections(inp.raw_trips, inp.feed)


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily summaries after the feed merge, of which only the months that it touched are written anew."""
    inp = Inputs(spark, data_dir)
    layout = _layout(spark, data_dir, "daily")
    _load_raw(spark, data_dir, layout)
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    draft = layout.store(spark).draft()
    refresh.build_daily(draft)
    months = refresh.merge_trips(draft, inp.feed)
    refresh.merge_star(draft, months)
    if months:
        refresh.build_daily(draft, months)
    draft.publish()
    return draft.read("daily_summaries")


def _feed_consumer(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, feed_stream.StreamStore]:
    """The feed as a stream, with the store of one consumer.

    A folder of part files is streamed file by file, and new parts are read on
    the next run.  A feed in a single file is published anew as a whole, so each
    version of the file gets a store of its own and is read from the start.
    """
    path = raw.table_file(data_dir, raw.FEED)
    version = file_version(spark, path)
    store = feed_stream.StreamStore(os.path.join(warehouse_root(spark, data_dir), "stream", name, version or "parts"))
    if version is None:
        return feed_stream.feed_stream(spark, path), store
    return feed_stream.feed_stream(spark, data_dir, file_pattern=os.path.basename(path)), store


def _ingest(spark: SparkSession, data_dir: str) -> feed_stream.StreamStore:
    stream, store = _feed_consumer(spark, data_dir, "ingest")
    feed_stream.drain(feed_stream.start_ingest(stream, store))
    return store


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, quarantine invalid rows, and return the latest valid version per rental."""
    Inputs(spark, data_dir)
    return feed_stream.current_versions(spark, _ingest(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the stream validation rejected, with the reason."""
    Inputs(spark, data_dir)
    return feed_stream.quarantine(spark, _ingest(spark, data_dir))


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rentals and mean minutes per start date from the streamed feed."""
    Inputs(spark, data_dir)
    return feed.daily_feed_summaries(feed_stream.current_versions(spark, _ingest(spark, data_dir)))


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals departing per station and hour from the streamed feed, late rows set aside."""
    inp = Inputs(spark, data_dir)
    stream, store = _feed_consumer(spark, data_dir, "departures")
    feed_stream.drain(feed_stream.start_departures(stream, store))
    return feed_stream.hourly_departures(spark, store, inp.stg_stations)
