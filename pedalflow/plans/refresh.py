"""The refresh pipeline: load, raw report, star build, staging gate, analytics.

A warehouse holds the tables in one store (see ``sources.store``): two raw tables,
three of the star, eleven for analytics, and a few small ones that others are made
from.  A run changes them all at once when it ends, so a run that stops part way
changes none, and starting it again gives the same tables as one clean run.  The
validation history lies beside the store, partitioned by suite and run_id, and
keeps every run.

Trips and routes are cut into parts by start month, smaller tables by start year.
:func:`incremental_refresh` merges the export feed and rewrites only the months
that it touches.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from pedalflow.operators import feed, marts, quality, staging, star
from pedalflow.operators.joins import with_keys, without_keys
from pedalflow.plans.together import together
from pedalflow.sources import interchange, schemas
from pedalflow.sources.store import PART, Draft, Store
from pedalflow.sources.tables import replace_partitions

RAW_TABLES = ("cycle_hire_raw", "cycle_stations_raw")
STAR_TABLES = ("dim_stations", "dim_dates", "fact_trips")
ANALYTICS_TABLES = (
    "daily_summaries",
    "weekly_summaries",
    "monthly_summaries",
    "hourly_counts",
    "top_stations",
    "route_popularity",
    "trip_duration_histogram",
    "duration_band",
    "return_to_origin",
    "station_demand_supply_gap",
    "station_static",
)
#: Tables that follow from the trips, in the order of the report on a merge.
TRIP_TABLES = ("cycle_hire_raw", "dim_dates", "fact_trips", *ANALYTICS_TABLES[:-1])
#: Feed rows that no rental can be found for.
SET_ASIDE = "feed_rows_without_id"
#: Note of the store: the trip files of each month that the analytics tables were made from.
COUNTED = "counted_trips"

COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
RUN_TABLES = StructType(
    [
        StructField("table_name", StringType()),
        StructField("written", BooleanType()),
        StructField("row_count", LongType()),
    ]
)
HISTORY = StructType(
    [
        StructField("run_id", StringType()),
        StructField("suite", StringType()),
        StructField("check_id", LongType()),
        StructField("expectation_type", StringType()),
        StructField("column", StringType()),
        StructField("element_count", LongType()),
        StructField("missing_count", LongType()),
        StructField("unexpected_count", LongType()),
        StructField("success", BooleanType()),
    ]
)
HISTORY_COLUMNS = HISTORY.names


@dataclass(frozen=True)
class Layout:
    """Folders under one warehouse root."""

    root: str

    def store(self, spark: SparkSession) -> Store:
        return Store(spark, os.path.join(self.root, "tables"))

    def export(self, name: str) -> str:
        return os.path.join(self.root, "export", name)

    @property
    def history(self) -> str:
        return os.path.join(self.root, "quality", "validation_history")


def hourly_run_id(now: dt.datetime | None = None) -> str:
    """Run id of the hourly schedule slot: a restart within the hour reuses it."""
    t = now or dt.datetime.now(dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H")


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS)


def _row_counts(draft: Draft, names: Iterable[str]) -> list[int | None]:
    """Rows of each table; None for one that doesn't exist."""
    return together(*[lambda name=name: draft.read(name).count() if name in draft else None for name in names])


# --- load and export ---------------------------------------------------------


def load_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read an export with its declared schema: extra columns ignored, missing ones NULL."""
    if fmt == "avro":
        return interchange.load_export(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def _month(date: Column | str) -> Column:
    """Name of the part that trips with a start date belong to."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(d.isNull(), "none").otherwise(F.format_string("%04d-%02d", F.year(d), F.month(d))).alias(PART)


def _by_year(rows: DataFrame) -> DataFrame:
    """Tables whose size depends on the calendar, not on the number of trips, are cut by start year."""
    year = F.col("year") if "year" in rows.columns else F.year("date")
    return rows.select("*", F.when(year.isNull(), "none").otherwise(F.format_string("%04d", year)).alias(PART))


def _raw_parts(trips: DataFrame) -> DataFrame:
    return trips.select(*schemas.RAW_TRIP_COLUMNS, _month(F.to_date(F.timestamp_micros("start_date"))))


def _fact_parts(fact: DataFrame) -> DataFrame:
    return fact.select(*star.FACT_COLUMNS, _month("trip_start"))


def _load(draft: Draft, trips: DataFrame, stations: DataFrame) -> None:
    draft.replace(RAW_TABLES[0], _raw_parts(trips), shuffle=False)
    draft.replace(RAW_TABLES[1], stations)


def raw_load(
    spark: SparkSession, trips_export: str, stations_export: str, layout: Layout, fmt: str = "parquet"
) -> DataFrame:
    """Replace both raw tables whole with the exports, byte for byte.

    No row is dropped, repaired or deduplicated.  Returns one row per raw
    table with its stored row count.
    """
    draft = layout.store(spark).draft()
    _load(
        draft,
        load_export(spark, trips_export, schemas.RAW_TRIPS, fmt),
        load_export(spark, stations_export, schemas.RAW_STATIONS, fmt),
    )
    draft.publish()
    return _counts(spark, list(zip(RAW_TABLES, _row_counts(draft, RAW_TABLES))))


def export_raw_tables(spark: SparkSession, tables: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """Write each table whole as Avro shards into its own folder and read it back.

    Returns table_name, shard_count and the row count read back from the folder.
    """
    rows = []
    for name, df in tables.items():
        path = layout.export(name)
        interchange.export_table(df, path)
        back = interchange.load_export(spark, path, df.schema)
        rows.append((name, interchange.shard_count(spark, path), back.count()))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("shard_count", LongType()),
            StructField("row_count", LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def raw_transfer(sources: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """Copy tables into the raw tables through Avro shards: extract and load as one job.

    Each run exports to folders of its own, so shards that an earlier run left
    behind are never loaded, and a half-finished export is never mistaken for a
    whole one.  The schema comes from the shards.  The staged files are removed
    once the tables are in place.  Returns for each table the rows of the source
    and of the target.
    """
    spark = next(iter(sources.values())).sparkSession
    run, draft = uuid4().hex, layout.store(spark).draft()
    staged = {name: os.path.join(layout.export(name), run) for name in sources}
    for name, source in sources.items():
        interchange.export_table(source, staged[name])
        loaded = interchange.load_export(spark, staged[name])
        draft.replace(name, _raw_parts(loaded) if name == RAW_TABLES[0] else loaded, shuffle=False)
    draft.publish()
    for folder in staged.values():
        interchange.remove_export(spark, folder)
    rows = zip(sources, together(*[source.count for source in sources.values()]), _row_counts(draft, sources))
    return spark.createDataFrame(list(rows), "table_name string, source_rows long, loaded_rows long")


# --- star ------------------------------------------------------------------------


def _years(months: set[str] | None) -> set[str] | None:
    return None if months is None else {month.rpartition("-")[0] or month for month in months}


def _renew(draft: Draft, name: str, rows: DataFrame, months: set[str] | None) -> DataFrame:
    """Write the rows of some start months (None: all) into a table cut by year; returns the years written, whole."""
    if months is not None:
        old = draft.read(name, _years(months))
        month = _month("date" if "date" in rows.columns else F.make_date("year", "month", F.lit(1)))
        rows = rows.unionByName(old.where(~month.isin(*months)))
    return draft.replace(name, _by_year(rows), _years(months))


def _build_dates(draft: Draft, months: set[str] | None = None) -> None:
    """The date dimension, from the dates on which the trips of each start month start and end."""
    fact = draft.read("fact_trips", months)
    start = F.trunc("trip_start", "month").alias("date")
    used = fact.select(start, F.explode(F.array("trip_start", "trip_end")).alias("used")).distinct()
    _renew(draft, "trip_dates", used, months)
    draft.replace("dim_dates", star.calendar(draft.read("trip_dates").select(F.col("used").alias("date")).distinct()))


def _build_star(draft: Draft, raw_trips: DataFrame, raw_stations: DataFrame) -> None:
    stg_stations = staging.stage_stations(raw_stations)
    draft.replace("dim_stations", star.dim_stations(stg_stations))
    draft.replace("fact_trips", _fact_parts(star.build_fact(raw_trips, stg_stations)), shuffle=False)
    _build_dates(draft)


def star_build(raw_trips: DataFrame, raw_stations: DataFrame, layout: Layout) -> DataFrame:
    """Stage (unstored) and write the station dimension, date dimension and trip fact."""
    draft = layout.store(raw_trips.sparkSession).draft()
    _build_star(draft, raw_trips, raw_stations)
    draft.publish()
    return _counts(raw_trips.sparkSession, list(zip(STAR_TABLES, _row_counts(draft, STAR_TABLES))))


# --- analytics ---------------------------------------------------------------------


def build_daily(draft: Draft, months: set[str] | None = None) -> DataFrame:
    """Write the daily summaries of all or some start months; returns the hourly partial that they roll up from."""
    valid = marts.valid_trips(draft.read("fact_trips", months))
    hours = _renew(draft, "start_hour_rollup", marts.start_hour_rollup(valid), months)
    draft.replace("daily_summaries", _by_year(marts.daily_summaries(valid, hours)), _years(months))
    return hours


def _build_analytics(draft: Draft, months: set[str] | None = None) -> None:
    """Write the analytics tables from the stored star: all of them, or what depends on trips of some start months.

    The trips are scanned four times, not eleven: the five calendar tables roll
    up from one stored per-(date, hour) partial, the histogram and the bands
    from one stored per-(month, hour, minute, band) partial, and the
    demand-supply table is derived from the stored station-month table.  The
    partials hold integer counts and sums only, so every table is exactly what
    a direct aggregation of the trips gives.
    """
    stations = draft.read("dim_stations")
    valid = marts.valid_trips(draft.read("fact_trips", months))
    hours = build_daily(draft, months)
    durations = _renew(draft, "duration_rollup", marts.duration_rollup(valid), months)
    top = _renew(draft, "top_stations", marts.top_stations(valid, stations), months)
    rolled_up = {
        "weekly_summaries": marts.weekly_summaries(valid, hours),
        "monthly_summaries": marts.monthly_summaries(valid, hours),
        "hourly_counts": marts.hourly_counts(valid, hours),
        "return_to_origin": marts.return_to_origin(valid, hours),
        "trip_duration_histogram": marts.trip_duration_histogram(valid, durations),
        "duration_band": marts.duration_band(valid, durations),
        "station_demand_supply_gap": marts.gap_from_top_stations(top),
    }
    if months is None:
        draft.replace("station_static", marts.station_static(stations))
    together(
        lambda: _build_routes(draft, months),
        *[partial(draft.replace, name, _by_year(rows), _years(months)) for name, rows in rolled_up.items()],
    )
    draft.now.notes[COUNTED] = dict(draft.parts("fact_trips"))


def _calendar_order(month: str) -> tuple[int, int]:
    year, _, number = month.rpartition("-")
    return int(year), int(number)


def _build_routes(draft: Draft, months: set[str] | None) -> None:
    """Routes of the latest twelve months.  The first of these starts on a day, so it changes with the latest date."""
    dated = sorted((month for month in draft.parts("fact_trips") if month != "none"), key=_calendar_order)
    latest = draft.read("fact_trips", dated[-1:]).select(F.unix_date(F.max("trip_start"))).first()[0]
    until = F.date_from_unix_date(F.lit(latest))
    since = draft.store.spark.range(1).select(_month(F.add_months(until, -marts.ROUTE_MONTHS))).first()[0]
    window = {month for month in dated if _calendar_order(month) >= _calendar_order(since)}
    stored = set(draft.parts("route_popularity"))
    renewed = window
    if months is not None and stored:
        first_before = min(stored, key=_calendar_order)
        renewed = {month for month in window if month in months or month not in stored or month in (since, first_before)}
    routes = marts.route_popularity(draft.read("fact_trips", renewed), latest=until)
    of_month = F.format_string("%04d-%02d", "year", "month").alias(PART)
    draft.replace("route_popularity", routes.select("*", of_month), renewed | (stored - window))


def analytics_refresh(spark: SparkSession, layout: Layout) -> DataFrame:
    """Replace the eleven analytics tables from the stored trip fact and station dimension."""
    draft = layout.store(spark).draft()
    _build_analytics(draft)
    draft.publish()
    return _counts(spark, list(zip(ANALYTICS_TABLES, _row_counts(draft, ANALYTICS_TABLES))))


# --- quality -------------------------------------------------------------------------


def run_suite(table: DataFrame, checks: DataFrame, suite: str) -> DataFrame:
    """Evaluate the checks of ``suite`` from the definition table on ``table``."""
    return quality.evaluate_checks(
        table, quality.suite_checks(checks, suite), quality.suite_value_sets(checks, suite)
    )


def append_history(results: DataFrame, run_id: str, path: str) -> None:
    """Append one run's results to the history; rewriting a run id replaces that run."""
    tagged = results.select(F.lit(run_id).alias("run_id"), *[F.col(f.name).cast(f.dataType) for f in HISTORY.fields[1:]])
    replace_partitions(tagged, path, ["suite", "run_id"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored result.  Run ids are text, also those that look like numbers."""
    return spark.read.schema(HISTORY).parquet(path).select(*HISTORY_COLUMNS)


def raw_quality_report(raw_trips: DataFrame, checks: DataFrame, history: str | None, run_id: str) -> DataFrame:
    """Raw-trip suite, one row per check; stored in the history and never blocking."""
    results = run_suite(raw_trips, checks, quality.RAW_SUITE)
    if history:
        append_history(results, run_id, history)
        results = read_history(raw_trips.sparkSession, history).where(
            (F.col("run_id") == run_id) & (F.col("suite") == quality.RAW_SUITE)
        )
        results = results.withColumn(
            "unexpected_percent",
            F.try_divide(
                100.0 * F.col("unexpected_count"),
                F.when(F.col("expectation_type") == quality.NOT_NULL, F.col("element_count")).otherwise(
                    F.col("element_count") - F.col("missing_count")
                ),
            ),
        )
    return results.select(
        "check_id",
        "expectation_type",
        "column",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )


@dataclass(frozen=True)
class GateResult:
    results: DataFrame
    is_open: bool


def staging_quality_gate(stg_trips: DataFrame, checks: DataFrame, history: str | None, run_id: str) -> GateResult:
    """Staging suite on staged trips; the gate is open when every check passes.

    The suite runs once: its results are written to the history and the gate
    decision is read from the stored rows, so the decision and the record agree.
    """
    spark = stg_trips.sparkSession
    results = run_suite(stg_trips, checks, quality.STAGING_SUITE)
    if history:
        append_history(results, run_id, history)
        results = read_history(spark, history).where(
            (F.col("run_id") == run_id) & (F.col("suite") == quality.STAGING_SUITE)
        )
    is_open = bool(results.agg(F.coalesce(F.bool_and("success"), F.lit(True))).first()[0])
    out = results.select(
        "check_id",
        "expectation_type",
        "column",
        "element_count",
        "missing_count",
        "unexpected_count",
        "success",
        F.lit(is_open).alias("gate_open"),
    )
    return GateResult(out, is_open)


# --- the scheduled run ---------------------------------------------------------------


def refresh_tables(
    raw_trips: DataFrame, raw_stations: DataFrame, checks: DataFrame, layout: Layout, run_id: str | None = None
) -> DataFrame:
    """Replace all tables from the given trips and stations.

    Order: load both raw tables, report raw quality (stored, never gating),
    build the star, run the staging gate, and only when it is open build the
    analytics tables.  With the gate closed these keep their previous contents.
    All tables change at once at the end.  Returns one row per table the run is
    responsible for: whether this run wrote it and its row count afterwards.
    """
    spark, rid = raw_trips.sparkSession, run_id or hourly_run_id()
    draft = layout.store(spark).draft()
    _load(draft, raw_trips, raw_stations)
    trips, stations = map(draft.read, RAW_TABLES)
    raw_quality_report(trips, checks, layout.history, rid)
    _build_star(draft, trips, stations)
    gate = staging_quality_gate(staging.stage_trips(trips, staging.stage_stations(stations)), checks, layout.history, rid)
    if gate.is_open:
        _build_analytics(draft)
    draft.publish()
    names = (*RAW_TABLES, *STAR_TABLES, *ANALYTICS_TABLES)
    written = [gate.is_open or name not in ANALYTICS_TABLES for name in names]
    return spark.createDataFrame(list(zip(names, written, _row_counts(draft, names))), RUN_TABLES)


def scheduled_refresh(
    spark: SparkSession,
    trips_export: str,
    stations_export: str,
    checks: DataFrame,
    layout: Layout,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The hourly refresh from the exported files as one call; see :func:`refresh_tables`."""
    trips = load_export(spark, trips_export, schemas.RAW_TRIPS, fmt)
    stations = load_export(spark, stations_export, schemas.RAW_STATIONS, fmt)
    return refresh_tables(trips, stations, checks, layout, run_id)


def undo_refresh(spark: SparkSession, layout: Layout, version: int) -> DataFrame:
    """Bring all tables back to an earlier version of the store.

    Returns the rows of each table before and after; None where it doesn't
    exist.  The validation history keeps the runs that were undone.
    """
    store, names = layout.store(spark), (*RAW_TABLES, *STAR_TABLES, *ANALYTICS_TABLES)
    undone = _row_counts(store.draft(), names)
    store.restore(version)
    rows = list(zip(names, undone, _row_counts(store.draft(), names)))
    return spark.createDataFrame(rows, "table_name string, undone_row_count long, row_count long")


# --- merging the export feed --------------------------------------------------------


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which the two frames hold different numbers; ``times`` is how many more the new one has."""
    signed = old.withColumn("times", F.lit(-1)).unionByName(new.withColumn("times", F.lit(1)))
    return signed.groupBy(*old.columns).agg(F.sum("times").alias("times")).where("times <> 0")


def _removed_and_added(changes: DataFrame) -> tuple[int, int]:
    sums = changes.agg(F.sum(F.greatest(-F.col("times"), F.lit(0))), F.sum(F.greatest("times", F.lit(0)))).first()
    return sums[0] or 0, sums[1] or 0


def _compare(draft: Draft, name: str) -> tuple[int, int]:
    """How many rows a draft took from a table and added to it, read from the parts that it wrote.

    Of the trips, only those of changed rentals can differ.
    """
    parts = draft.changed_parts(name)
    if not parts:
        return 0, 0
    if name == RAW_TABLES[0]:
        return _removed_and_added(draft.read("changed_rentals"))
    new = draft.read(name, parts)
    old = draft.store.read(name, draft.before, parts) if name in draft.before.tables else new.limit(0)
    if name == "fact_trips":
        changed = draft.read("changed_rentals").select("rental_id").distinct()
        old, new = (_digests(with_keys(trips, changed, "rental_id")) for trips in (old, new))
    return _removed_and_added(_changes(old, new))


def _digests(trips: DataFrame) -> DataFrame:
    """Rental id and a hash of each row; hashing skips nulls, so where they stand is hashed too."""
    nulls = [F.col(c).isNull() for c in trips.columns]
    return trips.where(F.col("rental_id").isNotNull()).select("rental_id", F.xxhash64(*trips.columns, *nulls).alias("digest"))


def merge_trips(draft: Draft, exports: DataFrame) -> set[str]:
    """Merge the export feed into the stored raw trips, newest export first; returns the start months that it changed.

    Rentals that the feed brings unchanged are left alone, so a feed that was
    merged before changes nothing.  Feed rows without a rental id are set aside
    in a table of their own.  ``rental_versions`` and ``changed_rentals`` keep
    what this merge brought.
    """
    trips = draft.read(RAW_TABLES[0])
    draft.replace(SET_ASIDE, exports.where(F.col("rental_id").isNull()))
    versions = draft.replace(
        "rental_versions", feed.latest_versions(exports.select(*feed.FEED_COLUMNS)).select(*schemas.RAW_TRIP_COLUMNS)
    )
    known = with_keys(trips, versions.select("rental_id"), "rental_id")
    month = _month(F.to_date(F.timestamp_micros("start_date"))).alias("month")
    changed = draft.replace("changed_rentals", _changes(known, versions).select("rental_id", month, "times"))
    months = {row[0] for row in changed.select("month").distinct().collect()}  # bounded by the calendar
    _replace_rentals(draft, RAW_TABLES[0], _raw_parts, months)
    return months


def _replace_rentals(draft: Draft, name: str, parted: Callable[[DataFrame], DataFrame], months: set[str]) -> None:
    """In the given months, put the current version of each changed rental in place of all its rows."""
    if not months:
        return
    changed = draft.read("changed_rentals").select("rental_id").distinct()
    kept = without_keys(draft.read(name, months), changed, "rental_id")
    current = draft.read("rental_versions").join(changed, "rental_id", "left_semi").select(*schemas.RAW_TRIP_COLUMNS)
    if name == "fact_trips":
        current = star.build_fact(current, staging.stage_stations(draft.read(RAW_TABLES[1])))
    current = parted(current).where(F.col(PART).isin(*months))
    draft.replace(name, parted(kept).unionByName(current), months, shuffle=False)


def merge_star(draft: Draft, months: set[str]) -> None:
    """Carry merged rentals over to the trip fact and the date dimension."""
    if months:
        _replace_rentals(draft, "fact_trips", _fact_parts, months)
        _build_dates(draft, months)


def incremental_refresh(
    spark: SparkSession, exports: DataFrame, checks: DataFrame, layout: Layout, run_id: str | None = None
) -> DataFrame:
    """Merge the export feed into the stored trips and bring the star and the analytics tables up to date.

    Only start months with changed rentals are written; the others keep their
    files.  Analytics tables follow when the staging gate is open over the merged
    trips.  Months that changed while it was closed are made up for later.  All
    tables change at once at the end, so a stopped run can simply be started
    again.  Returns for each table its rows, and how many the run removed and
    added, repeated rows counted.
    """
    draft = layout.store(spark).draft()
    merge_star(draft, merge_trips(draft, exports))
    stg_trips = staging.stage_trips(draft.read(RAW_TABLES[0]), staging.stage_stations(draft.read(RAW_TABLES[1])))
    if staging_quality_gate(stg_trips, checks, layout.history, run_id or hourly_run_id()).is_open:
        counted = draft.now.notes.get(COUNTED)
        behind = None if counted is None else {m for m, _ in set(counted.items()) ^ set(draft.parts("fact_trips").items())}
        if behind is None or behind:
            _build_analytics(draft, behind)
    changes = together(*[partial(_compare, draft, name) for name in TRIP_TABLES])
    rows = [(name, count, *change) for name, count, change in zip(TRIP_TABLES, _row_counts(draft, TRIP_TABLES), changes)]
    draft.publish()
    return spark.createDataFrame(rows, "table_name string, row_count long, rows_removed long, rows_added long")
