"""The analytics tables built from the trip fact.

All of them except the route table read :func:`valid_trips`, the outlier
filter.  Calendar keys always come from the trip's UTC start date, also for
arrivals.  "Minutes" are seconds / 60 rounded to 2 decimals with halves away
from zero, computed exactly from integer sums (see ``functions.rounding``).

Calendar parts are derived from the date in place instead of joining the date
dimension: the dimension holds each date once, so the join could only drop
rows with a NULL start date, which the filters below do explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.bands import seconds_band
from pedalflow.functions.calendar import (
    day_of,
    hour_of,
    month_of,
    sunday_week,
    weekday_sunday_first,
    year_of,
)
from pedalflow.functions.rounding import round_ratio, round_whole
from pedalflow.functions.text import second_part_area
from pedalflow.operators.staging import STATION_COLUMNS

MIN_VALID_S = 60
MAX_VALID_S = 14400
#: Months before the latest start date that the route table covers.
ROUTE_MONTHS = 12


def valid_trips(fact: DataFrame, min_s: int = MIN_VALID_S, max_s: int = MAX_VALID_S) -> DataFrame:
    """Fact rows with ``min_s <= duration <= max_s``; NULL durations are dropped."""
    return fact.where(F.col("duration").between(min_s, max_s))


def _duration_aggs() -> list:
    return [F.sum("duration").alias("_dur_sum"), F.count("duration").alias("_dur_n")]


def _avg_minutes() -> F.Column:
    return round_ratio("_dur_sum", "60 * _dur_n")


def _started(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("trip_start").isNotNull())


def start_hour_rollup(valid: DataFrame) -> DataFrame:
    """Per UTC start date and start hour: the integer partials of every calendar summary.

    ``trip_count`` counts non-NULL rental ids, ``_rows`` all rows,
    ``_same_station`` the rows whose two station ids are equal; duration sums,
    counts, minima and maxima complete it.  At most 24 rows per calendar day
    (plus one row for trips without a start), so the partial aggregation before
    the shuffle collapses each task to a handful of rows whatever the trip
    volume, and the daily, weekly, monthly, hourly and return-to-origin tables
    all roll up from one scan of the trips without changing a single result.
    """
    return valid.groupBy(F.col("trip_start").alias("date"), hour_of("trip_start_ts").alias("trip_hour")).agg(
        F.count("rental_id").alias("trip_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("_same_station"),
        *_duration_aggs(),
        F.min("duration").alias("_dur_min"),
        F.max("duration").alias("_dur_max"),
    )


def _summed(*cols: str) -> list:
    return [F.sum(c).alias(c) for c in cols]


def _dated(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("date").isNotNull())


def daily_summaries(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per UTC start date: trip count and mean, shortest and longest minutes.

    Trips without a start time form one row whose date and parts are NULL.
    ``trip_count`` counts non-NULL rental ids, so repeated rows count twice.
    """
    r = rollup if rollup is not None else start_hour_rollup(valid)
    agg = r.groupBy("date").agg(
        *_summed("trip_count", "_dur_sum", "_dur_n"),
        F.min("_dur_min").alias("_dur_min"),
        F.max("_dur_max").alias("_dur_max"),
    )
    return agg.select(
        "date",
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        weekday_sunday_first("date").alias("weekday"),
        "trip_count",
        _avg_minutes().alias("avg_duration_minutes"),
        round_ratio("_dur_min", "60").alias("min_duration_minutes"),
        round_ratio("_dur_max", "60").alias("max_duration_minutes"),
    )


def _period_summaries(r: DataFrame, keys: list) -> DataFrame:
    agg = _dated(r).groupBy(*keys).agg(
        *_summed("trip_count", "_dur_sum", "_dur_n"), F.min("_dur_min").alias("_dur_min")
    )
    return agg.select(
        *agg.columns[: len(keys)],
        "trip_count",
        _avg_minutes().alias("avg_duration_minutes"),
        round_ratio("_dur_min", "60").alias("min_duration_minutes"),
    )


def weekly_summaries(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per calendar year and Sunday-based week (0-53): count, mean and shortest minutes."""
    r = rollup if rollup is not None else start_hour_rollup(valid)
    return _period_summaries(r, [year_of("date").alias("year"), sunday_week("date").alias("week")])


def monthly_summaries(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per start year and month: count, mean and shortest minutes."""
    r = rollup if rollup is not None else start_hour_rollup(valid)
    return _period_summaries(r, [year_of("date").alias("year"), month_of("date").alias("month")])


def hourly_counts(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per start date and UTC start hour: count and mean minutes; empty hours absent."""
    r = rollup if rollup is not None else start_hour_rollup(valid)
    return _dated(r).select(
        "date",
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        weekday_sunday_first("date").alias("weekday"),
        "trip_hour",
        "trip_count",
        _avg_minutes().alias("avg_duration_minutes"),
    )


def station_month_activity(valid: DataFrame) -> DataFrame:
    """Per (station, start year, start month): departures, arrivals, duration sums.

    A trip belongs to every distinct station among its two ends: the ends are
    exploded after ``array_distinct`` so a round trip is one row that adds to
    both counts.  This replaces a ``start = s OR end = s`` join, which can only
    run as a nested loop over trips x stations.  Hot stations are collapsed by
    the partial aggregation before the shuffle.
    """
    ends = _started(valid).select(
        year_of("trip_start").alias("year"),
        month_of("trip_start").alias("month"),
        "start_station_id",
        "end_station_id",
        "duration",
        F.explode(F.array_distinct(F.array("start_station_id", "end_station_id"))).alias("station_id"),
    )
    is_start = F.col("start_station_id") == F.col("station_id")
    is_end = F.col("end_station_id") == F.col("station_id")
    return (
        ends.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "year", "month")
        .agg(
            F.count_if(is_start).alias("trips_started"),
            F.count_if(is_end).alias("trips_ended"),
            F.sum(F.when(is_start, F.col("duration"))).alias("_from_sum"),
            F.sum(F.when(is_end, F.col("duration"))).alias("_to_sum"),
        )
    )


def top_stations(valid: DataFrame, dim_stations_df: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Per station and start month: trips started and ended, mean minutes from and to.

    Every station-month with a trip appears (there is no top-n cut).  Station
    attributes come from the station dimension; ``station_area`` is the second
    comma-separated part of the name.
    """
    act = activity if activity is not None else station_month_activity(valid)
    dims = dim_stations_df.select("station_id", "station_name", "latitude", "longitude", "docks_count")
    j = act.join(dims, "station_id", "inner")
    return j.select(
        "station_id",
        "station_name",
        second_part_area("station_name").alias("station_area"),
        "latitude",
        "longitude",
        "docks_count",
        "year",
        "month",
        "trips_started",
        "trips_ended",
        round_ratio("_from_sum", "60 * trips_started").alias("avg_duration_from_station"),
        round_ratio("_to_sum", "60 * trips_ended").alias("avg_duration_to_station"),
    )


def station_demand_supply_gap(
    valid: DataFrame, dim_stations_df: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Per station and start month: departures, arrivals, net inflow and net per dock.

    ``inflow_ratio_per_dock`` is NULL for stations with 0 or unknown docks.
    """
    act = activity if activity is not None else station_month_activity(valid)
    dims = dim_stations_df.select("station_id", "station_name", "docks_count")
    j = act.join(dims, "station_id", "inner").withColumn(
        "net_inflow", F.col("trips_ended") - F.col("trips_started")
    )
    return j.select(
        "year",
        "month",
        "station_id",
        "station_name",
        "trips_started",
        "trips_ended",
        "net_inflow",
        round_ratio("net_inflow", "docks_count").alias("inflow_ratio_per_dock"),
    )


def gap_from_top_stations(top: DataFrame) -> DataFrame:
    """The demand-supply table derived from a stored ``top_stations`` table.

    Both tables share one station-month aggregate; deriving this one from the
    stored table avoids scanning the fact a second time.
    """
    net = F.col("trips_ended") - F.col("trips_started")
    return top.select(
        "year",
        "month",
        "station_id",
        "station_name",
        "trips_started",
        "trips_ended",
        net.alias("net_inflow"),
        round_ratio("trips_ended - trips_started", "docks_count").alias("inflow_ratio_per_dock"),
    )


def route_popularity(fact: DataFrame, months: int = ROUTE_MONTHS, latest: Column | None = None) -> DataFrame:
    """Trips per origin-destination pair, day and start hour over the last ``months``.

    The window ends at the latest start date of the whole fact (taken before the
    outlier filter) and starts the same day ``months`` earlier, clamped to the
    month's end; that can touch ``months + 1`` calendar months.  NULL station
    ids and names form their own groups.  The result is close to trip grain.
    ``latest`` names the latest start date where ``fact`` holds only some months.
    """
    latest = fact.select(F.max("trip_start")).scalar() if latest is None else latest
    recent = valid_trips(fact).where(F.col("trip_start") >= F.add_months(latest, -months))
    # The areas are functions of the names, so they are derived per group after
    # the aggregation instead of per trip.
    agg = recent.groupBy(
        year_of("trip_start").alias("year"),
        month_of("trip_start").alias("month"),
        day_of("trip_start").alias("day"),
        hour_of("trip_start_ts").alias("trip_hour"),
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
    ).agg(F.count(F.lit(1)).alias("trip_count"), *_duration_aggs())
    return agg.select(
        "year",
        "month",
        "day",
        "trip_hour",
        "start_station_id",
        "start_station_name",
        second_part_area("start_station_name").alias("start_station_area"),
        "end_station_id",
        "end_station_name",
        second_part_area("end_station_name").alias("end_station_area"),
        "trip_count",
        _avg_minutes().alias("avg_duration_minutes"),
    )


def duration_rollup(valid: DataFrame) -> DataFrame:
    """Per start month, start hour, whole-minute bin and seconds band: trips and duration sums.

    The common partial of the duration histogram and the duration bands.  A
    band is a function of the seconds, not of the minute bin, so both are keys;
    they agree everywhere except at band bounds, so the key count stays close
    to months x 24 x minute bins, independent of the trip volume.
    """
    return (
        _started(valid)
        .groupBy(
            year_of("trip_start").alias("year"),
            month_of("trip_start").alias("month"),
            hour_of("trip_start_ts").alias("trip_hour"),
            round_whole("duration", "60").alias("duration_minutes_bin"),
            seconds_band("duration").alias("duration_band"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"), *_duration_aggs())
    )


def trip_duration_histogram(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Trips per start month, start hour and nearest-whole-minute duration bin.

    The bin rounds halves away from zero: 89 s -> 1, 90 s -> 2, 150 s -> 3.
    """
    r = rollup if rollup is not None else duration_rollup(valid)
    return r.groupBy("year", "month", "trip_hour", "duration_minutes_bin").agg(*_summed("trip_count"))


def duration_band(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per start month and seconds band: trips, percent of the month, mean minutes.

    The month total is a window sum over at most six band rows per month.
    """
    r = rollup if rollup is not None else duration_rollup(valid)
    agg = (
        r.groupBy("year", "month", "duration_band")
        .agg(*_summed("trip_count", "_dur_sum", "_dur_n"))
        .withColumn("_month_total", F.sum("trip_count").over(Window.partitionBy("year", "month")))
    )
    return agg.select(
        "year",
        "month",
        "duration_band",
        "trip_count",
        round_ratio("100 * trip_count", "_month_total").alias("pct_of_total"),
        _avg_minutes().alias("avg_duration_minutes"),
    )


def return_to_origin(valid: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per start month: trips ending where they started, all trips, percent.

    Trips with a NULL id count in the total only.
    """
    r = rollup if rollup is not None else start_hour_rollup(valid)
    agg = (
        _dated(r)
        .groupBy(year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(F.sum("_same_station").alias("same_station_trips"), F.sum("_rows").alias("total_trips"))
    )
    return agg.select(
        "year",
        "month",
        "same_station_trips",
        "total_trips",
        round_ratio("100 * same_station_trips", "total_trips").alias("pct_same_station_trips"),
    )


def station_static(dim_stations_df: DataFrame) -> DataFrame:
    """The station dimension's ten columns, copied into the analytics layer."""
    return dim_stations_df.select(*STATION_COLUMNS)
