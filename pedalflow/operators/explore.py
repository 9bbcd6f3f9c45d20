"""Exploratory trip views over the whole fact (no outlier filter).

Weekdays here are Monday = 1 ... Sunday = 7, unlike the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.calendar import hour_of, weekday_monday_first

# Plausible start times: strictly after the epoch, up to this many microseconds.
MAX_PLAUSIBLE_START_MICROS = 2534023007999999999


def latest_trip_dates(fact: DataFrame, n: int = 10) -> DataFrame:
    """Trip counts of the latest ``n`` start dates, rank 1 for the latest (a freshness check)."""
    per_day = fact.where(F.col("trip_start").isNotNull()).groupBy("trip_start").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    top = per_day.orderBy(F.desc("trip_start")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("trip_start"))).cast("long").alias("rank"),
        "trip_start",
        "trip_count",
    )


def enriched_trips(fact: DataFrame) -> DataFrame:
    """Trips with a plausible start, with start station name, start hour and weekday.

    The station name is the dimension's name of the repaired start id, which
    the fact already carries.
    """
    micros = F.unix_micros("trip_start_ts")
    kept = fact.where((micros > 0) & (micros <= MAX_PLAUSIBLE_START_MICROS))
    return kept.select(
        "rental_id",
        "trip_start_ts",
        "duration",
        "bike_id",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        hour_of("trip_start_ts").alias("trip_hour"),
        weekday_monday_first("trip_start_ts").alias("weekday"),
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy("trip_hour").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    return trips.groupBy("weekday").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_station_hour(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name", "trip_hour")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
