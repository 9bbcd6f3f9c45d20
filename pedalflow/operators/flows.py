"""Further trip reports: area flows, weekday routes, map segments, bikes, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.calendar import month_of, weekday_sunday_first, year_of
from pedalflow.functions.rounding import round_ratio
from pedalflow.functions.text import second_part_area

# Relative standard deviation asked of the distinct-count sketch; 1% keeps
# every estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def area_flow_matrix(valid: DataFrame) -> DataFrame:
    """Valid trips per (origin area, destination area) with mean minutes; NULL areas kept."""
    # Aggregate by name pair first (bounded by stations squared), then map the
    # names to areas and add up: the text rule runs per pair, not per trip.
    pairs = valid.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("duration").alias("_s"), F.count("duration").alias("_n")
    )
    agg = pairs.groupBy(
        second_part_area("start_station_name").alias("start_area"),
        second_part_area("end_station_name").alias("end_area"),
    ).agg(F.sum("_c").alias("trip_count"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return agg.select("start_area", "end_area", "trip_count", round_ratio("_s", "60 * _n").alias("avg_duration_minutes"))


def top_routes_by_weekday(valid: DataFrame, dim_stations_df: DataFrame, n: int = 10) -> DataFrame:
    """For each weekday (Sunday = 1), the ``n`` most travelled station pairs.

    Ties go to the smaller start id, then end id.  The rank filter over the
    weekday window runs as a partial top-k before the shuffle, so a weekday's
    pairs are never gathered in one task.
    """
    pairs = (
        valid.where(
            F.col("trip_start").isNotNull()
            & F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
        )
        .groupBy(weekday_sunday_first("trip_start").alias("weekday"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    w = Window.partitionBy("weekday").orderBy(F.desc("trip_count"), F.asc("start_station_id"), F.asc("end_station_id"))
    best = pairs.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)
    names = dim_stations_df.select("station_id", "station_name")
    s = names.select(F.col("station_id").alias("start_station_id"), F.col("station_name").alias("start_station_name"))
    e = names.select(F.col("station_id").alias("end_station_id"), F.col("station_name").alias("end_station_name"))
    return best.join(s, "start_station_id", "left").join(e, "end_station_id", "left").select(
        "weekday", "rank", "start_station_id", "start_station_name", "end_station_id", "end_station_name", "trip_count"
    )


def route_map_segments(recent: DataFrame, dim_stations_df: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` busiest station pairs of the recent routes with both ends' coordinates."""
    pairs = (
        recent.where(
            F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
            & (F.col("start_station_id") != F.col("end_station_id"))
        )
        .groupBy("start_station_id", "end_station_id")
        .agg(F.sum("trip_count").cast("long").alias("trip_count"))
    )
    order = [F.desc("trip_count"), F.asc("start_station_id"), F.asc("end_station_id")]
    top = pairs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    coords = dim_stations_df.select("station_id", "latitude", "longitude")
    s = coords.select(
        F.col("station_id").alias("start_station_id"),
        F.col("latitude").alias("start_latitude"),
        F.col("longitude").alias("start_longitude"),
    )
    e = coords.select(
        F.col("station_id").alias("end_station_id"),
        F.col("latitude").alias("end_latitude"),
        F.col("longitude").alias("end_longitude"),
    )
    return ranked.join(s, "start_station_id", "left").join(e, "end_station_id", "left").select(
        "rank",
        "start_station_id",
        "end_station_id",
        "trip_count",
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
    )


def bike_dimension(fact: DataFrame) -> DataFrame:
    """One row per bike: trips, first and last start, total riding seconds as given."""
    return (
        fact.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("trip_start_ts").alias("first_trip_ts"),
            F.max("trip_start_ts").alias("last_trip_ts"),
            F.sum("duration").alias("total_duration_seconds"),
        )
    )


def approx_monthly_bikes(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per start month: exact trips and sketched distinct bikes and start stations."""
    return (
        valid.where(F.col("trip_start").isNotNull())
        .groupBy(year_of("trip_start").alias("year"), month_of("trip_start").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct("bike_id", rsd).alias("distinct_bikes"),
            F.approx_count_distinct("start_station_id", rsd).alias("distinct_start_stations"),
        )
    )


def approx_duration_percentiles(valid: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per start month: exact trips and sketched per-trip duration p50, p90, p99 (seconds)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.where(F.col("trip_start").isNotNull())
        .groupBy(year_of("trip_start").alias("year"), month_of("trip_start").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "year",
            "month",
            "trips",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p90_seconds"),
            F.col("_q")[2].alias("p99_seconds"),
        )
    )
