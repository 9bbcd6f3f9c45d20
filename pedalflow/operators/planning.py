"""Reports for planning a station's bikes: busy hours of areas, rebalancing, and moves without a rental."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.calendar import hour_of, month_of, weekday_sunday_first, year_of
from pedalflow.functions.text import second_part_area
from pedalflow.operators.joins import broadcast_bounded


def trips_in_date_range(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Daily summaries from ``start`` to ``end``, both included; None leaves a side open.

    The row without a date is never part of a range.
    """
    chosen = daily.where(F.col("date").isNotNull())
    if start is not None:
        chosen = chosen.where(F.col("date") >= F.lit(start))
    if end is not None:
        chosen = chosen.where(F.col("date") <= F.lit(end))
    return chosen


def area_hourly_profile(valid: DataFrame) -> DataFrame:
    """Trips per origin area and hour, in total and per day with trips; every area has all 24 hours."""
    hours = (
        valid.where(F.col("trip_start_ts").isNotNull())
        .groupBy(second_part_area("start_station_name").alias("start_area"), "trip_start", hour_of("trip_start_ts").alias("hour"))
        .agg(F.count("*").alias("trips"))
        .groupBy("start_area", "hour")
        .agg(F.sum("trips").alias("trips"), F.count("*").alias("days"))
    )
    # At most 24 entries for an area.
    areas = hours.groupBy("start_area").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("trips", "days")))).alias("busy")
    )
    every_hour = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long")))
    return areas.select("start_area", "busy", every_hour.alias("trip_hour")).select(
        "start_area",
        "trip_hour",
        F.coalesce(F.expr("busy[trip_hour].trips"), F.lit(0)).alias("trip_count"),
        F.coalesce(F.expr("busy[trip_hour].trips / busy[trip_hour].days"), F.lit(0.0)).alias("avg_trip_count"),
    )


def station_rebalancing_need(recent: DataFrame, static: DataFrame) -> DataFrame:
    """Mean net flow per dock of each station, weekday (Sunday = 1) and hour, over days with any flow."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), (-F.col("trip_count")).alias("flow")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("trip_count").alias("flow")),
    )
    flow = F.col("net") / F.col("active_days")
    return (
        recent.select(F.make_date("year", "month", "day").alias("date"), "trip_hour", F.inline(ends))
        .where("station_id is not null")
        .groupBy("station_id", "date", "trip_hour")
        .agg(F.sum("flow").alias("net"))
        .groupBy("station_id", weekday_sunday_first("date").alias("weekday"), "trip_hour")
        .agg(F.count("*").alias("active_days"), F.sum("net").alias("net"))
        .join(static.where("docks_count > 0").select("station_id", "station_name", "docks_count"), "station_id")
        .select(
            "station_id",
            "station_name",
            "docks_count",
            "weekday",
            "trip_hour",
            "active_days",
            flow.alias("avg_net_flow"),
            (flow / F.col("docks_count")).alias("net_flow_per_dock"),
            F.when(F.col("net") > 0, "fills").when(F.col("net") < 0, "empties").otherwise("balanced").alias("tendency"),
        )
    )


def bike_relocations(fact: DataFrame) -> DataFrame:
    """Bikes moved without a rental, per station and month of the next trip.

    A bike was moved when its next trip starts at another station than the last
    one ended at.  Of a bike's rows with one start time the latest end counts.
    """
    trips = (
        fact.where("bike_id is not null and trip_start_ts is not null")
        .groupBy("bike_id", "trip_start_ts")
        .agg(F.max(F.struct("trip_end_ts", "end_station_id", "start_station_id")).alias("trip"))
    )
    before = F.lag("trip.end_station_id").over(Window.partitionBy("bike_id").orderBy("trip_start_ts"))
    moves = trips.select("trip_start_ts", before.alias("source"), F.col("trip.start_station_id").alias("target"))
    sides = F.array(
        F.struct(F.col("source").alias("station_id"), F.lit(1).alias("removed"), F.lit(0).alias("added")),
        F.struct(F.col("target").alias("station_id"), F.lit(0).alias("removed"), F.lit(1).alias("added")),
    )
    return (
        moves.where("source <> target")
        .select(year_of("trip_start_ts").alias("year"), month_of("trip_start_ts").alias("month"), F.inline(sides))
        .groupBy("station_id", "year", "month")
        .agg(F.sum("removed").alias("bikes_removed"), F.sum("added").alias("bikes_added"))
    )


def station_stock_need(valid: DataFrame, dim_stations_df: DataFrame) -> DataFrame:
    """Per station and day: the bikes and the free docks it must start with to run neither empty nor full.

    A balance starts at 0 at midnight, falls with each departure and rises with
    each arrival; events at one instant apply together.  ``bikes_needed`` and
    ``docks_needed`` are how far it falls below and rises above 0, and
    ``needs_visit`` says that no stock could cover both, as the station has too
    few docks.

    Each hour is first reduced to its net change and its lowest and highest
    balance.  Hours are then put one after the other, so the busiest station
    never has a whole day in one task.
    """
    sides = F.array(
        *[
            F.struct(F.col(f"{side}_station_id").alias("station_id"), F.col(f"trip_{side}_ts").alias("at"), F.lit(change).alias("change"))
            for side, change in (("start", -1), ("end", 1))
        ]
    )
    events = valid.select(F.inline(sides)).where("station_id is not null and at is not null")
    moments = events.groupBy("station_id", F.date_trunc("hour", "at").alias("hour"), "at").agg(F.sum("change").alias("change"))
    balance = F.sum("change").over(Window.partitionBy("station_id", "hour").orderBy("at"))
    hours = (
        moments.withColumn("balance", balance)
        .groupBy("station_id", "hour")
        .agg(F.sum("change").alias("net"), F.min("balance").alias("low"), F.max("balance").alias("high"))
        .withColumn("date", F.to_date("hour"))
    )
    earlier = Window.partitionBy("station_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        hours.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .groupBy("station_id", "date")
        .agg(
            F.greatest(F.lit(0), -F.min(F.col("before") + F.col("low"))).alias("bikes_needed"),
            F.greatest(F.lit(0), F.max(F.col("before") + F.col("high"))).alias("docks_needed"),
            F.sum("net").alias("net_flow"),
        )
    )
    docks = dim_stations_df.select("station_id", "docks_count")
    return days.join(docks, "station_id", "left").select(
        "station_id", "date", "bikes_needed", "docks_needed", "net_flow",
        (F.col("bikes_needed") + F.col("docks_needed") > F.col("docks_count")).alias("needs_visit"),
    )


#: Days that a forecast covers, and days before it that it learns from (52 weeks, so weekdays keep their share).
FORECAST_DAYS, LEARNED_DAYS = 28, 364
#: Days of the station's usual traffic, spread as in the whole network, that its own hours are weighed against.
NETWORK_DAYS = 60.0


def station_demand_forecast(valid: DataFrame, first_date: dt.date | None = None) -> DataFrame:
    """Departures expected per station and hour for four weeks, beside those that took place.

    Learned from the year before ``first_date`` (by default four weeks before the
    end of the data).  A station's mean for each hour of working days or
    weekends is noisy, as most hours see few trips.  It is therefore weighed
    against the station's daily mean, spread over the hours as in the whole
    network.  The season follows the same four weeks of the year before.
    Stations without a trip in that year get 0.  ``departures`` is NULL for days
    after the data ends.
    """
    started = valid.where("trip_start_ts is not null and start_station_id is not null").select(
        F.col("start_station_id").alias("station_id"), F.col("trip_start").alias("date"), hour_of("trip_start_ts").alias("trip_hour")
    )
    # Per station, day and hour, so that everything below reads counts and not trips.
    counts = started.groupBy("station_id", "date", "trip_hour").agg(F.count("*").alias("departures"))
    last = started.select(F.max("date")).scalar()
    first = F.date_sub(last, FORECAST_DAYS - 1) if first_date is None else F.lit(first_date)
    weekend = F.weekday("date") >= 5
    learned = counts.where((F.col("date") < first) & (F.col("date") >= F.date_sub(first, LEARNED_DAYS))).withColumn("weekend", weekend)

    days = learned.select(F.explode(F.sequence(F.min("date"), F.date_sub(first, 1))).alias("date"))
    n_days = broadcast_bounded(days.groupBy(weekend.alias("weekend")).agg(F.count("*").alias("days")))  # two rows
    own = learned.groupBy("station_id", "weekend", "trip_hour").agg(F.sum("departures").alias("own"))
    daily = own.groupBy("station_id", "weekend").agg(F.sum("own").alias("of_station"))
    network = own.groupBy("weekend", "trip_hour").agg(F.sum("own").alias("of_hour"))
    share = F.col("of_hour") / F.sum("of_hour").over(Window.partitionBy("weekend"))
    profile = broadcast_bounded(network.select("weekend", "trip_hour", share.alias("share")))  # 48 rows
    expected = F.col("of_station") / F.col("days") * F.col("share")
    hourly = (
        daily.join(n_days, "weekend").join(profile, "weekend").join(own, ["station_id", "weekend", "trip_hour"], "left")
        .select("station_id", "weekend", "trip_hour", (
            (F.coalesce("own", F.lit(0)) + NETWORK_DAYS * expected) / (F.col("days") + NETWORK_DAYS)
        ).alias("usual"))
    )
    a_year_ago = F.col("date") < F.date_add(F.date_sub(first, LEARNED_DAYS), FORECAST_DAYS)
    season = learned.agg(
        (F.sum(F.when(a_year_ago, F.col("departures"))) * (LEARNED_DAYS / FORECAST_DAYS) / F.sum("departures")).alias("season")
    )
    stations = counts.where(F.col("date") < first).select("station_id").distinct()
    ahead = stations.select(
        "station_id", F.explode(F.sequence(first, F.date_add(first, FORECAST_DAYS - 1))).alias("date")
    ).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("trip_hour"), weekend.alias("weekend"))
    return (
        ahead.join(counts.where(F.col("date") >= first), ["station_id", "date", "trip_hour"], "left")
        .join(hourly, ["station_id", "weekend", "trip_hour"], "left")
        .join(broadcast_bounded(season))  # one row
        .select(
            "station_id", "date", "trip_hour",
            F.when(F.col("date") <= last, F.coalesce("departures", F.lit(0))).alias("departures"),
            F.coalesce(F.col("usual") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("predicted_departures"),
        )
    )
