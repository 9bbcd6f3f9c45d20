"""Star schema: station dimension, date dimension and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.calendar import day_of, month_of, weekday_sunday_first, year_of
from pedalflow.functions.text import area_after_comma
from pedalflow.operators.staging import STATION_COLUMNS, resolve_stations

FACT_COLUMNS = [
    "rental_id",
    "trip_start",
    "trip_end",
    "trip_start_ts",
    "trip_end_ts",
    "duration",
    "bike_id",
    "start_station_id",
    "start_station_name",
    "start_station_area",
    "end_station_id",
    "end_station_name",
    "end_station_area",
]


def dim_stations(stg_stations: DataFrame) -> DataFrame:
    """The ten staged station columns; no filter, no deduplication."""
    return stg_stations.select(*STATION_COLUMNS)


def dim_dates(stg_trips: DataFrame) -> DataFrame:
    """One row per distinct UTC date on which a staged trip starts or ends.

    Both roles are read in one pass (one ``explode``), not as a union of two
    scans.  A NULL start or end time yields exactly one all-NULL row.
    """
    dates = stg_trips.select(
        F.explode(F.array(F.to_date("start_date"), F.to_date("end_date"))).alias("date")
    ).distinct()
    return calendar(dates)


def calendar(dates: DataFrame) -> DataFrame:
    """Dates (``date``) with their calendar parts."""
    return dates.select(
        "date",
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        day_of("date").alias("day"),
        weekday_sunday_first("date").alias("weekday"),
    )


def _fact_select(ts_start, ts_end, start_id, start_name, start_area, end_id, end_name, end_area):
    return [
        "rental_id",
        F.to_date(ts_start).alias("trip_start"),
        F.to_date(ts_end).alias("trip_end"),
        ts_start.alias("trip_start_ts"),
        ts_end.alias("trip_end_ts"),
        "duration",
        "bike_id",
        start_id.alias("start_station_id"),
        start_name.alias("start_station_name"),
        start_area.alias("start_station_area"),
        end_id.alias("end_station_id"),
        end_name.alias("end_station_name"),
        end_area.alias("end_station_area"),
    ]


def fact_trips(stg_trips: DataFrame, dim_stations_df: DataFrame) -> DataFrame:
    """One row per staged trip with dates and canonical station names and areas.

    Names come from the station dimension by repaired id (NULL when the id is
    NULL); the raw names are not used.  Repair flags are not carried.
    """
    names = dim_stations_df.select(
        "station_id", "station_name", area_after_comma("station_name").alias("station_area")
    )
    s = names.select(
        F.col("station_id").alias("_s_id"), F.col("station_name").alias("_s_name"), F.col("station_area").alias("_s_area")
    )
    e = names.select(
        F.col("station_id").alias("_e_id"), F.col("station_name").alias("_e_name"), F.col("station_area").alias("_e_area")
    )
    t = stg_trips.join(s, F.col("start_station_id") == F.col("_s_id"), "left")
    t = t.join(e, F.col("end_station_id") == F.col("_e_id"), "left")
    return t.select(
        *_fact_select(
            F.col("start_date"),
            F.col("end_date"),
            F.col("start_station_id"),
            F.col("_s_name"),
            F.col("_s_area"),
            F.col("end_station_id"),
            F.col("_e_name"),
            F.col("_e_area"),
        )
    )


def fact_from_resolved(resolved: DataFrame) -> DataFrame:
    """Trip fact from the output of :func:`resolve_stations`.

    The repair already carries the registry name and area of the repaired id,
    so the fact needs no further join and no per-trip text work.
    """
    return resolved.select(
        *_fact_select(
            F.timestamp_micros("start_date"),
            F.timestamp_micros("end_date"),
            F.col("start_id_staged"),
            F.col("start_name_canonical"),
            F.col("start_area_canonical"),
            F.col("end_id_staged"),
            F.col("end_name_canonical"),
            F.col("end_area_canonical"),
        )
    )


def build_fact(raw_trips: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Raw trips straight to the trip fact: repair and naming in one pass."""
    return fact_from_resolved(resolve_stations(raw_trips, stg_stations))
