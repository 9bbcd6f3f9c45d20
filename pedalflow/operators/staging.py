"""Staging: clean the station registry and repair the trips' station keys.

Trip exports carry station ids that are NULL or unknown to the registry for a
few percent of rows, while the typed station name usually still identifies the
station once padding and case are ignored.  Repair, separately for the start
and the end of each trip:

1. a raw id found in the registry is kept (even if the name names another
   station), flag false;
2. otherwise the smallest registry id whose trimmed, lower-cased name equals
   the trimmed, lower-cased raw name is taken, flag true;
3. otherwise the id is NULL and the flag false; the row is kept.

Both lookups are joins against frames no larger than the registry, which the
planner broadcasts (see ``operators.joins``), so the trip side is scanned once
and never shuffled for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import area_after_comma, name_key, unicode_trim

STATION_COLUMNS = [
    "station_id",
    "station_name",
    "latitude",
    "longitude",
    "installed",
    "locked",
    "install_date",
    "removal_date",
    "temporary",
    "docks_count",
]

ROLES = ("start", "end")


def stage_stations(raw_stations: DataFrame) -> DataFrame:
    """Registry with ``id`` renamed ``station_id`` and names trimmed of Unicode space.

    One row per registry row; every other column is copied unchanged.
    """
    return raw_stations.select(
        F.col("id").alias("station_id"),
        unicode_trim("name").alias("station_name"),
        "latitude",
        "longitude",
        "installed",
        "locked",
        "install_date",
        "removal_date",
        "temporary",
        "docks_count",
    )


@dataclass(frozen=True)
class StationLookups:
    """Registry-sized lookup frames used by the key repair."""

    by_id: DataFrame  # station_id, station_name, station_area
    by_name: DataFrame  # key, station_id (smallest with that key), station_name, station_area


def station_lookups(stg_stations: DataFrame) -> StationLookups:
    """Lookups by id and by name key; the fact's area is derived here, once per station."""
    # Grouped although ids are unique: it tells the planner so, and reports that
    # need no station then read the trips without joining the registry.
    by_id = (
        stg_stations.groupBy("station_id")
        .agg(F.min("station_name").alias("station_name"))
        .withColumn("station_area", area_after_comma("station_name"))
    )
    by_name = (
        by_id.where(F.col("station_name").isNotNull())
        .groupBy(F.lower("station_name").alias("key"))
        .agg(
            F.min("station_id").alias("station_id"),
            F.min_by(F.struct("station_name", "station_area"), "station_id").alias("_s"),
        )
        .select("key", "station_id", "_s.station_name", "_s.station_area")
    )
    return StationLookups(by_id, by_name)


def _resolve_role(trips: DataFrame, lk: StationLookups, role: str) -> DataFrame:
    raw_id = F.col(f"{role}_station_id")
    known = lk.by_id.select(
        F.col("station_id").alias(f"_{role}_known_id"),
        F.col("station_name").alias(f"_{role}_known_name"),
        F.col("station_area").alias(f"_{role}_known_area"),
    )
    named = lk.by_name.select(
        F.col("key").alias(f"_{role}_key"),
        F.col("station_id").alias(f"_{role}_named_id"),
        F.col("station_name").alias(f"_{role}_named_name"),
        F.col("station_area").alias(f"_{role}_named_area"),
    )
    t = trips.join(known, raw_id == F.col(f"_{role}_known_id"), "left")
    is_known = F.col(f"_{role}_known_id").isNotNull()
    # Only trips whose id is not in the registry need the name key.
    probe = F.when(~is_known, name_key(f"{role}_station_name"))
    t = t.join(named, probe == F.col(f"_{role}_key"), "left")
    named_id = F.col(f"_{role}_named_id")

    def pick(field: str) -> Column:
        return F.when(is_known, F.col(f"_{role}_known_{field}")).otherwise(F.col(f"_{role}_named_{field}"))

    return t.select(
        *[c for c in trips.columns],
        is_known.alias(f"{role}_id_known"),
        F.when(is_known, raw_id).otherwise(named_id).alias(f"{role}_id_staged"),
        (~is_known & named_id.isNotNull()).alias(f"{role}_id_replaced"),
        pick("name").alias(f"{role}_name_canonical"),
        pick("area").alias(f"{role}_area_canonical"),
    )


def resolve_stations(raw_trips: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """Raw trips plus, per role, the repair outcome.

    Adds ``<role>_id_known`` (raw id is in the registry), ``<role>_id_staged``
    (repaired id), ``<role>_id_replaced`` (the name supplied the id),
    ``<role>_name_canonical`` (registry name of the repaired id) and
    ``<role>_area_canonical`` (its area, text after the first comma).
    """
    lk = station_lookups(stg_stations)
    t = raw_trips
    for role in ROLES:
        t = _resolve_role(t, lk, role)
    return t


def staged_trips_from_resolved(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "rental_id",
        F.timestamp_micros("start_date").alias("start_date"),
        F.timestamp_micros("end_date").alias("end_date"),
        "duration",
        "bike_id",
        F.col("start_id_staged").alias("start_station_id"),
        "start_station_name",
        F.col("end_id_staged").alias("end_station_id"),
        "end_station_name",
        F.col("start_id_replaced").alias("start_station_id_replaced"),
        F.col("end_id_replaced").alias("end_station_id_replaced"),
    )


def stage_trips(raw_trips: DataFrame, stg_stations: DataFrame) -> DataFrame:
    """One row per raw trip with timestamps and repaired station ids.

    Raw names are kept as typed; duration is not recomputed; no row is dropped.
    """
    return staged_trips_from_resolved(resolve_stations(raw_trips, stg_stations))


def valid_station_keys(stg_stations: DataFrame) -> DataFrame:
    """Distinct non-NULL station ids of the registry: the domain of id checks."""
    return stg_stations.where(F.col("station_id").isNotNull()).select("station_id").distinct()
