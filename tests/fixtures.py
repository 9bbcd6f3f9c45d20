"""Small hand-built inputs.  Station names, ids and trips here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources import schemas

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts: str | None) -> int | None:
    """Epoch microseconds of an ISO UTC time such as ``2022-01-01T08:00``."""
    if ts is None:
        return None
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int((t - EPOCH).total_seconds()) * 1_000_000


# Registry: ids 1-6.  Stations 3 and 4 share one name; station 5 has no docks;
# station 6 has a three-part name.
STATIONS = [
    (1, "Alder Row, North", 1.0, 10.0, True, False, None, None, False, 20),
    (2, "Birch Lane, South", 2.0, 20.0, True, False, None, None, False, 10),
    (3, "Cedar Yard, East", 3.0, 30.0, True, False, None, None, False, 15),
    (4, " cedar yard, east", 4.0, 40.0, True, False, None, None, False, 15),
    (5, "Dock End, West", 5.0, 50.0, True, False, None, None, False, 0),
    (6, "Elm Court, Mid, Upper", 6.0, 60.0, True, False, None, None, False, 12),
]


def stations(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or STATIONS, schemas.RAW_STATIONS)


def trip(
    rental_id,
    start,
    duration,
    start_id=1,
    start_name="Alder Row, North",
    end_id=2,
    end_name="Birch Lane, South",
    bike_id=7,
):
    s = micros(start)
    e = None if s is None or duration is None else s + duration * 1_000_000
    return (rental_id, s, e, duration, bike_id, start_id, start_name, end_id, end_name)


def trips(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_TRIPS)
