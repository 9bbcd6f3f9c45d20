"""Declared schemas of the raw inputs.

Raw tables are always read with these schemas: extra columns in a file are
ignored and missing ones read as NULL, so a changed export cannot silently
change a type downstream.  Start and end times stay epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_TRIP_COLUMNS = [
    "rental_id",
    "start_date",
    "end_date",
    "duration",
    "bike_id",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
]

RAW_TRIPS = StructType(
    [
        StructField("rental_id", LongType()),
        StructField("start_date", LongType()),
        StructField("end_date", LongType()),
        StructField("duration", LongType()),
        StructField("bike_id", LongType()),
        StructField("start_station_id", LongType()),
        StructField("start_station_name", StringType()),
        StructField("end_station_id", LongType()),
        StructField("end_station_name", StringType()),
    ]
)

FEED = StructType([StructField("exported_at", TimestampType())] + list(RAW_TRIPS.fields))

RAW_STATIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("installed", BooleanType()),
        StructField("locked", BooleanType()),
        StructField("install_date", DateType()),
        StructField("removal_date", DateType()),
        StructField("temporary", BooleanType()),
        StructField("docks_count", LongType()),
    ]
)

QUALITY_CHECKS = StructType(
    [
        StructField("check_id", LongType()),
        StructField("suite", StringType()),
        StructField("table_name", StringType()),
        StructField("expectation_type", StringType()),
        StructField("column_name", StringType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("mostly", DoubleType()),
        StructField("value_set", ArrayType(LongType())),
    ]
)
