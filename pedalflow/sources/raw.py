"""Readers for the raw inputs of a data folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``:
``cycle_hire_raw`` (trips), ``cycle_stations_raw`` (station registry),
``cycle_hire_feed`` (later hourly export batches) and ``quality_checks``
(check definitions).  Every reader applies the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources import schemas

TRIPS = "cycle_hire_raw"
STATIONS = "cycle_stations_raw"
FEED = "cycle_hire_feed"
CHECKS = "quality_checks"


def table_file(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_TRIPS).parquet(table_file(data_dir, TRIPS))


def read_raw_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_STATIONS).parquet(table_file(data_dir, STATIONS))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(table_file(data_dir, FEED))


def read_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.QUALITY_CHECKS).parquet(table_file(data_dir, CHECKS))
