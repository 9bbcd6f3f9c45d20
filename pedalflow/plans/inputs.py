"""Lazy handles on the inputs of one data folder and the frames derived from them.

Every job starts here: the raw tables are read with their declared schemas and
the staged relations, the fact and the valid trips are built lazily on top, so
each job's plan starts at the Parquet scans and Catalyst prunes what it does
not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import dashboard, marts, staging, star
from pedalflow.sources import raw


def use_utc(spark: SparkSession) -> None:
    """All report times are UTC; pin the session zone so dates and hours are too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Inputs:
    """Raw tables of ``data_dir`` and the relations every report builds on."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw_trips(self) -> DataFrame:
        return raw.read_raw_trips(self.spark, self.data_dir)

    @cached_property
    def raw_stations(self) -> DataFrame:
        return raw.read_raw_stations(self.spark, self.data_dir)

    @cached_property
    def feed(self) -> DataFrame:
        return raw.read_feed(self.spark, self.data_dir)

    @cached_property
    def checks(self) -> DataFrame:
        return raw.read_quality_checks(self.spark, self.data_dir)

    @cached_property
    def stg_stations(self) -> DataFrame:
        return staging.stage_stations(self.raw_stations)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return star.dim_stations(self.stg_stations)

    @cached_property
    def resolved(self) -> DataFrame:
        return staging.resolve_stations(self.raw_trips, self.stg_stations)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.staged_trips_from_resolved(self.resolved)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_from_resolved(self.resolved)

    @cached_property
    def valid(self) -> DataFrame:
        return marts.valid_trips(self.fact)

    # --- analytics tables, as inputs of the dashboard metrics ---------------
    #
    # A dashboard metric typically reads its analytics table several times (a
    # scalar such as the latest year plus the rows themselves).  The table is
    # therefore computed once and cut from its lineage with a reliable
    # checkpoint in the cluster's checkpoint folder; the metric's reads then
    # scan that small result instead of re-running the trip plan.

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.spark.sparkContext.getCheckpointDir():
            return df
        return df.checkpoint(eager=True)

    @cached_property
    def daily(self) -> DataFrame:
        return self._shared(marts.daily_summaries(self.valid))

    @cached_property
    def hourly(self) -> DataFrame:
        return self._shared(marts.hourly_counts(self.valid))

    @cached_property
    def top(self) -> DataFrame:
        return self._shared(marts.top_stations(self.valid, self.dim_stations))

    @cached_property
    def gap(self) -> DataFrame:
        return self._shared(marts.station_demand_supply_gap(self.valid, self.dim_stations))

    @cached_property
    def routes(self) -> DataFrame:
        return self._shared(marts.route_popularity(self.fact))

    @cached_property
    def static(self) -> DataFrame:
        return marts.station_static(self.dim_stations)

    @cached_property
    def recent(self) -> DataFrame:
        return self._shared(dashboard.recent_months(self.routes))

    @cached_property
    def buckets(self) -> DataFrame:
        return dashboard.duration_buckets(self.hourly)
