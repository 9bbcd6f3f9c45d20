"""One job per report: ``job(spark, data_dir)`` returns the report's DataFrame.

``data_dir`` holds the raw inputs as ``<table>.parquet``.  Each job reads
them with declared schemas and builds the report lazily; nothing is collected
here, the caller decides when to run the plan.  Jobs that must store a table
write it under the warehouse root (see ``sources.tables.warehouse_root``) and
return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import dashboard, explore, flows, marts, planning, staging, star
from pedalflow.plans.inputs import Inputs
from pedalflow.sources.tables import overwrite_table, table_path, warehouse_root


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return overwrite_table(df, table_path(warehouse_root(spark, data_dir), name))


# --- staging and star -------------------------------------------------------


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station registry with the key renamed and names trimmed."""
    return Inputs(spark, data_dir).stg_stations


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with timestamps and repaired, flagged station ids."""
    return Inputs(spark, data_dir).stg_trips


def valid_station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL registry ids: the domain of the station-id checks."""
    return staging.valid_station_keys(Inputs(spark, data_dir).stg_stations)


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension, written as a table."""
    return _stored(spark, data_dir, "dim_stations", Inputs(spark, data_dir).dim_stations)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of every observed start or end date, written as a table."""
    return _stored(spark, data_dir, "dim_dates", star.dim_dates(Inputs(spark, data_dir).stg_trips))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact, written as a table."""
    return _stored(spark, data_dir, "fact_trips", Inputs(spark, data_dir).fact)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips lasting one minute to four hours."""
    return Inputs(spark, data_dir).valid


# --- analytics tables -------------------------------------------------------


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per UTC start date: count and mean, shortest and longest minutes."""
    return marts.daily_summaries(Inputs(spark, data_dir).valid)


def weekly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per calendar year and Sunday-based week: count, mean and shortest minutes."""
    return marts.weekly_summaries(Inputs(spark, data_dir).valid)


def monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per start year and month: count, mean and shortest minutes."""
    return marts.monthly_summaries(Inputs(spark, data_dir).valid)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per start date and hour: count and mean minutes."""
    return marts.hourly_counts(Inputs(spark, data_dir).valid)


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and start month: trips started and ended and mean minutes from and to it."""
    inp = Inputs(spark, data_dir)
    return marts.top_stations(inp.valid, inp.dim_stations)


def route_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per origin-destination pair, day and hour over the latest twelve months."""
    return marts.route_popularity(Inputs(spark, data_dir).fact)


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per start month, hour and whole-minute duration bin."""
    return marts.trip_duration_histogram(Inputs(spark, data_dir).valid)


def duration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month and duration band: trips, share of the month, mean minutes."""
    return marts.duration_band(Inputs(spark, data_dir).valid)


def return_to_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month: trips ending where they started, all trips, percent."""
    return marts.return_to_origin(Inputs(spark, data_dir).valid)


def station_demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and start month: departures, arrivals, net inflow and net per dock."""
    inp = Inputs(spark, data_dir)
    return marts.station_demand_supply_gap(inp.valid, inp.dim_stations)


def station_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension copied into the analytics layer (replaced whole)."""
    return _stored(spark, data_dir, "station_static", marts.station_static(Inputs(spark, data_dir).dim_stations))


# --- dashboard metrics --------------------------------------------------------


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time departures and arrivals per station name."""
    return dashboard.station_totals(Inputs(spark, data_dir).top)


def prior_year_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-supply rows of the year before the latest year."""
    return dashboard.prior_year_supply(Inputs(spark, data_dir).gap)


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: total valid trips and the mean of the daily mean minutes."""
    return dashboard.yearly_summary(Inputs(spark, data_dir).daily)


def latest_full_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest year with trips in every month, else the earliest year."""
    return dashboard.latest_full_year(Inputs(spark, data_dir).daily)


def trend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of ridership headlines: yearly means, latest full year versus the year before, peaks."""
    return dashboard.trend_kpis(Inputs(spark, data_dir).daily)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip totals of the last five years with each year's monthly mean."""
    return dashboard.monthly_trend(Inputs(spark, data_dir).daily)


def quarter_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per hourly bucket for each quarter and hour of day (96 rows)."""
    return dashboard.quarter_hour_profile(Inputs(spark, data_dir).hourly)


def capacity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station names, total and mean docks of stations with docks."""
    return dashboard.capacity_kpis(Inputs(spark, data_dir).static)


def busiest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station with docks with the highest average daily traffic."""
    inp = Inputs(spark, data_dir)
    return dashboard.busiest_station(inp.static, inp.top)


def area_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest area, its share of all area traffic, and station and area counts."""
    return dashboard.area_kpis(Inputs(spark, data_dir).top)


def top_stations_by_daily_traffic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ten station names by all-time traffic per calendar day."""
    inp = Inputs(spark, data_dir)
    return dashboard.top_stations_by_daily_traffic(inp.top, inp.daily, n)


def top_areas(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five busiest areas, lettered by rank."""
    return dashboard.top_areas(Inputs(spark, data_dir).top, n)


def top_stations_per_area(spark: SparkSession, data_dir: str, n: int = 5, k: int = 5) -> DataFrame:
    """In each top area, the five busiest station-months with a map marker weight."""
    return dashboard.top_stations_per_area(Inputs(spark, data_dir).top, n, k)


def top_areas_centroid(spark: SparkSession, data_dir: str, n: int = 5, k: int = 5) -> DataFrame:
    """Mean position of the busiest station-months of the top areas."""
    return dashboard.top_areas_centroid(Inputs(spark, data_dir).top, n, k)


def route_matrix(spark: SparkSession, data_dir: str, hour: int = 8, n: int = 10) -> DataFrame:
    """Origin-destination counts at 8 o'clock among the top origins and destinations, zero-filled."""
    return dashboard.route_matrix(Inputs(spark, data_dir).routes, hour, n)


def recent_months(spark: SparkSession, data_dir: str, n: int = 12, year_month: int | None = None) -> DataFrame:
    """Route rows of the last twelve year-months present."""
    return dashboard.recent_months(Inputs(spark, data_dir).routes, n, year_month)


def least_used_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten stations with docks with the least recent traffic."""
    inp = Inputs(spark, data_dir)
    return dashboard.least_used_stations(inp.recent, inp.static, n)


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets with a mean trip length above zero and at most an hour."""
    return Inputs(spark, data_dir).buckets


def duration_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of bucket duration headlines: shares around 30 minutes and medians."""
    return dashboard.duration_kpis(Inputs(spark, data_dir).buckets)


def top_duration_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year whose hourly buckets have the longest mean trip."""
    return dashboard.top_duration_year(Inputs(spark, data_dir).buckets)


def duration_band_share(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Share of hourly buckets in six right-closed duration bands."""
    return dashboard.duration_band_share(Inputs(spark, data_dir).buckets, year)


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, quartiles, extremes and mean of the bucket mean durations."""
    return dashboard.duration_distribution(Inputs(spark, data_dir).buckets)


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the bucket mean durations per hour of day."""
    return dashboard.duration_by_hour(Inputs(spark, data_dir).buckets)


def _flow(inp: Inputs, hour: int, year_month: int | None) -> DataFrame:
    """Hourly flows of the recent months, or of a chosen one such as 202408."""
    recent = inp.recent if year_month is None else dashboard.recent_months(inp.routes, year_month=year_month)
    return dashboard.hourly_net_flow(recent, hour)


def _utilization(inp: Inputs, hour: int, year_month: int | None) -> DataFrame:
    return dashboard.station_utilization(_flow(inp, hour, year_month), inp.static)


def hourly_net_flow(spark: SparkSession, data_dir: str, hour: int = 8, year_month: int | None = None) -> DataFrame:
    """Per station name and day at 8 o'clock: arrivals, departures and net flow."""
    return _flow(Inputs(spark, data_dir), hour, year_month)


def station_utilization(spark: SparkSession, data_dir: str, hour: int = 8, year_month: int | None = None) -> DataFrame:
    """Per station with docks: mean hourly inflow, outflow and net, and each per dock."""
    return _utilization(Inputs(spark, data_dir), hour, year_month)


def top_imbalanced_stations(spark: SparkSession, data_dir: str, n: int = 10, hour: int = 8, year_month: int | None = None) -> DataFrame:
    """The ten stations with the largest absolute net utilisation per dock."""
    return dashboard.top_imbalanced_stations(_utilization(Inputs(spark, data_dir), hour, year_month), n)


def top_utilized_stations(spark: SparkSession, data_dir: str, n: int = 10, hour: int = 8, year_month: int | None = None) -> DataFrame:
    """The ten stations with the highest total utilisation per dock."""
    return dashboard.top_utilized_stations(_utilization(Inputs(spark, data_dir), hour, year_month), n)


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selectable years and year-months of the dashboard."""
    inp = Inputs(spark, data_dir)
    return dashboard.available_periods(inp.buckets, inp.routes)


# --- exploratory views ----------------------------------------------------------


def latest_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts of the latest ten start dates, as a freshness check."""
    return explore.latest_trip_dates(Inputs(spark, data_dir).fact)


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a plausible start, with start station name, hour and Monday-based weekday."""
    return explore.enriched_trips(Inputs(spark, data_dir).fact)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips per hour of day."""
    return explore.trips_by_hour(explore.enriched_trips(Inputs(spark, data_dir).fact))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips per Monday-based weekday."""
    return explore.trips_by_weekday(explore.enriched_trips(Inputs(spark, data_dir).fact))


def trips_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips per start station name and hour of day."""
    return explore.trips_by_station_hour(explore.enriched_trips(Inputs(spark, data_dir).fact))


# --- further reports --------------------------------------------------------------


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and mean minutes per origin area and destination area."""
    return flows.area_flow_matrix(Inputs(spark, data_dir).valid)


def top_routes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weekday, the ten most travelled station pairs."""
    inp = Inputs(spark, data_dir)
    return flows.top_routes_by_weekday(inp.valid, inp.dim_stations)


def route_map_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty busiest recent station pairs with both ends' coordinates."""
    inp = Inputs(spark, data_dir)
    return flows.route_map_segments(inp.recent, inp.dim_stations)


def bike_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike dimension, written as a table."""
    return _stored(spark, data_dir, "bike_dimension", flows.bike_dimension(Inputs(spark, data_dir).fact))


def approx_monthly_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month: trips and sketched distinct bikes and start stations."""
    return flows.approx_monthly_bikes(Inputs(spark, data_dir).valid)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month: trips and sketched duration percentiles."""
    return flows.approx_duration_percentiles(Inputs(spark, data_dir).valid)


# --- planning -----------------------------------------------------------------------


def trips_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = dt.date(2021, 1, 1),
    end: dt.date | None = dt.date(2022, 12, 31),
) -> DataFrame:
    """Daily summaries of a chosen range of dates."""
    return planning.trips_in_date_range(marts.daily_summaries(Inputs(spark, data_dir).valid), start, end)


def area_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per origin area and hour, in total and per day with trips."""
    return planning.area_hourly_profile(Inputs(spark, data_dir).valid)


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that fill or empty, per weekday and hour of the recent twelve months."""
    inp = Inputs(spark, data_dir)
    return planning.station_rebalancing_need(inp.recent, inp.static)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken from and brought to each station without a rental, per month."""
    return planning.bike_relocations(Inputs(spark, data_dir).fact)


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through each day."""
    inp = Inputs(spark, data_dir)
    return planning.station_stock_need(inp.valid, inp.dim_stations)


def station_demand_forecast(spark: SparkSession, data_dir: str, first_date: dt.date | None = None) -> DataFrame:
    """Departures expected per station and hour for four weeks, beside those of the latest four weeks."""
    return planning.station_demand_forecast(Inputs(spark, data_dir).valid, first_date)
