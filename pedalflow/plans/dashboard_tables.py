"""The dashboard's tables for one set of choices, computed from the stored analytics tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pedalflow.operators import dashboard
from pedalflow.plans.together import together
from pedalflow.sources.store import Store


@dataclass(frozen=True)
class Choices:
    """What a user of the dashboard can choose.  None means the latest twelve months and all years."""

    hour: int = 8
    year_month: int | None = None
    year: int | None = None
    n_stations: int = 10
    n_areas: int = 5


def dashboard_tables(read: Callable[[str], DataFrame], chosen: Choices) -> dict[str, DataFrame]:
    """Each table of the dashboard by name; ``read`` gives an analytics table by name."""
    daily, hourly, top, static, routes = map(
        read, ["daily_summaries", "hourly_counts", "top_stations", "station_static", "route_popularity"]
    )
    buckets = dashboard.duration_buckets(hourly)
    flow = dashboard.hourly_net_flow(dashboard.recent_months(routes, year_month=chosen.year_month), chosen.hour)
    used = dashboard.station_utilization(flow, static)
    return {
        "yearly_summary": dashboard.yearly_summary(daily),
        "trend_kpis": dashboard.trend_kpis(daily),
        "monthly_trend": dashboard.monthly_trend(daily),
        "quarter_hour_profile": dashboard.quarter_hour_profile(hourly),
        "capacity_kpis": dashboard.capacity_kpis(static),
        "busiest_station": dashboard.busiest_station(static, top),
        "area_kpis": dashboard.area_kpis(top),
        "top_stations_by_daily_traffic": dashboard.top_stations_by_daily_traffic(top, daily, chosen.n_stations),
        "top_areas": dashboard.top_areas(top, chosen.n_areas),
        "top_stations_per_area": dashboard.top_stations_per_area(top, chosen.n_areas),
        "top_areas_centroid": dashboard.top_areas_centroid(top, chosen.n_areas),
        "route_matrix": dashboard.route_matrix(routes, chosen.hour, chosen.n_stations),
        "least_used_stations": dashboard.least_used_stations(dashboard.recent_months(routes), static, chosen.n_stations),
        "duration_kpis": dashboard.duration_kpis(buckets),
        "top_duration_year": dashboard.top_duration_year(buckets),
        "duration_band_share": dashboard.duration_band_share(buckets, chosen.year),
        "duration_distribution": dashboard.duration_distribution(buckets),
        "duration_by_hour": dashboard.duration_by_hour(buckets),
        "top_imbalanced_stations": dashboard.top_imbalanced_stations(used, chosen.n_stations),
        "top_utilized_stations": dashboard.top_utilized_stations(used, chosen.n_stations),
        "available_periods": dashboard.available_periods(buckets, routes),
    }


def write_dashboard(store: Store, chosen: Choices) -> DataFrame:
    """Replace the dashboard's tables in the store, all at once, and list their rows.

    The trips are not read: other choices cost only the small analytics tables
    and the months of routes that they need.
    """
    draft = store.draft()

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        return name, draft.replace(f"dashboard_{name}", df).count()

    tables = dashboard_tables(draft.read, chosen)
    rows = together(*[lambda name=name, df=df: write(name, df) for name, df in tables.items()])
    draft.publish()
    return store.spark.createDataFrame(rows, "table_name string, row_count long")
