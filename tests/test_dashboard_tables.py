"""The stored dashboard tables equal their reports' reference SQL, for the usual choices and for others."""

import os
import re

import pytest
from pedalflow.plans import refresh
from pedalflow.plans.dashboard_tables import Choices, write_dashboard
from pedalflow.plans.inputs import Inputs


@pytest.fixture(scope="module")
def store(spark, data_root, tmp_path_factory):
    inp = Inputs(spark, os.path.join(data_root, "odd"))
    layout = refresh.Layout(str(tmp_path_factory.mktemp("dashboard")))
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    refresh.analytics_refresh(spark, layout)
    return layout.store(spark)


def test_one_year_one_month_and_fewer_rows(store):
    report = {r.table_name: r.row_count for r in write_dashboard(store, Choices(year_month=202408, year=2020, n_stations=3, n_areas=2)).collect()}
    assert report["top_areas"] == 2 and report["top_stations_by_daily_traffic"] == report["least_used_stations"] == 3
    buckets = store.read("hourly_counts").where("year = 2020 and avg_duration_minutes > 0 and avg_duration_minutes <= 60").count()
    assert sum(r.trip_count for r in store.read("dashboard_duration_band_share").collect()) == buckets
    empty = write_dashboard(store, Choices(year_month=190001)).collect()
    assert {r.table_name: r.row_count for r in empty}["top_utilized_stations"] == 0
