"""Invariants that must hold on the given tables, including the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import dashboard, marts, quality, staging, star
from pedalflow.plans import pipeline_jobs
from pedalflow.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    return Inputs(spark, os.path.join(data_root, request.param))


def test_raw_staged_and_fact_row_counts_are_equal(inputs):
    n = inputs.raw_trips.count()
    assert inputs.stg_trips.count() == n
    assert inputs.fact.count() == n
    assert inputs.dim_stations.count() == inputs.raw_stations.count()


def test_counts_of_the_summaries_add_up_to_the_valid_trips(inputs):
    started = inputs.valid.where(F.col("trip_start").isNotNull())
    n_rows = started.count()
    n_ids = started.where(F.col("rental_id").isNotNull()).count()

    def total(df, c="trip_count"):
        return df.agg(F.sum(c)).first()[0]

    assert total(marts.weekly_summaries(inputs.valid)) == n_ids
    assert total(marts.monthly_summaries(inputs.valid)) == n_ids
    assert total(marts.hourly_counts(inputs.valid)) == n_ids
    assert total(marts.trip_duration_histogram(inputs.valid)) == n_rows
    assert total(marts.duration_band(inputs.valid)) == n_rows
    assert total(marts.return_to_origin(inputs.valid), "total_trips") == n_rows
    daily = marts.daily_summaries(inputs.valid)
    assert total(daily) == inputs.valid.where(F.col("rental_id").isNotNull()).count()


def test_station_tables_agree(inputs):
    top = marts.top_stations(inputs.valid, inputs.dim_stations)
    gap = marts.station_demand_supply_gap(inputs.valid, inputs.dim_stations)
    a = top.select("station_id", "year", "month", "trips_started", "trips_ended")
    b = gap.select("station_id", "year", "month", "trips_started", "trips_ended")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    derived = marts.gap_from_top_stations(top)
    assert derived.exceptAll(gap).count() == 0 and gap.exceptAll(derived).count() == 0


def test_repair_summary_balances(inputs):
    s = quality.station_repair_summary(inputs.resolved)
    bad = s.where(
        (F.col("raw_null") + F.col("raw_unknown") != F.col("repaired") + F.col("unresolved"))
        | (F.col("raw_null") > F.col("trips"))
        | (F.col("repaired") > F.col("trips"))
    )
    assert bad.count() == 0
    assert s.where(F.col("role") == "start").agg(F.sum("trips")).first()[0] == inputs.raw_trips.count()


def test_staged_start_ids_are_all_registry_ids(spark, inputs):
    keys = staging.valid_station_keys(inputs.stg_stations)
    rep = quality.in_set_report(inputs.stg_trips, "start_station_id", keys, "station_id").first()
    assert rep.unexpected_count == 0 and rep.success


def test_date_dimension_holds_every_start_and_end_date_once(inputs):
    dates = star.dim_dates(inputs.stg_trips)
    assert dates.count() == dates.select("date").distinct().count()
    observed = inputs.stg_trips.select(
        F.explode(F.array(F.to_date("start_date"), F.to_date("end_date"))).alias("date")
    ).distinct()
    assert observed.count() == dates.count()


def test_quarter_hour_profile_has_all_96_cells(inputs):
    assert dashboard.quarter_hour_profile(marts.hourly_counts(inputs.valid)).count() == 96


def test_duplicate_rentals_find_every_repeated_id(inputs):
    dups = quality.duplicate_keys(inputs.raw_trips, "rental_id")
    expected = (
        inputs.raw_trips.where(F.col("rental_id").isNotNull()).groupBy("rental_id").count().where("count > 1")
    )
    assert dups.count() == expected.count()
    assert dups.where(F.col("distinct_versions") > F.col("occurrences")).count() == 0


def test_model_tests_match_a_direct_count(spark, inputs):
    got = {r.check_id: (r.failures, r.status) for r in pipeline_jobs.model_tests(spark, inputs.data_dir).collect()}
    relations = {
        "stg_trips": inputs.stg_trips,
        "stg_stations": inputs.stg_stations,
        "fact_trips": inputs.fact,
        "dim_stations": inputs.dim_stations,
        "dim_dates": star.dim_dates(inputs.stg_trips),
    }
    for r in inputs.checks.where(F.col("suite") == "model_tests").collect():
        rel = relations.get(r.table_name)
        if rel is None:
            assert got[r.check_id] == (None, "missing_model")
            continue
        if r.expectation_type == "not_null":
            n = rel.where(F.col(r.column_name).isNull()).count()
        else:
            n = rel.where(F.col(r.column_name).isNotNull()).groupBy(r.column_name).count().where("count > 1").count()
        assert got[r.check_id] == (n, "pass" if n == 0 else "fail"), r
