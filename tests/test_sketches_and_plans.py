"""Sketch accuracy against exact answers, and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import flows, marts, quality
from pedalflow.plans import catalog
from pedalflow.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_sketches_stay_within_five_percent(spark, sf001):
    valid = Inputs(spark, sf001).valid.where(F.col("trip_start").isNotNull())
    approx = flows.approx_monthly_bikes(valid)
    exact = valid.groupBy(F.year("trip_start").alias("year"), F.month("trip_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("bike_id").alias("bikes"),
        F.countDistinct("start_station_id").alias("stations"),
    )
    j = approx.join(exact, ["year", "month"])
    assert j.count() == exact.count() == approx.count()
    bad = j.where(
        (F.col("trips") != F.col("n"))
        | (F.abs(F.col("distinct_bikes") - F.col("bikes")) > 0.05 * F.col("bikes"))
        | (F.abs(F.col("distinct_start_stations") - F.col("stations")) > 0.05 * F.col("stations"))
    )
    assert bad.count() == 0


def test_percentile_sketch_rank_error_within_one_percent(spark, sf001):
    valid = Inputs(spark, sf001).valid.where(F.col("trip_start").isNotNull())
    keyed = valid.select(
        F.year("trip_start").cast("long").alias("year"), F.month("trip_start").cast("long").alias("month"), "duration"
    )
    approx = flows.approx_duration_percentiles(valid)
    for q, col in [(0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")]:
        j = keyed.join(approx.select("year", "month", "trips", col), ["year", "month"])
        ranks = j.groupBy("year", "month", "trips").agg(
            F.count_if(F.col("duration") <= F.col(col)).alias("le"),
            F.count_if(F.col("duration") < F.col(col)).alias("lt"),
        )
        bad = ranks.where(
            (F.col("le") < (q - 0.01) * F.col("trips")) | (F.col("lt") > (q + 0.01) * F.col("trips"))
        )
        assert bad.count() == 0, q


@pytest.mark.parametrize("name", ["top_stations", "station_demand_supply_gap", "route_matrix", "busiest_station"])
def test_no_nested_loop_or_cartesian_join(spark, sf001, name):
    plan = _plan(catalog.JOBS[name](spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_evaluation_in_any_report(spark, sf001):
    for name in ["daily_summaries", "route_popularity", "trend_kpis", "duration_kpis", "validate_suite", "fact_trips"]:
        plan = _plan(catalog.JOBS[name](spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_station_lookups_are_broadcast_and_the_trips_are_not_shuffled_for_them(spark, sf001):
    plan = _plan(Inputs(spark, sf001).fact)
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_duration_filter_and_column_pruning_reach_the_scan(spark, sf001):
    daily = marts.daily_summaries(Inputs(spark, sf001).valid)
    text = daily._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(duration,60)" in text and "LessThanOrEqual(duration,14400)" in text
    assert "bike_id" not in text


def test_a_suite_scans_its_table_once(spark, sf001):
    inp = Inputs(spark, sf001)
    res = quality.evaluate_checks(
        inp.raw_trips, quality.suite_checks(inp.checks, quality.RAW_SUITE), quality.suite_value_sets(inp.checks, quality.RAW_SUITE)
    )
    plan = _plan(res)
    assert plan.count("cycle_hire_raw.parquet") == 1


def test_per_weekday_top_k_runs_a_partial_limit_before_the_shuffle(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = flows.top_routes_by_weekday(inp.valid, inp.dim_stations)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
