"""The refresh pipeline: load, export, gate, history and reruns."""

import os

from pyspark.sql import functions as F

from pedalflow.operators import marts, quality
from pedalflow.plans import pipeline_jobs, refresh
from pedalflow.plans.inputs import Inputs
from pedalflow.sources import interchange, raw, schemas


def _layout(scratch):
    return refresh.Layout(os.path.join(scratch, "warehouse"))


def _tables(df):
    return {r.table_name: (r.written, r.row_count) for r in df.collect()}


def test_avro_export_reads_back_the_same_rows(spark, odd_dir, scratch):
    inp = Inputs(spark, odd_dir)
    layout = _layout(scratch)
    out = {r.table_name: r for r in refresh.export_raw_tables(spark, {raw.TRIPS: inp.raw_trips}, layout).collect()}
    assert out[raw.TRIPS].shard_count >= 1 and out[raw.TRIPS].row_count == inp.raw_trips.count()
    back = refresh.load_export(spark, layout.export(raw.TRIPS), schemas.RAW_TRIPS, "avro")
    assert back.schema == inp.raw_trips.schema
    assert back.exceptAll(inp.raw_trips).count() == 0 and inp.raw_trips.exceptAll(back).count() == 0


def test_raw_load_is_byte_for_byte_and_rerun_is_idempotent(spark, odd_dir, scratch):
    layout = _layout(scratch)
    args = (spark, raw.table_file(odd_dir, raw.TRIPS), raw.table_file(odd_dir, raw.STATIONS), layout)
    first = _tables(refresh.raw_load(*args).withColumn("written", F.lit(True)))
    second = _tables(refresh.raw_load(*args).withColumn("written", F.lit(True)))
    assert first == second
    stored = layout.store(spark).read(raw.TRIPS)
    src = Inputs(spark, odd_dir).raw_trips
    assert stored.exceptAll(src).count() == 0 and src.exceptAll(stored).count() == 0


def test_open_gate_refreshes_and_a_rerun_changes_nothing(spark, sf0001, scratch):
    layout = _layout(scratch)
    checks = Inputs(spark, sf0001).checks
    args = (spark, raw.table_file(sf0001, raw.TRIPS), raw.table_file(sf0001, raw.STATIONS), checks, layout)
    first = _tables(refresh.scheduled_refresh(*args, run_id="r1"))
    assert all(w for w, _ in first.values()) and len(first) == 16
    daily1 = layout.store(spark).read("daily_summaries").collect()
    second = _tables(refresh.scheduled_refresh(*args, run_id="r2"))
    assert first == second
    assert sorted(daily1) == sorted(layout.store(spark).read("daily_summaries").collect())
    hist = refresh.read_history(spark, layout.history)
    assert hist.select("run_id").distinct().count() == 2
    assert hist.where("run_id = 'r1'").count() == hist.where("run_id = 'r2'").count()


def test_tables_rolled_up_from_stored_partials_equal_the_direct_reports(spark, odd_dir, scratch):
    layout = _layout(scratch)
    inp = Inputs(spark, odd_dir)
    refresh.star_build(inp.raw_trips, inp.raw_stations, layout)
    refresh.analytics_refresh(spark, layout)
    rolled_up = [
        "daily_summaries",
        "weekly_summaries",
        "monthly_summaries",
        "hourly_counts",
        "trip_duration_histogram",
        "duration_band",
        "return_to_origin",
    ]
    for name in rolled_up:
        direct = getattr(marts, name)(inp.valid)
        stored = layout.store(spark).read(name).select(*direct.columns)
        assert stored.count() > 0, name
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0, name


def test_closed_gate_writes_the_star_but_leaves_analytics_untouched(spark, sf0001, scratch):
    layout = _layout(scratch)
    inp = Inputs(spark, sf0001)
    args_ok = (spark, raw.table_file(sf0001, raw.TRIPS), raw.table_file(sf0001, raw.STATIONS), inp.checks, layout)
    before = _tables(refresh.scheduled_refresh(*args_ok, run_id="ok"))
    # A made-up staging check that every run fails: bike ids must lie in [0, 1].
    failing = spark.createDataFrame(
        [(999, quality.STAGING_SUITE, "stg_trips", quality.BETWEEN, "bike_id", 0.0, 1.0, 1.0, None)],
        schemas.QUALITY_CHECKS,
    )
    args_bad = args_ok[:3] + (inp.checks.unionByName(failing), layout)
    after = _tables(refresh.scheduled_refresh(*args_bad, run_id="bad"))
    for t in refresh.ANALYTICS_TABLES:
        assert after[t] == (False, before[t][1])
    for t in refresh.RAW_TABLES + refresh.STAR_TABLES:
        assert after[t][0] is True
    gate = refresh.read_history(spark, layout.history).where("run_id = 'bad' AND check_id = 999").first()
    assert gate.success is False


def test_closed_gate_on_a_fresh_warehouse_reports_no_counts(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    failing = spark.createDataFrame(
        [(999, quality.STAGING_SUITE, "stg_trips", quality.BETWEEN, "bike_id", 0.0, 1.0, 1.0, None)],
        schemas.QUALITY_CHECKS,
    )
    out = _tables(
        refresh.scheduled_refresh(
            spark,
            raw.table_file(sf0001, raw.TRIPS),
            raw.table_file(sf0001, raw.STATIONS),
            inp.checks.unionByName(failing),
            _layout(scratch),
            run_id="bad",
        )
    )
    assert all(out[t] == (False, None) for t in refresh.ANALYTICS_TABLES)


def test_history_rerun_of_a_run_id_replaces_it(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    path = _layout(scratch).history
    for _ in range(2):
        refresh.raw_quality_report(inp.raw_trips, inp.checks, path, "same")
    refresh.raw_quality_report(inp.raw_trips, inp.checks, path, "other")
    hist = refresh.read_history(spark, path)
    n_checks = inp.checks.where(F.col("suite") == quality.RAW_SUITE).count()
    assert hist.where("run_id = 'same'").count() == n_checks
    assert hist.count() == 2 * n_checks


def test_raw_suite_fails_and_staging_suite_passes(spark, sf001):
    inp = Inputs(spark, sf001)
    raw_ok = refresh.run_suite(inp.raw_trips, inp.checks, quality.RAW_SUITE).agg(F.bool_and("success")).first()[0]
    gate = refresh.staging_quality_gate(inp.stg_trips, inp.checks, None, "x")
    assert raw_ok is False
    assert gate.is_open is True


def test_each_adhoc_quality_run_stays_in_the_history(spark, sf001):
    history = pipeline_jobs._layout(spark, sf001, "quality_runs").history

    def runs() -> int:
        return refresh.read_history(spark, history).select("run_id").distinct().count()

    pipeline_jobs.raw_quality_report(spark, sf001)
    before = runs()
    pipeline_jobs.raw_quality_report(spark, sf001)
    assert runs() == before + 1


def test_undone_refresh_brings_back_all_tables(spark, sf0001, scratch):
    inp, layout = Inputs(spark, sf0001), _layout(scratch)
    refresh.refresh_tables(inp.raw_trips, inp.raw_stations, inp.checks, layout, "good")
    good = layout.store(spark).latest()
    refresh.refresh_tables(inp.raw_trips.limit(9), inp.raw_stations, inp.checks.limit(0), layout, "bad")
    counts = {r.table_name: (r.undone_row_count, r.row_count) for r in refresh.undo_refresh(spark, layout, good).collect()}
    assert counts["fact_trips"] == (9, inp.raw_trips.count()) and len(counts) == 16
    assert refresh.read_history(spark, layout.history).where("run_id = 'bad'").count() == 0  # it had no checks
    assert all(row is None for row, _ in [(r.row_count, r) for r in refresh.undo_refresh(spark, layout, 0).collect()])


def test_transfer_ignores_shards_left_behind(spark, odd_dir, scratch):
    inp, layout = Inputs(spark, odd_dir), _layout(scratch)
    stale = os.path.join(layout.export(raw.TRIPS), "stopped-run")
    interchange.export_table(inp.raw_trips, stale)
    sources = {raw.TRIPS: inp.raw_trips, raw.STATIONS: inp.raw_stations}
    for _ in range(2):
        counts = {r.table_name: (r.source_rows, r.loaded_rows) for r in refresh.raw_transfer(sources, layout).collect()}
        assert counts == {name: (df.count(), df.count()) for name, df in sources.items()}
    for name, source in sources.items():
        stored = layout.store(spark).read(name)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in source.schema]
        assert stored.exceptAll(source).count() == source.exceptAll(stored).count() == 0
    assert os.listdir(layout.export(raw.TRIPS)) == ["stopped-run"]
