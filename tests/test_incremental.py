"""Merging the export feed into stored tables gives what a full rebuild gives, and writes only what changed."""

from collections import Counter

from pyspark.sql import functions as F

from pedalflow.operators import feed
from pedalflow.plans import refresh
from pedalflow.plans.inputs import Inputs
from pedalflow.sources import schemas
from pedalflow.sources.store import Store


# A few months are enough, and each month is a file.
RECENT = "start_date is null or start_date >= unix_micros(timestamp'2024-04-01')"


def build(inp, trips, layout):
    draft = layout.store(inp.spark).draft()
    refresh._load(draft, trips, inp.raw_stations)
    draft.publish()
    refresh.star_build(trips, inp.raw_stations, layout)
    refresh.analytics_refresh(inp.spark, layout)
    return layout.store(inp.spark)


def rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def test_merge_equals_a_full_rebuild(spark, sf0001, scratch):
    inp = Inputs(spark, sf0001)
    trips, exports = inp.raw_trips.where(RECENT), inp.feed.where(RECENT)
    layout = refresh.Layout(f"{scratch}/merged")
    store = build(inp, trips, layout)
    before = store.version()
    report = {r.table_name: r for r in refresh.incremental_refresh(spark, exports, inp.checks, layout, "a").collect()}
    assert list(report) == list(refresh.TRIP_TABLES)
    full = build(inp, feed.merge_feed(trips, exports), refresh.Layout(f"{scratch}/full"))
    for name, found in report.items():
        old, merged = rows(store.read(name, before)), rows(store.read(name))
        assert merged == rows(full.read(name)), name
        changes = (merged.total(), (old - merged).total(), (merged - old).total())
        assert (found.row_count, found.rows_removed, found.rows_added) == changes, name
    after = store.version()
    for name in ("cycle_hire_raw", "fact_trips"):
        assert set(before.tables[name].parts.items()) & set(after.tables[name].parts.items()), name
    again = refresh.incremental_refresh(spark, exports, inp.checks, layout, "b").collect()
    assert {(r.rows_removed, r.rows_added) for r in again} == {(0, 0)}
    assert all(store.version().tables[name] == after.tables[name] for name in refresh.TRIP_TABLES)
    assert refresh.read_history(spark, layout.history).select("run_id").distinct().count() == 2


def test_months_merged_behind_a_closed_gate_are_made_up_for(spark, odd_dir, scratch):
    inp = Inputs(spark, odd_dir)
    trips, exports = inp.raw_trips.where(RECENT), inp.feed.where(RECENT)
    layout = refresh.Layout(f"{scratch}/merged")
    store = build(inp, trips, layout)
    before = {name: rows(store.read(name)) for name in refresh.TRIP_TABLES}
    refresh.incremental_refresh(spark, exports, inp.checks, layout, "closed")  # too many rows without a station
    for name in refresh.TRIP_TABLES:
        assert (rows(store.read(name)) == before[name]) == (name in refresh.ANALYTICS_TABLES), name
    refresh.incremental_refresh(spark, exports, inp.checks.limit(0), layout, "open")
    full = build(inp, feed.merge_feed(trips, exports), refresh.Layout(f"{scratch}/full"))
    assert all(rows(store.read(name)) == rows(full.read(name)) for name in refresh.TRIP_TABLES)


def test_changes_of_trips_are_told_from_the_changed_rentals_alone(spark):
    trips = spark.createDataFrame([(1, None, 5), (1, 5, None), (2, 5, 5), (2, 5, 5), (None, 5, 5)], "rental_id long, a long, b long")
    digests = Counter(tuple(r) for r in refresh._digests(trips).collect())
    assert sorted((rental, times) for (rental, _), times in digests.items()) == [(1, 1), (1, 1), (2, 2)]


def test_merged_months_are_written_without_a_shuffle(spark, scratch):
    trip = lambda rental, bike: (rental, 1_700_000_000_000_000, 1_700_000_600_000_000, 600, bike, 1, "Dock", 2, "Pier")
    trips = spark.createDataFrame([trip(i, 1) for i in range(40)], schemas.RAW_TRIPS).repartition(4)
    exports = spark.createDataFrame([trip(7, 2)], schemas.RAW_TRIPS).withColumn("exported_at", F.current_timestamp())
    draft = Store(spark, scratch).draft()
    refresh._load(draft, trips, spark.range(1))
    assert refresh.merge_trips(draft, exports) == {"2023-11"}
    merged = draft.read("cycle_hire_raw")
    assert merged.where("bike_id = 2").count() == 1 and merged.count() == 40
    assert len(merged.inputFiles()) > 1
