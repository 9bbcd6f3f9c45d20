"""Feed merge, corrections, incremental refresh and the streaming ingest."""

import datetime as dt
import os

from fixtures import micros, stations
from pyspark.sql import functions as F

from pedalflow.operators import feed, marts, staging, star
from pedalflow.plans import pipeline_jobs
from pedalflow.plans.inputs import Inputs
from pedalflow.sources import schemas
from pedalflow.streaming import feed_stream

T0 = dt.datetime(2024, 9, 1, 0, 0)


def _feed_row(hour, rental_id, start, duration, start_id=1, start_name="Alder Row, North"):
    s = micros(start) if start else None
    e = None if s is None or duration is None else s + duration * 1_000_000
    return (T0 + dt.timedelta(hours=hour), rental_id, s, e, duration, 7, start_id, start_name, 2, "Birch Lane, South")


# Made-up export batches: rental 10 corrected twice, 11 replayed, 12 invalid,
# 13 arriving three days late, 14 renamed station with an unknown id.
BATCHES = [
    [
        _feed_row(0, 10, "2024-08-31T22:00", 600),
        _feed_row(0, 11, "2024-08-31T22:30", 300),
        _feed_row(0, None, "2024-08-31T22:30", 300),
    ],
    [
        _feed_row(1, 10, "2024-08-31T22:00", 900),
        _feed_row(1, 11, "2024-08-31T22:30", 300),
        _feed_row(1, 12, "2024-08-31T23:00", -5),
        _feed_row(1, 14, "2024-08-31T23:10", 400, start_id=999, start_name=" ALDER ROW, NORTH"),
    ],
    [
        _feed_row(2, 10, "2024-08-31T22:00", 1200),
        _feed_row(74, 13, "2024-08-29T20:00", 700),
    ],
]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch-{i:03d}")
        )


def _landing(spark, scratch, batches):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    tmp = os.path.join(scratch, "staging")
    _write_batches(spark, tmp, batches)
    for i in range(len(batches)):
        src = os.path.join(tmp, f"batch-{i:03d}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, part), os.path.join(landing, f"export-{i:03d}.parquet"))
    return landing


def _all_feed(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], schemas.FEED)


def test_latest_version_wins_and_invalid_rows_are_quarantined(spark, scratch):
    landing = _landing(spark, scratch, BATCHES)
    store = feed_stream.StreamStore(os.path.join(scratch, "ingest"))
    stream = feed_stream.feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.drain(feed_stream.start_ingest(stream, store))
    cur = {r.rental_id: r.duration for r in feed_stream.current_versions(spark, store).collect()}
    assert cur == {10: 1200, 11: 300, 13: 700, 14: 400}
    reasons = sorted((r.rental_id or 0, r.reason) for r in feed_stream.quarantine(spark, store).collect())
    assert reasons == [(0, "null_rental_id"), (12, "negative_duration")]


def test_stream_restart_and_replayed_batch_change_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staging_dir = os.path.join(scratch, "staging")
    _write_batches(spark, staging_dir, BATCHES)
    store = feed_stream.StreamStore(os.path.join(scratch, "ingest"))

    def publish(i):
        src = os.path.join(staging_dir, f"batch-{i:03d}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, part), os.path.join(landing, f"export-{i:03d}.parquet"))

    def run():
        stream = feed_stream.feed_stream(spark, landing, max_files_per_trigger=1)
        feed_stream.drain(feed_stream.start_ingest(stream, store))

    publish(0)
    run()
    publish(1)
    run()
    # Simulate a crash after the last batch wrote its output but before it
    # committed: drop its commit record so the restart re-runs that batch.
    commits = os.path.join(store.checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    publish(2)
    run()
    run()
    versions = spark.read.parquet(store.table("versions"))
    assert versions.count() == sum(1 for b in BATCHES for r in b if r[1] is not None and r[4] >= 0)
    expected = feed.latest_versions(_all_feed(spark).where("rental_id IS NOT NULL AND duration >= 0"))
    got = feed_stream.current_versions(spark, store)
    assert got.select(expected.columns).exceptAll(expected).count() == 0
    assert got.count() == expected.count()


def test_departures_set_aside_late_rows_and_count_each_rental_once(spark, scratch):
    landing = _landing(spark, scratch, BATCHES)
    store = feed_stream.StreamStore(os.path.join(scratch, "departures"))
    feed_stream.drain(feed_stream.start_departures(feed_stream.feed_stream(spark, landing), store))
    stg = staging.stage_stations(stations(spark))
    got = {(r.start_station_id, r.hour_start): r.departures for r in feed_stream.hourly_departures(spark, store, stg).collect()}
    assert got == {
        (1, dt.datetime(2024, 8, 31, 22, 0)): 2,
        (1, dt.datetime(2024, 8, 31, 23, 0)): 2,
    }
    late = {r.rental_id for r in feed_stream.late_side_output(spark, store).collect()}
    assert late == {13, None}


def test_merge_replaces_every_copy_of_a_fed_rental_and_is_idempotent(spark):
    raw = spark.createDataFrame(
        [
            (10, micros("2024-08-31T22:00"), None, 100, 7, 1, "a", 2, "b"),
            (10, micros("2024-08-31T22:00"), None, 100, 7, 1, "a", 2, "b"),
            (20, micros("2024-08-30T08:00"), None, 500, 7, 1, "a", 2, "b"),
            (None, micros("2024-08-30T09:00"), None, 500, 7, 1, "a", 2, "b"),
        ],
        schemas.RAW_TRIPS,
    )
    fd = _all_feed(spark)
    once = feed.merge_feed(raw, fd)
    twice = feed.merge_feed(once, fd)
    assert sorted((r.rental_id or -1, r.duration) for r in once.collect()) == sorted(
        [(-1, 500), (20, 500), (10, 1200), (11, 300), (12, -5), (13, 700), (14, 400)]
    )
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_incremental_daily_refresh_equals_a_full_recompute(spark, sf001):
    inc = pipeline_jobs.incremental_daily_refresh(spark, sf001)
    inp = Inputs(spark, sf001)
    merged = feed.merge_feed(inp.raw_trips, inp.feed)
    full = marts.daily_summaries(marts.valid_trips(star.build_fact(merged, inp.stg_stations)))
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_corrections_list_only_changed_fields(spark):
    raw = spark.createDataFrame(
        [(10, micros("2024-08-31T22:00"), micros("2024-08-31T22:10"), 600, 7, 1, "Alder Row, North", 2, "Birch Lane, South")],
        schemas.RAW_TRIPS,
    )
    got = {(r.rental_id, r.field, r.raw_versions) for r in feed.feed_corrections(raw, _all_feed(spark)).collect()}
    assert got == {(10, "duration", 1), (10, "end_date", 1)}


def test_quarantine_reason_order(spark):
    q = feed.quarantined(_all_feed(spark)).select("reason", F.col("rental_id")).collect()
    assert sorted((r.rental_id or 0, r.reason) for r in q) == [(0, "null_rental_id"), (12, "negative_duration")]
