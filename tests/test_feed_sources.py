"""The streamed feed from one file, from a folder of parts, and after it was published anew."""

import os
import shutil

from pedalflow.operators import dashboard
from pedalflow.plans import pipeline_jobs, refresh

FEED = "cycle_hire_feed.parquet"


def latest(spark, folder):
    return sorted(tuple(r) for r in pipeline_jobs.feed_stream_ingest(spark, folder).select("rental_id", "duration").collect())


def test_a_folder_of_parts_gives_the_rows_of_one_file_and_new_files_are_read(spark, sf0001, scratch):
    parts, single = os.path.join(scratch, "parts"), os.path.join(scratch, "single")
    feed = spark.read.parquet(os.path.join(sf0001, FEED))
    feed.repartition(3).write.parquet(os.path.join(parts, FEED))
    expected = latest(spark, sf0001)
    assert expected and latest(spark, parts) == expected == latest(spark, parts)

    os.makedirs(single)
    feed.limit(50).coalesce(1).write.parquet(os.path.join(scratch, "early"))
    part = next(f for f in os.listdir(os.path.join(scratch, "early")) if f.startswith("part-"))
    shutil.copyfile(os.path.join(scratch, "early", part), os.path.join(single, FEED))
    assert 0 < len(latest(spark, single)) < len(expected)
    shutil.copyfile(os.path.join(sf0001, FEED), os.path.join(single, FEED))
    assert latest(spark, single) == expected


def test_run_ids_that_look_like_numbers_stay_text(spark, scratch):
    row = {c: None for c in refresh.HISTORY_COLUMNS} | {"suite": "s"}
    schema = ", ".join(f"{c} string" for c in refresh.HISTORY_COLUMNS)
    for run in ("007", "010"):
        refresh.append_history(spark.createDataFrame([row], schema), run, os.path.join(scratch, "history"))
    assert {r.run_id for r in refresh.read_history(spark, os.path.join(scratch, "history")).collect()} == {"007", "010"}


def test_area_figures_without_any_area(spark):
    top = spark.createDataFrame(
        [("Dock", None, 3, 4), ("Pier", None, 1, 1)],
        "station_name string, station_area string, trips_started long, trips_ended long",
    )
    assert [tuple(r) for r in dashboard.area_kpis(top).collect()] == [(None, None, None, 2, 0)]
