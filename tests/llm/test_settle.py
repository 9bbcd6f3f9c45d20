import os
import time
from urllib.parse import urlparse

from pyspark.sql import functions as F

from pedalflow.llm import components
from pedalflow.llm.components import connected_components
from pedalflow.llm.settle import discard, settled, stored


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}


def test_shuffle_files_of_finished_steps_are_deleted(spark):
    before = _shuffle_files(spark)
    counts = settled(spark.range(20_000).groupBy((F.col("id") % 1000).alias("key")).count())
    made = _shuffle_files(spark) - before
    assert made
    assert counts.count() == 1000
    until = time.time() + 30
    while made & _shuffle_files(spark) and time.time() < until:
        settled(spark.range(1))
        time.sleep(0.2)
    assert not made & _shuffle_files(spark)


def test_only_stored_frames_are_deleted(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    given, frame, other = spark.read.parquet(f"{scratch}/given"), stored(spark.range(5)), stored(spark.range(7))
    (folder,) = {os.path.dirname(urlparse(name).path) for name in frame.inputFiles()}
    discard(given, frame)
    assert not os.path.exists(folder)
    assert (given.count(), other.count()) == (3, 7)


def test_few_links_are_not_dealt_out_to_many_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        found = connected_components(spark.createDataFrame([(1, 2), (3, 2), (9, 8), (8, 7), (5, 5)], "a long, b long"))
        assert {tuple(row) for row in found.collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 7)}
        assert found.rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset(name)


def test_links_that_are_stars_need_no_step(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "settled", lambda df: steps.append(df) or settled(df))
    found = connected_components(spark.createDataFrame([(1, 2), (3, 1), (5, 9), (9, 5)], "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)}
    assert len(steps) == 1
