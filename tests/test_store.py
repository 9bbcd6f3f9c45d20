"""Stored tables change at once, and a stopped run changes nothing."""

import pytest
from pyspark.sql import functions as F

from pedalflow.sources.store import PART, Store
from pedalflow.sources.tables import overwrite_table, read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_keep_the_old_table_when_a_write_stops(spark, scratch):
    overwrite_table(spark.range(3), scratch)
    stops = spark.range(100, numPartitions=4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(stops, scratch)
    assert rows(read_table(spark, scratch)) == [(0,), (1,), (2,)]
    overwrite_table(spark.range(1), scratch)
    assert rows(read_table(spark, scratch)) == [(0,)]


def test_tables_appear_together_and_can_be_restored(spark, scratch):
    store = Store(spark, scratch)
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", spark.range(3))
    assert store.latest() == 0 and not store.version().tables
    first = draft.publish()
    later = store.draft()
    later.replace("a", spark.range(5).where("id > 9"))
    later.replace("c", spark.range(1))
    later.publish()
    assert store.read("a").count() == 0 and store.read("c").count() == 1
    for _ in range(2):
        store.restore(first)
        assert store.read("a").count() == 2 and "c" not in store.version().tables


def test_untouched_parts_keep_their_files(spark, scratch):
    store = Store(spark, scratch)
    draft = store.draft()
    draft.replace("t", spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], f"n long, {PART} string"))
    draft.publish()
    before = store.version().tables["t"].parts
    draft = store.draft()
    draft.replace("t", spark.createDataFrame([(20, "y"), (21, "y")], f"n long, {PART} string"), parts=["y", "z"])
    assert draft.changed_parts("t") == {"y", "z"}
    draft.publish()
    after = store.version().tables["t"].parts
    assert rows(store.read("t")) == [(1,), (20,), (21,)] and after["x"] == before["x"] and set(after) == {"x", "y"}
    with pytest.raises(ValueError):
        store.draft().replace("t", spark.createDataFrame([(1, "x")], f"n long, {PART} string"), parts=["y"])


def test_large_tables_are_written_where_their_rows_are(spark, scratch):
    store = Store(spark, scratch)
    draft = store.draft()
    rows_of_x = spark.range(100, numPartitions=4).withColumn(PART, F.lit("x"))
    files = [len(draft.replace("t", rows_of_x, shuffle=shuffle).inputFiles()) for shuffle in (True, False)]
    assert files == [1, 4] and draft.read("t").count() == 100


def test_two_runs_do_not_overwrite_each_other(spark, scratch):
    store = Store(spark, scratch)
    one, other = store.draft(), store.draft()
    one.replace("t", spark.range(1))
    other.replace("t", spark.range(2))
    one.publish()
    with pytest.raises(RuntimeError):
        other.publish()
    assert store.read("t").count() == 1
