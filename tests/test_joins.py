from collections import Counter

from pyspark.sql import functions as F

from pedalflow.operators.joins import _may_match, with_keys, without_keys


def test_only_rows_that_may_match_reach_the_join(spark):
    rows = spark.range(-20_000, 80_000).select("id", F.lit("x").alias("name"))
    rows = rows.unionByName(rows.where("id < -19990")).unionByName(rows.limit(3).withColumn("id", F.lit(None).cast("long")))
    keys = spark.range(-100_000, 0, 7).select("id").unionByName(spark.range(-70, 0, 7))
    listed = {row[0] for row in keys.collect()}
    given = Counter(row[0] for row in rows.collect())

    found = Counter(row[0] for row in with_keys(rows, keys, "id").collect())
    others = Counter(row[0] for row in without_keys(rows, keys, "id").collect())
    assert found == Counter({key: n for key, n in given.items() if key in listed})
    assert others == Counter({key: n for key, n in given.items() if key not in listed})

    may = _may_match(rows, keys, "id").where("_may").count()
    assert sum(found.values()) <= may < sum(found.values()) + 0.1 * sum(given.values())


def test_no_keys_match_nothing(spark):
    rows = spark.range(5)
    assert with_keys(rows, rows.limit(0), "id").count() == 0
    assert without_keys(rows, rows.limit(0), "id").count() == 5
