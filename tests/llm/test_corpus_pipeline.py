import corpus_pipeline
import pandas as pd
from pyspark.sql import functions as F


def test_quality_is_scored_in_small_batches(spark, sf0001, monkeypatch):
    def few(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids) <= 500] * len(ids))

    def accept_small_batches(docs, labels):
        return docs.select("doc_id", F.pandas_udf(few, "boolean")("doc_id").alias("accepted"))

    monkeypatch.setattr(corpus_pipeline, "score_quality", accept_small_batches)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(0, 3000, 1, 1).withColumnRenamed("id", "doc_id")
    assert corpus_pipeline.accept_quality(spark, docs, sf0001).count() == 3000
    assert spark.conf.get(name) == before
