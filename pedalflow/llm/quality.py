"""Document quality by co-training: one classifier reads the text, the other its metadata."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.settle import settled

#: Labelled documents, and unlabelled ones for the exchange, that training uses at most.
LABELLED_ROWS, POOL_ROWS = 8_000, 8_000
ROUNDS = 3
#: Partitions of the training rows.  With more, each of a classifier's hundreds of sums over them would take further stages.
TRAINING_PARTS = 4
#: A classifier passes on a label when it is at least this sure.
SURE = 0.98
#: What a passed-on label counts beside a given one: a view can't tell what only the other one sees, such as insults.
TOLD_WEIGHT = 0.05
#: Share of good documents that may be rejected.  It sets the probability below which documents are rejected.
GOOD_LOSS = 0.005
VIEWS = ("content", "metadata")
#: Numbers that the words of a text are hashed to.
WORD_SLOTS = 1 << 15
#: Weight of the shape of a text, so that its few figures count beside thousands of words.
SHAPE_WEIGHT = 10.0


def describe_text(text: str | None) -> tuple[int, int, np.ndarray, np.ndarray]:
    """A sparse vector, in the fields that Spark stores one in: which words occur anywhere in the text, hashed, then its shape.

    The shape is the shares of the 128 ASCII characters and of other bytes,
    distinct words and lines, and word length.
    """
    text = text or ""
    content = text.encode()
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    words, lines = content.split(), content.split(b"\n")
    shape = [
        *np.sqrt(counts[:128] / max(1, len(content))),
        counts[128:].sum() / max(1, len(content)),
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines),
        np.log1p(len(content) / max(1, len(words))),
    ]
    slots = sorted({crc32(word.encode()) % WORD_SLOTS for word in set(re.findall(r"\w+", text.lower()))})
    places = np.array([*slots, *range(WORD_SLOTS, WORD_SLOTS + len(shape))], np.int32)
    return 0, WORD_SLOTS + len(shape), places, np.append(np.ones(len(slots)), SHAPE_WEIGHT * np.array(shape))


def _features(docs: DataFrame) -> DataFrame:
    """doc_id with a vector for each view: ``content`` from the text, ``metadata`` from language, source and size.

    The content holds all words of the text, as a few insults make a document
    toxic that is normal prose otherwise.
    """

    def describe(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(describe_text, texts), columns=["type", "size", "indices", "values"])

    content = F.pandas_udf(describe, VectorUDT())("text")
    rows = docs.select(
        "doc_id",
        content.alias("content"),
        F.coalesce("lang", F.lit("unknown")).alias("lang"),
        F.coalesce("source", F.lit("unknown")).alias("source"),
        F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("size"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("worded"),
    )
    hasher = FeatureHasher(inputCols=["lang", "source", "size"], outputCol="metadata", numFeatures=256)
    return hasher.transform(rows).select("doc_id", "worded", *VIEWS)


def _fit(rows: DataFrame, view: str):
    """A classifier on one view; its score is the log odds."""
    learner = LogisticRegression(
        featuresCol=view, labelCol="label", weightCol="weight", maxIter=40,
        # words keep their scale: divided by their deviation, the rarest ones would count most
        standardization=view != "content", regParam=1e-3 if view == "content" else 1e-4,
        rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_probability", predictionCol=f"{view}_label",
    )
    return learner.fit(rows.coalesce(TRAINING_PARTS))


def _sure(view: str) -> Column:
    probability = vector_to_array(f"{view}_probability")[1]
    return F.when(probability >= SURE, 1.0).when(probability <= 1 - SURE, 0.0)


def _odds(view: str) -> Column:
    return vector_to_array(f"{view}_raw")[1].alias(f"{view}_odds")


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of the id, in few partitions."""
    total = rows.count()
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, most / max(1, total))))
    return rows.where(part).limit(most)


def _known(labels: DataFrame) -> DataFrame:
    """doc_id and label: 0 for documents of bad quality and for toxic ones, 1 for other good ones."""
    bad = F.col("quality") == 0
    if "toxic" in labels.columns:
        bad |= F.col("toxic") == 1
    label = F.when(bad, 0.0).when(F.col("quality") == 1, 1.0)
    return labels.select("doc_id", label.alias("label")).where("label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))


def train(docs: DataFrame, labels: DataFrame) -> tuple[PipelineModel, float] | None:
    """Fit both views and their combination, and find the least probability to accept; None if good or bad documents lack.

    Both classifiers start from the labelled documents.  In each round each of
    them labels the unlabelled pool where it is sure, and the other one learns
    from that too.  A last small model, fitted on labelled documents that the
    views didn't learn from, calibrates their log odds and combines them.  On the
    same documents, all but GOOD_LOSS of the good ones must reach the least probability.
    """
    known = _known(labels)
    chosen = _sample(known, LABELLED_ROWS)
    pool = _sample(docs.select("doc_id").join(known, "doc_id", "left_anti"), POOL_ROWS).withColumn(
        "label", F.lit(None).cast("double")
    )
    training = docs.join(F.broadcast(chosen.unionByName(pool)), "doc_id")  # at most LABELLED_ROWS + POOL_ROWS
    rows = settled(_features(training).join(F.broadcast(chosen), "doc_id", "left").repartition(TRAINING_PARTS))  # moves the chosen rows only
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    labelled = rows.where("label is not null").withColumn("weight", F.lit(1.0))
    taught, test = labelled.where(~held_out), labelled.where(held_out)
    if min(taught.select("label").distinct().count(), test.select("label").distinct().count()) < 2:
        return None

    models = {view: _fit(taught, view) for view in VIEWS}
    unlabelled = rows.where("label is null").drop("label")
    for _ in range(ROUNDS):
        scored = models["metadata"].transform(models["content"].transform(unlabelled))
        told = {
            view: scored.select("doc_id", "worded", *VIEWS, _sure(view).alias("label"), F.lit(TOLD_WEIGHT).alias("weight")).where("label is not null")
            for view in VIEWS
        }
        models = {
            "content": _fit(taught.unionByName(told["metadata"]), "content"),
            "metadata": _fit(taught.unionByName(told["content"]), "metadata"),
        }
    assembler = VectorAssembler(inputCols=[f"{view}_odds" for view in VIEWS], outputCol="odds")
    views = PipelineModel([models[view] for view in VIEWS])
    odds = assembler.transform(views.transform(test).select("label", *map(_odds, VIEWS)))
    combined = LogisticRegression(featuresCol="odds", labelCol="label", regParam=1e-3, maxIter=40).fit(odds)
    return PipelineModel([views, assembler, combined]), _least_quality(combined.transform(odds))


def _least_quality(scored: DataFrame) -> float:
    """The probability that all but GOOD_LOSS of the good documents reach, moved halfway down to the next bad one."""
    scored = scored.select("label", vector_to_array("probability")[1].alias("quality"))
    good = scored.where("label = 1").approxQuantile("quality", [GOOD_LOSS], 0.0)[0]
    below = scored.where((F.col("label") == 0) & (F.col("quality") < good)).agg(F.max("quality")).first()[0]
    return (good + (below or 0.0)) / 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of good quality, and whether it is accepted.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id, quality
    (1 good, 0 bad) and, if known, toxic (1 or 0) for some of them.  Toxic
    documents count as bad, however well they are written.  Returns doc_id, quality and accepted for
    every row.  Training uses samples of bounded size; every document is scored.

    Null counts as an empty text and as an unknown language or source.  Texts
    without any words are accepted, as there is nothing to judge.  Without good
    and bad labels quality is null and everything is accepted.
    """
    trained = train(docs, labels)
    if trained is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(True).alias("accepted"))
    model, least = trained
    views, assembler, combined = model.stages
    odds = views.transform(_features(docs)).select("doc_id", "worded", *map(_odds, VIEWS))
    quality = vector_to_array("probability")[1]
    return (
        combined.transform(assembler.transform(odds))
        .select("doc_id", quality.alias("quality"), "worded")
        .select("doc_id", "quality", ((F.col("quality") >= least) | ~F.col("worded")).alias("accepted"))
    )
