"""Secrets in texts: candidate strings, and a random forest that tells them from harmless ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import once
from pedalflow.llm.settle import settled

#: Shortest string that is looked at, and shortest one after a name such as password.
LEAST_LENGTH, LEAST_NAMED = 16, 4
_NAME = r"(?i)(pass(word|wd|phrase)?|pwd|token|secret|key)"
#: A string, and what it is assigned to, as in key=value or "key":"value".
_VALUE = r"""(?:([\w-]+)["']?[=:]["']?)?([A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?)"""
#: Labelled findings that the forest is trained on at most.
TRAINING_ROWS = 20_000
NUMBERS = ("length", "transitions", "digits", "capitals", "coverage")
NAMES = ("path", "key", "before", "after")


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, position, key, value, before, after) of every string that may be a secret.

    These are long ones, and shorter ones assigned to a name such as password or
    token.  A word between blanks can hold several.  ``position`` is the number of
    the word, ``key`` what the string is assigned to in the same word (as in
    key=value), ``before`` and ``after`` are the neighbouring words.
    """
    assigned = _NAME + r"""["']?[=:]"""

    def named(words: Column, i: Column) -> Column:
        """Whether the word before ends in ``password:``, or the two before are ``password =``."""
        near, far = (F.coalesce(F.get(words, i - by), F.lit("")) for by in (1, 2))
        return near.rlike(assigned + "$") | (near.isin("=", ":") & far.rlike(_NAME + """["']?$"""))

    def long_words(words: Column) -> Column:
        places = F.transform(words, lambda word, i: F.when((F.length(word) >= LEAST_LENGTH) | word.rlike(assigned) | named(words, i), i))
        near = {"word": 0, "near": -1, "far": -2, "after": 1}
        return F.transform(
            F.filter(places, lambda i: i.isNotNull()),
            lambda i: F.struct(i.alias("position"), named(words, i).alias("named"), *(F.get(words, i + by).alias(name) for name, by in near.items())),
        )

    found = docs.select(
        "doc_id",
        F.coalesce("path", F.lit("")).alias("path"),
        F.inline(once(F.split(F.coalesce("text", F.lit("")), r"\s+"), long_words)),
    ).fillna("", ["near", "far", "after"])
    keys, values = (F.regexp_extract_all("word", F.lit(_VALUE), F.lit(group)) for group in (1, 2))
    named_here = F.col("key").rlike(_NAME + "$") | (F.col("named") & (F.col("key") == ""))
    return (
        found.select("*", F.inline(F.arrays_zip(keys.alias("key"), values.alias("value"))))
        .where((F.length("value") >= LEAST_LENGTH) | (named_here & (F.length("value") >= LEAST_NAMED)))
        .select(
            "doc_id",
            "path",
            "position",
            F.lower("key").alias("key"),
            "value",
            F.lower(F.when(F.col("near").rlike(r"^\W*$"), F.col("far")).otherwise(F.col("near"))).alias("before"),
            F.lower("after").alias("after"),
        )
    )


def letter_runs(words: DataFrame) -> list[str]:
    """The three-letter runs of a dictionary of words; over a to z there are 17,576 at most."""
    word = F.lower("word")
    runs = F.transform(F.sequence(F.lit(1), F.length(word) - 2), lambda i: F.substring(word, i, F.lit(3)))
    found = words.where(F.length("word") >= 3).select(F.explode(runs).alias("run")).where(F.col("run").rlike("^[a-z]{3}$"))
    return sorted(row.run for row in found.distinct().collect())


def _described(found: DataFrame, runs: list[str]) -> DataFrame:
    """Add what the forest looks at: length, changes between kinds of characters, dictionary coverage."""

    def share(count: Column) -> Column:
        return count / F.length("value")

    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    starts = F.sequence(F.lit(1), F.length("value") - 2)
    pieces = F.array_distinct(F.transform(starts, lambda i: F.lower(F.substring(F.col("value"), i, F.lit(3)))))
    known = F.array(*map(F.lit, runs)) if runs else F.array().cast("array<string>")
    return found.select(
        "*",
        F.length("value").cast("double").alias("length"),
        share(F.size(F.split("value", change)) - 1).alias("transitions"),
        share(F.length(F.regexp_replace("value", "[^0-9]", ""))).alias("digits"),
        share(F.length(F.regexp_replace("value", "[^A-Z]", ""))).alias("capitals"),
        (F.size(F.array_intersect(pieces, known)) / F.size(pieces)).alias("coverage"),
    )


def train_filter(labelled: DataFrame, runs: list[str]) -> PipelineModel | None:
    """A forest fitted on findings with ``secret`` (true or false); None unless both occur."""
    rows = labelled.where("secret is not null")
    share = min(1.0, TRAINING_ROWS / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64("doc_id", "position"), F.lit(1_000_000)) < int(1_000_000 * share)
    training = settled(_described(rows.where(chosen), runs).withColumn("label", F.col("secret").cast("double")).repartition(4))  # moves the chosen rows only
    if training.select("label").distinct().count() < 2:
        return None
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(NAMES), outputCol="names", numFeatures=128),
            VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features"),
            RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=1),
        ]
    ).fit(training)


def find_secrets(docs: DataFrame, labelled: DataFrame, words: DataFrame) -> DataFrame:
    """Every candidate string in the texts with its probability of being a secret.

    ``docs`` has doc_id, text and path; ``labelled`` holds earlier findings, in the
    columns of ``candidates``, with a boolean ``secret``; ``words`` is a dictionary
    with one ``word`` a row.  Returns doc_id, position, value, probability and
    secret (probability of at least a half).

    Null and empty texts have no candidates; a null path counts as an empty one.
    Repeated rows give repeated findings.  If ``labelled`` lacks secrets or
    harmless strings, probability is null and every candidate counts as a secret.
    """
    runs = letter_runs(words)
    model = train_filter(labelled, runs)
    found = _described(candidates(docs), runs)
    if model is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "position", "value", "probability", F.coalesce(F.col("probability") >= 0.5, F.lit(True)).alias("secret")
    )
