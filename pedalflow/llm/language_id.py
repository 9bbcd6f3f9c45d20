"""Language of whole texts, by a small convolutional network over their bytes.

The filters of the first layer see one to a few neighbouring bytes.  A filter is a
table for each of its bytes, so its output is a sum of look-ups.  The highest
output of each filter in a window goes on to a softmax over the languages.  A text
is cut into windows of fixed length, and all of them count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.terms import LETTERS

#: Bytes of a window, and windows that are computed together.
WINDOW, BATCH = 256, 256
#: Bytes that filters span, and filters of each span.
SPANS, FILTERS = (2, 3, 4), 16
#: Documents that training uses at most, as evenly from all languages as they allow, and windows of each.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 4_000, 2
EPOCHS, STEP = 8, 0.01
UNKNOWN = "und"


def windows(text: bytes | None) -> np.ndarray:
    """The whole text in rows of ``WINDOW`` bytes, blanks for all but letters; at least one row."""
    folded = (text or b"").translate(LETTERS)
    return np.frombuffer(folded.ljust(max(1, -(-len(folded) // WINDOW)) * WINDOW), np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    """Filters of several spans, max pooling and a softmax."""

    def __init__(self, n_classes: int, seed: int = 0):
        source = np.random.default_rng(seed)
        small = lambda *shape: source.normal(0, 0.1, shape).astype(np.float32)
        self.tables = [small(span, 256, FILTERS) for span in SPANS]
        self.output, self.offset = small(len(SPANS) * FILTERS, n_classes), np.zeros(n_classes, np.float32)

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest output of each filter in each row, and where it is."""
        highest, places = [], []
        for table in self.tables:
            length = rows.shape[1] - len(table) + 1
            total = table[0][rows[:, :length]]
            for i in range(1, len(table)):
                total += table[i][rows[:, i : i + length]]
            highest.append(total.max(1))
            places.append(total)
        return np.concatenate(highest, 1), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.output + self.offset
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._softmax(self._pool(rows[i : i + BATCH])[0]) for i in range(0, len(rows), BATCH)])

    def fit(self, rows: np.ndarray, classes: np.ndarray, seed: int = 0) -> ByteNetwork:
        """Adam steps on cross entropy.  Half of the windows are cut short each time, so that short texts are learned too."""
        source = np.random.default_rng(seed)
        weights = [*self.tables, self.output, self.offset]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            order = source.permutation(len(rows))
            for start in range(0, len(rows), BATCH):
                chosen = order[start : start + BATCH]
                length = np.where(source.random(len(chosen)) < 0.5, WINDOW, source.integers(8, WINDOW, len(chosen)))
                part = np.where(np.arange(WINDOW) < length[:, None], rows[chosen], ord(" "))
                step += 1
                for w, (mean, square), slope in zip(weights, moments, self._slopes(part, classes[chosen])):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    w -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def _slopes(self, rows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Slope of the loss for each weight; only the place of its highest output teaches a filter."""
        pooled, outputs = self._pool(rows)
        error = self._softmax(pooled)
        error[np.arange(len(rows)), classes] -= 1
        error /= len(rows)
        back = (error @ self.output.T) * (pooled > 0)
        slopes = []
        for n, (table, output) in enumerate(zip(self.tables, outputs)):
            place, slope = output.argmax(1), np.zeros_like(table)
            for i in range(len(table)):
                byte = np.take_along_axis(rows, place + i, 1)
                np.add.at(slope[i], (byte, np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
            slopes.append(slope)
        return [*slopes, np.maximum(pooled, 0).T @ error, error.sum(0)]


def _training_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A few windows of each text, evenly spread over its whole length."""
    for batch in batches:
        rows = []
        for lang, text in zip(batch["lang"], batch["text"]):
            cut = windows(text)
            places = np.unique(np.linspace(0, len(cut) - 1, TRAINING_WINDOWS).astype(int))
            rows += [(lang, cut[place].tobytes()) for place in places]
        yield pd.DataFrame(rows, columns=["lang", "window"])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame) -> tuple[ByteNetwork, list[str]] | None:
    """Fit the network to texts of known ``lang``; None without any.

    At most ``TRAINING_DOCUMENTS`` documents are used, taken in turn from all
    languages by a hash of the text, so a rare language is learned like others.
    """
    known = docs.where(F.col("lang").isNotNull() & _has_letter()).select("lang", "text")
    # About twice the documents needed of each language, so that none fills a task when they take turns.
    share = docs.groupBy("lang").agg((F.lit(2.0 * TRAINING_DOCUMENTS) / F.count("*")).alias("share"))
    hashed = known.select("lang", F.xxhash64("text").alias("hash")).join(share, "lang")
    drawn = hashed.where(F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "hash").distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = drawn.withColumn("turn", turn).orderBy("turn", "hash").limit(TRAINING_DOCUMENTS).select("lang", "hash")
    texts = (
        known.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "hash"])  # TRAINING_DOCUMENTS rows
        .dropDuplicates(["lang", "hash"]).select("lang", F.col("text").cast("binary").alias("text"))
    )
    taught = texts.mapInPandas(_training_windows, "lang string, window binary").toPandas()
    if taught.empty:
        return None
    taught = taught.sort_values(["lang", "window"])
    classes, langs = pd.factorize(taught["lang"], sort=True)
    rows = np.frombuffer(b"".join(taught["window"]), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(len(langs)).fit(rows, classes), list(langs)


def _predict(network: ByteNetwork, langs: list[str], key: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [windows(text) for text in batch["text"]]
            starts = np.cumsum([0, *map(len, cut)])[:-1]
            rows = np.concatenate(cut)
            letters = (rows != ord(" ")).sum(1, keepdims=True) + 1e-9
            total = np.add.reduceat(network.probabilities(rows) * letters, starts) / np.add.reduceat(letters, starts)
            yield pd.DataFrame({
                key: batch[key], "lang_pred": [langs[i] for i in total.argmax(1)], "score": np.clip(total.max(1), 0, 1).astype(float)
            })

    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs`` (doc_id, text), learned from ``labelled`` (text, lang).

    The score is the share of the predicted language in the whole text, each
    window counted by its letters.  Texts that are null or have no letter are
    ``und`` with score 0, and so is everything when no text has a known
    language.  Ties go to the language that sorts first.  Repeated rows are
    predicted each, and learned once.
    """
    learned = train(labelled)
    unknown = docs if learned is None else docs.where(~_has_letter())
    result = unknown.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if learned is None:
        return result
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(_has_letter()).select("doc_id", F.col("text").cast("binary").alias("text"))
    return result.unionByName(texts.mapInPandas(_predict(*learned, "doc_id"), f"doc_id {key}, lang_pred string, score double"))
