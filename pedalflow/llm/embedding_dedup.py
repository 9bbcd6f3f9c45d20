"""Near-duplicate vectors, compared in blocks inside spherical k-means cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.components import connected_components
from pedalflow.llm.settle import settled, stored

#: Vectors that the cell centres are fitted on at most; every vector is then assigned and compared.
TRAINING_ROWS = 20_000
#: Distinct vectors for each cell, and the fewest and the most cells.
CELL_ROWS, LEAST_CELLS, MOST_CELLS = 100_000, 8, 1_024
#: Vectors of a cell and label that one task compares with as many others, and how many of them at a time.
BLOCK_ROWS, TILE_ROWS = 10_000, 1_000


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, rows: int) -> np.ndarray:
    """Unit centres of spherical k-means over a sample; one for every CELL_ROWS of ``rows`` vectors, within limits."""
    cells = min(MOST_CELLS, max(LEAST_CELLS, -(-rows // CELL_ROWS)), rows)
    size = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if cells < 2:
        return np.ones((1, size["size"] if size else 1))
    sample = vectors.where(F.size("embedding") == size["size"]).sample(min(1.0, TRAINING_ROWS / rows), seed=1)
    features = settled(sample.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features")))
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=1).fit(features)
    return _unit(np.stack(model.clusterCenters()))


def _in_cells(vectors: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """The cell of each vector, and all cells that may hold a partner of it, its own included.

    Two unit vectors with a cosine of ``least`` are sqrt(2 - 2 least) apart, so a
    vector further than that from the plane between two centres has no partner
    on the other side.
    """
    reach = np.sqrt(2 - 2 * least) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                rows = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                own, near = np.zeros(len(part), int), np.ones((len(part), 1), bool)
                if size == centres.shape[1]:
                    cosines = _unit(rows) @ centres.T
                    own = cosines.argmax(axis=1)
                    near = cosines.max(axis=1, keepdims=True) - cosines <= reach * apart[own]
                yield part.drop(columns="embedding").assign(
                    size=size, vector=[row.tobytes() for row in rows], cell=own, near=[np.flatnonzero(row) for row in near]
                )

    return vectors.mapInPandas(
        assign, "label string, vec_id long, copies long, size int, vector binary, cell int, near array<int>"
    )


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Each vector once for every pair of blocks in which it may find a partner.

    A block holds vectors of one label and cell; crowded cells are dealt out to
    several.  Two vectors meet in one pair of blocks only.
    """
    counts = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    cells = stored(counts.groupBy("label", "size").agg(F.map_from_entries(F.collect_list(F.struct("cell", "parts"))).alias("parts")))

    def blocks(cell: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("parts")[cell] - 1), lambda part: part * MOST_CELLS + cell)

    used = F.filter("near", lambda cell: F.map_contains_key("parts", cell))
    return (
        placed.join(cells, ["label", "size"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("parts")[F.col("cell")]).cast("int") * MOST_CELLS + F.col("cell"))
        .withColumn("other", F.explode(F.flatten(F.transform(used, blocks))))
        .select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "copies", "vector")
    )


def _join_groups(group: np.ndarray, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """``group`` with the groups of all linked rows and columns joined."""
    while True:
        apart = linked & (group[rows][:, None] != group[columns])
        found = apart.any(axis=1)
        if not found.any():
            return group
        one, other = group[rows[found]], group[columns[apart[found].argmax(axis=1)]]
        into = np.arange(len(group))
        np.minimum.at(into, np.maximum(one, other), np.minimum(one, other))
        while (into != into[into]).any():
            into = into[into]
        group = into[group]


def _compare(pair: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector between two blocks, or within one, and a vector that stands for those it reaches in there.

    Single precision, with room for its error, tells which vectors may have a
    partner; their cosines are then computed in double precision.
    """
    unit = _unit(np.frombuffer(b"".join(pair["vector"])).reshape(len(pair), -1))
    rough, bound = unit.astype(np.float32), np.float32(least - (unit.shape[1] + 4) * np.finfo(np.float32).eps)
    block, copies = pair["block"].to_numpy(), pair["copies"].to_numpy()
    low, high = pair["low"].iat[0], pair["high"].iat[0]
    one, other, within = np.flatnonzero(block == low), np.flatnonzero(block == high), low == high
    links, group = np.zeros(len(pair), np.int64), np.arange(len(pair))
    for i in range(0, len(one), TILE_ROWS):
        for j in range(i if within else 0, len(other), TILE_ROWS):
            rows, columns = one[i : i + TILE_ROWS], other[j : j + TILE_ROWS]
            close = rough[rows] @ rough[columns].T >= bound
            if within and i == j:
                close = np.triu(close, 1)
            if not close.any():
                continue
            near_rows, near_columns = close.any(axis=1), close.any(axis=0)
            rows, columns = rows[near_rows], columns[near_columns]
            linked = (unit[rows] @ unit[columns].T >= least) & close[near_rows][:, near_columns]
            links[rows] += linked @ copies[columns]
            links[columns] += copies[rows] @ linked
            group = _join_groups(group, rows, columns, linked)
    ids = pair["vec_id"].to_numpy()
    found = links > 0
    return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": ids[group[found]]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and keep one of each linked group.

    Takes vec_id, label and embedding; returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable) and kept (true
    for that vector).  Equal vectors are compared once and counted as often as
    they occur.  The cells only save work: a vector also meets those of each cell
    that may hold a partner, so no link is lost, and no two vectors meet twice.  A
    crowded cell is dealt out in blocks.  Where vectors point everywhere, few cells
    can be left out and the work grows with the square of a label's vectors.

    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label or id, link with nothing and are kept; so do vectors of
    different lengths.  Rows that repeat a vec_id with the same vector count as copies.
    """
    given = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = stored(
        given.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    centres = fit_centres(classes, classes.count())
    placed = stored(_in_cells(classes.select("label", "vec_id", "copies", "embedding"), centres, least))
    compared = settled(
        _in_blocks(placed)
        .groupBy("label", "size", "low", "high")
        .applyInPandas(lambda pair: _compare(pair, least), "vec_id long, links long, root long")
    )
    groups = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = given.where(usable).join(of_class, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = given.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
