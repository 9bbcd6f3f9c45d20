"""Join policy.

Lookups against the station registry (a few thousand rows) and frames derived
from it are plain joins: the planner broadcasts a side only when its size
estimate, taken from the file statistics, is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks the
actual size at run time, and a larger side falls back to a shuffle join.  So
the trip side is never shuffled for a lookup while the registry is small, and
nothing large is ever forced into a broadcast.

An explicit broadcast hint is only given to frames whose size is bounded by
construction, independent of the data volume: the result of ``limit(n)``, a
list of n periods, the calendar dates of the data's time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast hint for a frame whose row count is bounded by construction.

    Callers state the bound in a comment: a top-n list, n periods, or the
    dates of the calendar span.
    """
    return F.broadcast(df)


#: Bits of a key filter for each key, so that about one in sixteen other keys passes; and the most bits, 128 MB.
KEY_BITS, MOST_BITS = 16, 2**30
#: Bits in one row of a key filter, as ``bitmap_construct_agg`` makes them.
ROW_BITS = 32768


def _may_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_may``: false where a small filter shows that ``column`` is null or not among ``keys``."""
    filter_rows = min(keys.count() * KEY_BITS, MOST_BITS) // ROW_BITS + 1
    place = F.pmod(F.xxhash64(column), F.lit(filter_rows * ROW_BITS))
    row, bit = (place / ROW_BITS).cast("long"), place % ROW_BITS
    # Bounded by MOST_BITS.
    key_filter = broadcast_bounded(keys.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("_place", row).join(key_filter, F.col("_place") == F.col("_row"), "left")
    return found.select(*rows.columns, (F.col(column).isNotNull() & is_set).alias("_may"))


def with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of which ``column`` is among ``keys``.  Of a large table only rows that may match are shuffled."""
    return _may_match(rows, keys, column).where("_may").drop("_may").join(keys, column, "left_semi").select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The other rows, also those without a key.  Of a large table only rows that may match are shuffled."""
    judged = _may_match(rows, keys, column)
    unlike = judged.where("_may").drop("_may").join(keys, column, "left_anti").select(*rows.columns)
    return judged.where("not _may").drop("_may").unionByName(unlike)
