"""Data-quality checks with tolerances, suites and model tests.

A check passes when ``(denominator - unexpected) / denominator >= mostly``
(``mostly`` NULL means 1; an empty denominator passes).  The denominator is
every row for a not-null check and the non-NULL rows otherwise, so NULL is
"missing" for a range or membership check rather than a failure.

A suite compiles to a single aggregate over its table: one scan, one row of
counters, which is then unpivoted into one result row per check.  Membership
sets are never collected: they stay DataFrames (registry-sized, which the
planner broadcasts) and are joined to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"

RAW_SUITE = "cycle_hire_raw_suite"
STAGING_SUITE = "stg_cycle_hire_suite"
MODEL_TESTS = "model_tests"


@dataclass(frozen=True)
class Check:
    """One check definition; membership values live in a separate frame."""

    check_id: int
    expectation_type: str
    column: str
    suite: str = ""
    min_value: float | None = None
    max_value: float | None = None
    mostly: float | None = None


def suite_checks(checks: DataFrame, suite: str) -> list[Check]:
    """Definitions of one suite, ordered by id.

    Only the scalar fields of the (small, fixed) definition table reach the
    driver; value sets are read with :func:`suite_value_sets`.
    """
    rows = (
        checks.where(F.col("suite") == suite)
        .select("check_id", "expectation_type", "column_name", "suite", "min_value", "max_value", "mostly")
        .orderBy("check_id")
        .collect()
    )
    return [Check(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows]


def suite_value_sets(checks: DataFrame, suite: str) -> DataFrame:
    """(check_id, value) pairs of the suite's membership checks."""
    return checks.where((F.col("suite") == suite) & F.col("value_set").isNotNull()).select(
        "check_id", F.explode("value_set").alias("value")
    )


def _member_flag(check_id: int) -> str:
    return f"_in_set_{check_id}"


def _unexpected(c: Check) -> Column:
    col = F.col(c.column)
    if c.expectation_type == NOT_NULL:
        return F.count_if(col.isNull())
    if c.expectation_type == BETWEEN:
        out = F.lit(False)
        if c.min_value is not None:
            out = out | (col < F.lit(c.min_value))
        if c.max_value is not None:
            out = out | (col > F.lit(c.max_value))
        return F.count_if(col.isNotNull() & out)
    if c.expectation_type == IN_SET:
        return F.count_if(col.isNotNull() & F.col(_member_flag(c.check_id)).isNull())
    raise ValueError(f"unsupported expectation type {c.expectation_type!r}")


def _with_memberships(df: DataFrame, checks: list[Check], value_sets: DataFrame | None) -> DataFrame:
    out = df
    for c in checks:
        if c.expectation_type != IN_SET:
            continue
        if value_sets is None:
            raise ValueError(f"check {c.check_id} needs a value set")
        values = value_sets.where(F.col("check_id") == c.check_id).select(F.col("value").alias("_v")).distinct()
        flag = values.select(F.col("_v"), F.lit(True).alias(_member_flag(c.check_id)))
        out = out.join(flag, F.col(c.column) == F.col("_v"), "left").drop("_v")
    return out


RESULTS = (
    "check_id long, suite string, expectation_type string, column string, element_count long, missing_count long,"
    " missing_percent double, unexpected_count long, unexpected_percent double, mostly double, success boolean"
)


def evaluate_checks(df: DataFrame, checks: list[Check], value_sets: DataFrame | None = None) -> DataFrame:
    """One result row per check, all computed by one aggregate over ``df``.

    Columns: check_id, suite, expectation_type, column, element_count,
    missing_count, missing_percent, unexpected_count, unexpected_percent,
    mostly, success.  No rows without checks.
    """
    if not checks:
        return df.sparkSession.createDataFrame([], RESULTS)
    rows = _with_memberships(df, checks, value_sets)
    counters = [F.count(F.lit(1)).alias("_n")]
    for c in checks:
        counters.append(F.count_if(F.col(c.column).isNull()).alias(f"_miss_{c.check_id}"))
        counters.append(_unexpected(c).alias(f"_bad_{c.check_id}"))
    one = rows.agg(*counters)
    per_check = F.array(
        *[
            F.struct(
                F.lit(c.check_id).cast("long").alias("check_id"),
                F.lit(c.suite).alias("suite"),
                F.lit(c.expectation_type).alias("expectation_type"),
                F.lit(c.column).alias("column"),
                F.col(f"_miss_{c.check_id}").alias("missing_count"),
                F.col(f"_bad_{c.check_id}").alias("unexpected_count"),
                F.lit(c.mostly).cast("double").alias("mostly"),
                F.lit(c.expectation_type == NOT_NULL).alias("_all_rows"),
            )
            for c in checks
        ]
    )
    flat = one.select(F.col("_n").alias("element_count"), F.inline(per_check))
    n = F.col("element_count")
    den = F.when(F.col("_all_rows"), n).otherwise(n - F.col("missing_count"))
    bad = F.col("unexpected_count")
    mostly = F.coalesce(F.col("mostly"), F.lit(1.0))
    return flat.select(
        "check_id",
        "suite",
        "expectation_type",
        "column",
        "element_count",
        "missing_count",
        F.try_divide(100.0 * F.col("missing_count"), n).alias("missing_percent"),
        "unexpected_count",
        F.try_divide(100.0 * bad, den).alias("unexpected_percent"),
        "mostly",
        ((den == 0) | (F.try_divide(den - bad, den) >= mostly)).alias("success"),
    )


def not_null_report(df: DataFrame, mostly_by_column: dict[str, float] | None = None) -> DataFrame:
    """Not-null check of every column of ``df`` with per-column tolerances (default 1)."""
    tol = mostly_by_column or {}
    checks = [Check(i, NOT_NULL, c, mostly=tol.get(c, 1.0)) for i, c in enumerate(df.columns)]
    res = evaluate_checks(df, checks)
    return res.select(
        "column",
        "mostly",
        "element_count",
        F.col("missing_count").alias("null_count"),
        F.col("missing_percent").alias("null_percent"),
        "success",
    )


def between_report(df: DataFrame, column: str, lo: float, hi: float, mostly: float = 1.0) -> DataFrame:
    """Inclusive range check of one column; NULL counts as missing."""
    res = evaluate_checks(df, [Check(0, BETWEEN, column, min_value=lo, max_value=hi, mostly=mostly)])
    return res.select("element_count", "missing_count", "unexpected_count", "unexpected_percent", "success")


def in_set_report(df: DataFrame, column: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Strict membership of ``df[column]`` in the values of ``keys[key_col]``."""
    value_sets = keys.select(F.lit(0).cast("long").alias("check_id"), F.col(key_col).alias("value"))
    res = evaluate_checks(df, [Check(0, IN_SET, column, mostly=1.0)], value_sets)
    return res.select("element_count", "missing_count", "unexpected_count", "unexpected_percent", "success")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Every non-NULL ``key`` occurring in more than one row.

    ``occurrences`` is its row count and ``distinct_versions`` the number of
    distinct whole rows among them.  Only the key and a hash of the row are
    shuffled; exact replays of a hot key collapse in the partial aggregation
    before that.  Versions are compared within one key only, so 64 bits tell
    them apart.
    """
    # The hash skips NULLs, so which columns are NULL is hashed too.
    version = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    rows = df.where(F.col(key).isNotNull()).select(key, version.alias("_version"))
    versions = rows.groupBy(key, "_version").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("occurrences") > 1)
    )


def unexpected_sample(failing: DataFrame, label: str, n: int = 20) -> DataFrame:
    """The ``n`` smallest failing values (one entry per row) and their counts in that sample.

    ``failing`` has one column ``value``; the top-k runs per partition before
    the final merge, so the sample never needs a full sort.
    """
    sample = failing.orderBy("value").limit(n)
    return sample.groupBy("value").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(label).alias("check"), "value", "count"
    )


def suite_summary(results: DataFrame) -> DataFrame:
    """Per suite: checks evaluated, passed, failed, success percent, overall success."""
    return (
        results.groupBy("suite")
        .agg(
            F.count(F.lit(1)).alias("evaluated"),
            F.count_if(F.col("success")).alias("successful"),
            F.bool_and("success").alias("success"),
        )
        .select(
            "suite",
            "evaluated",
            "successful",
            (F.col("evaluated") - F.col("successful")).alias("unsuccessful"),
            (100.0 * F.col("successful") / F.col("evaluated")).alias("success_percent"),
            "success",
        )
    )


def model_test_failures(df: DataFrame, test: str, column: str) -> DataFrame:
    """One-row frame with the failing count of a declared model test.

    not_null: rows with NULL in ``column``; unique: distinct non-NULL values
    occurring more than once.
    """
    if test == "not_null":
        return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    if test == "unique":
        dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
        return dup.agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unsupported model test {test!r}")


def relation_test_failures(df: DataFrame, tests: list[tuple[int, str, str]]) -> DataFrame:
    """(check_id, failures) of every declared test on one relation, from one scan.

    ``tests`` holds (check_id, test, column).  The not-null counts ride on the
    group-by of the first unique test (per key: rows and NULLs of each tested
    column), so the relation is scanned and shuffled once for all of them;
    the NULL key is one group that the partial aggregation collapses before
    the shuffle.  Any further unique test on another column needs its own
    group-by.
    """
    for _, test, _ in tests:
        if test not in ("not_null", "unique"):
            raise ValueError(f"unsupported model test {test!r}")
    uniques = [t for t in tests if t[1] == "unique"]
    nulls = [t for t in tests if t[1] == "not_null"]
    null_counts = [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, (_, _, c) in enumerate(nulls)]
    if uniques:
        per_key = df.groupBy(F.col(uniques[0][2]).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), *null_counts)
        one_row = per_key.agg(
            F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("_dup"),
            *[F.coalesce(F.sum(f"_null{i}"), F.lit(0)).alias(f"_null{i}") for i in range(len(nulls))],
        )
        results = [(uniques[0][0], "_dup")]
    else:
        one_row = df.agg(*null_counts) if null_counts else None
        results = []
    results += [(cid, f"_null{i}") for i, (cid, _, _) in enumerate(nulls)]
    parts = []
    if results:
        pairs = F.array(
            *[F.struct(F.lit(cid).cast("long").alias("check_id"), F.col(c).cast("long").alias("failures")) for cid, c in results]
        )
        parts.append(one_row.select(F.inline(pairs)))
    for cid, _, column in uniques[1:]:
        parts.append(
            model_test_failures(df, "unique", column).select(
                F.lit(cid).cast("long").alias("check_id"), F.col("failures").cast("long")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_repair_summary(resolved: DataFrame) -> DataFrame:
    """Per raw start month and role: trips, NULL ids, unknown ids, repaired and unresolved.

    ``raw_null + raw_unknown = repaired + unresolved`` for every row.
    """
    ts = F.timestamp_micros("start_date")
    roles = resolved.select(
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(role).alias("role"),
                        F.col(f"{role}_station_id").isNull().alias("raw_null"),
                        (F.col(f"{role}_station_id").isNotNull() & ~F.col(f"{role}_id_known")).alias("raw_unknown"),
                        F.col(f"{role}_id_replaced").alias("repaired"),
                        F.col(f"{role}_id_staged").isNull().alias("unresolved"),
                    )
                    for role in ("start", "end")
                ]
            )
        ).alias("r"),
    ).select("year", "month", "r.*")
    return roles.groupBy("year", "month", "role").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("raw_null").alias("raw_null"),
        F.count_if("raw_unknown").alias("raw_unknown"),
        F.count_if("repaired").alias("repaired"),
        F.count_if("unresolved").alias("unresolved"),
    )
