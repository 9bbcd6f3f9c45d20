"""Hourly export feed: latest versions, merge into the raw table, audits.

The feed re-sends rentals: new ones, corrected ones, and whole batches twice.
A rental's current version is its row with the latest ``exported_at``; rows
equal in rental id and export time are identical, so ties cannot disagree.

The latest version is taken with ``max_by`` in a grouped aggregate, which keeps
one candidate per key in each partial aggregate, so a rental sent in many
batches never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.rounding import round_ratio
from pedalflow.operators import marts
from pedalflow.operators.joins import broadcast_bounded, without_keys
from pedalflow.sources.schemas import RAW_TRIP_COLUMNS

FEED_COLUMNS = ["exported_at", *RAW_TRIP_COLUMNS]
COMPARED_FIELDS = [c for c in RAW_TRIP_COLUMNS if c != "rental_id"]
LATE_AFTER_HOURS = 48


def latest_versions(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL rental_id: its row with the greatest ``exported_at``."""
    cols = columns or [c for c in rows.columns if c != "rental_id"]
    latest = (
        rows.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.max_by(F.struct(*cols), F.col("exported_at")).alias("_v"))
    )
    return latest.select("rental_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def merge_feed(raw_trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the raw trip table by rental_id, newest export winning.

    Raw rows whose id the feed does not carry stay as they are (repeats kept);
    every feed rental_id contributes exactly its latest version.  Feed rows
    without a rental_id are not merged.  Raw rows without an id cannot match
    and bypass the join, so they never pile up in one shuffle partition.
    """
    latest = latest_versions(feed.select(*FEED_COLUMNS)).select(*RAW_TRIP_COLUMNS)
    keys = feed.select("rental_id").where(F.col("rental_id").isNotNull())
    return without_keys(raw_trips.select(*RAW_TRIP_COLUMNS), keys, "rental_id").unionByName(latest)


def feed_corrections(raw_trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Which raw fields the feed's latest version changes, per rental id.

    One row per (rental_id, field) where some raw row of the id differs from
    the latest feed version (NULL vs value differs, NULL vs NULL is equal);
    ``raw_versions`` counts the raw rows of the id.
    """
    latest = latest_versions(feed.select(*FEED_COLUMNS)).select(
        "rental_id", *[F.col(c).alias(f"_feed_{c}") for c in COMPARED_FIELDS]
    )
    pairs = raw_trips.where(F.col("rental_id").isNotNull()).join(latest, "rental_id", "inner")
    diffs = pairs.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("raw_versions"),
        *[F.bool_or(~F.col(c).eqNullSafe(F.col(f"_feed_{c}"))).alias(f"_d_{c}") for c in COMPARED_FIELDS],
    )
    fields = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in COMPARED_FIELDS])
    return (
        diffs.select("rental_id", "raw_versions", F.explode(fields).alias("field"))
        .where(F.col("field").isNotNull())
        .select("rental_id", "field", "raw_versions")
    )


def quarantine_reason(rental_id: str = "rental_id", start: str = "start_date", duration: str = "duration") -> Column:
    """Why a feed row is rejected, first match wins; NULL for a valid row."""
    return (
        F.when(F.col(rental_id).isNull(), "null_rental_id")
        .when(F.col(start).isNull(), "null_start")
        .when(F.col(duration) < 0, "negative_duration")
    )


def quarantined(feed: DataFrame) -> DataFrame:
    """Feed rows rejected by validation, each with its reason, repeats kept."""
    return feed.select(quarantine_reason().alias("reason"), *FEED_COLUMNS).where(F.col("reason").isNotNull())


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Exported more than ``hours`` after the rental started."""
    start = F.timestamp_micros("start_date")
    return F.col("exported_at") > start + F.expr(f"INTERVAL {hours} HOURS")


def departure_side_output(hours: int = LATE_AFTER_HOURS) -> Column:
    """Rows the hourly departure count sets aside: late, or without start or id."""
    return F.col("rental_id").isNull() | F.col("start_date").isNull() | is_late(hours)


def daily_feed_summaries(current: DataFrame) -> DataFrame:
    """Per UTC start date of current versions: valid rentals and mean minutes."""
    valid = current.where(F.col("duration").between(marts.MIN_VALID_S, marts.MAX_VALID_S))
    agg = valid.groupBy(F.to_date(F.timestamp_micros("start_date")).alias("date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("duration").alias("_dur_sum"), F.count("duration").alias("_dur_n")
    )
    return agg.select("date", "trip_count", round_ratio("_dur_sum", "60 * _dur_n").alias("avg_duration_minutes"))


def touched_start_dates(raw_trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Start dates a feed merge changes: of raw rows it replaces and of rows it adds.

    A NULL start date counts as a date of its own.  The result is bounded by
    the calendar span of the data.
    """
    latest = latest_versions(feed.select(*FEED_COLUMNS)).select(*RAW_TRIP_COLUMNS)
    replaced = raw_trips.join(latest.select("rental_id"), "rental_id", "left_semi")
    start_date = F.to_date(F.timestamp_micros("start_date")).alias("date")
    return replaced.select(start_date).unionByName(latest.select(start_date)).distinct()


def refresh_daily(previous: DataFrame, valid_for_dates: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily summaries with only the touched dates recomputed.

    ``previous`` is the daily table before the merge; ``valid_for_dates`` holds
    the valid merged trips (at least those of the touched dates).  Untouched
    rows are kept; touched dates are replaced by their recomputed rows (a date
    left without valid trips disappears).  Dates match NULL-safely so the
    NULL-date row is refreshed too.
    """
    # Bounded by the number of days in the data's time span.
    dates = broadcast_bounded(touched.select(F.col("date").alias("_touched")))
    kept = previous.join(dates, previous["date"].eqNullSafe(F.col("_touched")), "left_anti")
    fresh = valid_for_dates.join(dates, F.col("trip_start").eqNullSafe(F.col("_touched")), "left_semi")
    return kept.unionByName(marts.daily_summaries(fresh))
