"""Trip-length bands.

Two band rules exist and differ at the edges on purpose:

* the per-trip rule on whole seconds, used by the monthly band table, where
  exactly 300 s is already ``5-15 min``;
* the dashboard rule on bucket mean minutes, right-closed, where exactly
  5 minutes is still ``Under 5 min``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import as_col

# Band labels, shortest first.
BAND_LABELS = ["Under 5 min", "5-15 min", "15-30 min", "30-45 min", "45-60 min", "Over 60 min"]

# Upper edges in minutes of the right-closed dashboard bands; the last band is open.
DASHBOARD_EDGES_MIN = [5, 15, 30, 45, 60]


def seconds_band(duration_s: Column | str) -> Column:
    """Band of one trip by seconds, first match wins, bounds inclusive.

    < 300 Under 5; 300-900; 901-1800; 1801-2700; 2701-3600; > 3600 Over 60.
    """
    d = as_col(duration_s)
    return (
        F.when(d < 300, BAND_LABELS[0])
        .when(d.between(300, 900), BAND_LABELS[1])
        .when(d.between(901, 1800), BAND_LABELS[2])
        .when(d.between(1801, 2700), BAND_LABELS[3])
        .when(d.between(2701, 3600), BAND_LABELS[4])
        .when(d > 3600, BAND_LABELS[5])
    )


def minutes_band_order(minutes: Column | str) -> Column:
    """1-based order of the right-closed dashboard band holding ``minutes``.

    (0,5] -> 1, (5,15] -> 2, (15,30] -> 3, (30,45] -> 4, (45,60] -> 5,
    above 60 -> 6; values at or below zero fall in no band (NULL).
    """
    m = as_col(minutes)
    e = DASHBOARD_EDGES_MIN
    return (
        F.when(m <= 0, F.lit(None).cast("long"))
        .when(m <= e[0], 1)
        .when(m <= e[1], 2)
        .when(m <= e[2], 3)
        .when(m <= e[3], 4)
        .when(m <= e[4], 5)
        .when(m > e[4], 6)
        .cast("long")
    )
