"""Exact decimal rounding of integer ratios.

Report figures are ratios of integers (a sum of seconds over a count, a count
over a total).  Rounding the floating-point quotient can land on the wrong side
of a half, so these helpers round the rational value exactly with integer
arithmetic and only convert to double at the end.

Arguments are SQL expressions over already-aggregated columns, for example
``round_ratio("dur_sum", "60 * dur_n")``; both must be integral and the
denominator positive (a zero or NULL denominator gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: str, den: str, digits: int = 2) -> Column:
    """``num / den`` rounded to ``digits`` decimals, halves away from zero."""
    scale = 10**digits
    p = f"(({num}) * {scale})"
    q = f"nullif(({den}), 0)"
    return F.expr(
        f"CAST(signum({p}) * ((2 * abs({p}) + {q}) div (2 * {q})) AS DOUBLE) / {scale}"
    )


def round_ratio_half_even(num: str, den: str, digits: int = 1) -> Column:
    """``num / den`` rounded to ``digits`` decimals, exact halves to even.

    For a non-negative numerator and a positive denominator.
    """
    scale = 10**digits
    p = f"(({num}) * {scale})"
    q = f"nullif(({den}), 0)"
    t = f"({p} div {q})"
    r = f"({p} - {t} * {q})"
    return F.expr(
        f"CAST(CASE WHEN 2 * {r} > {q} THEN {t} + 1 "
        f"WHEN 2 * {r} = {q} THEN {t} + pmod({t}, 2) ELSE {t} END AS DOUBLE) / {scale}"
    )


def round_whole(num: str, den: str) -> Column:
    """``num / den`` rounded to a whole number, halves away from zero, as long."""
    p = f"({num})"
    q = f"nullif(({den}), 0)"
    return F.expr(f"CAST(signum({p}) * ((2 * abs({p}) + {q}) div (2 * {q})) AS BIGINT)")
