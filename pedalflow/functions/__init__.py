"""Column-level rules: text normalisation, calendar parts, bands, exact rounding."""

from pedalflow.functions.bands import BAND_LABELS, minutes_band_order, seconds_band
from pedalflow.functions.calendar import (
    day_of,
    hour_of,
    month_of,
    quarter_of,
    sunday_week,
    weekday_monday_first,
    weekday_sunday_first,
    year_of,
)
from pedalflow.functions.rounding import round_ratio, round_ratio_half_even, round_whole
from pedalflow.functions.text import area_after_comma, name_key, second_part_area, unicode_trim

__all__ = [
    "BAND_LABELS",
    "area_after_comma",
    "day_of",
    "hour_of",
    "minutes_band_order",
    "month_of",
    "name_key",
    "quarter_of",
    "round_ratio",
    "round_ratio_half_even",
    "round_whole",
    "second_part_area",
    "seconds_band",
    "sunday_week",
    "unicode_trim",
    "weekday_monday_first",
    "weekday_sunday_first",
    "year_of",
]
