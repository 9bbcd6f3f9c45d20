"""Station-name text rules.

Station names arrive as ``Place, Area`` with stray padding: ordinary spaces,
tabs, no-break spaces and other Unicode white space.  Spark's one-argument
``trim`` only strips ASCII spaces, so trimming here strips the whole Unicode
White_Space set with ``btrim`` (a character scan, far cheaper per row than a
regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import as_col

# The Unicode White_Space characters: U+0009-U+000D (tab, line feed, vertical
# tab, form feed, carriage return), U+0020 space, U+0085 next line, U+00A0
# no-break space, U+1680 ogham space mark, U+2000-U+200A (en quad to hair
# space), U+2028 line separator, U+2029 paragraph separator, U+202F narrow
# no-break space, U+205F medium mathematical space, U+3000 ideographic space.
UNICODE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Everything after the first comma, skipping Unicode white space right after it.
_AFTER_FIRST_COMMA = r"(?sU)^[^,]*,\s*(.*)$"


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(as_col(c), F.lit(UNICODE_SPACE))


def name_key(c: Column | str) -> Column:
    """Matching key of a station name: trimmed and lower-cased."""
    return F.lower(unicode_trim(c))


def area_after_comma(name: Column | str) -> Column:
    """Canonical area of the trip fact: all text after the first comma.

    White space right after the comma is dropped.  A name without a comma has
    no area (NULL); a trailing comma gives the empty string.
    """
    n = as_col(name)
    return F.when(n.contains(","), F.regexp_extract(n, _AFTER_FIRST_COMMA, 1))


def second_part_area(name: Column | str) -> Column:
    """Area used by the aggregates: the part between the first and second comma.

    Trimmed of Unicode white space; NULL without a comma, ``''`` for a trailing
    comma.
    """
    return unicode_trim(F.get(F.split(as_col(name), ",", -1), 1))
