"""Release year, clean title and decade derived from a catalogue title.

A title normally ends in ``(YYYY)``.  The year group must close the title,
optionally followed by Unicode whitespace; ranges such as ``(2006–2007)`` and
a leading ``(1999)`` are not years.  There is no range check on the digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_ws

# A '(', four ASCII digits and ')' ending the title, then optional whitespace.
YEAR_SUFFIX = r"(?U)\(([0-9]{4})\)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def release_year(title: Column | str) -> Column:
    """The trailing four-digit year as INT, or NULL when the title has none."""
    digits = F.regexp_extract(_c(title), YEAR_SUFFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))


def clean_title(title: Column | str) -> Column:
    """The title without its trailing year group, stripped of edge whitespace."""
    return strip_ws(F.regexp_replace(_c(title), YEAR_SUFFIX, ""))


def decade(year: Column | str) -> Column:
    """The year floored to a multiple of ten (years are never negative)."""
    y = _c(year)
    return (y - y % 10).cast("int")


def natural_order(title: Column) -> Column:
    """A title with its trailing article in front again: 'Harbor, The' becomes 'The Harbor'."""
    return F.regexp_replace(strip_ws(title), r"(?is)^(.*), (the|an?)\z", "$2 $1")


def second_titles(title: Column) -> Column:
    """Further titles to look a movie up by: its main title and the one in final brackets, in natural word order.

    Brackets without a letter, such as a year, hold no title.
    """
    parts = r"(?s)^(.*)\(([^(]*)\)\z"
    bracketed = title.rlike(parts)
    main = F.when(bracketed, F.regexp_extract(title, parts, 1)).otherwise(title)
    other = F.regexp_extract(title, parts, 2)
    return F.array(natural_order(main), F.when(bracketed & other.rlike(r"\p{L}"), natural_order(other)))
