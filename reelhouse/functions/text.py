"""Text column expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flag (?U) makes \s match every Unicode white-space character
# (tab, U+00A0, U+3000 and the like), as Python's str.strip() does.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WHITESPACE, "")


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round half up on the shortest decimal form of the double (1.025 -> 1.03)."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def preview(col: Column | str, width: int, suffix: str = "...") -> Column:
    """The first ``width`` code points followed by ``suffix``; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.substring(c, 1, width), F.lit(suffix))
