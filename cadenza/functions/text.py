"""Text normalisation for matching request names against catalog names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the ASCII separators
# U+001C..U+001F, which is the set Python's str.strip() removes.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, tabs included."""
    return F.regexp_replace(col, _OUTER_WS, "")


def query_text(col: Column) -> Column:
    """A typed request name as matched: stripped, then lower-cased."""
    return F.lower(strip_ws(col))


def shorten(col: Column, width: int, ellipsis: str = "…") -> Column:
    """Keep at most `width` code points, marking a cut with an ellipsis."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit(ellipsis))).otherwise(col)
