"""Text helpers for symbol lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: Unicode white space plus the ASCII
# information separators U+001C..U+001F, which common string strippers
# also treat as space.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}\x{85}\x{A0}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}]+$"


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_symbols(c) -> Column:
    """Array of normalised symbols in a comma list: stripped, upper-cased,
    blanks dropped. NULL lists give an empty array."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.coalesce(col, F.lit("")), ",")
    cleaned = F.transform(pieces, lambda p: F.upper(strip_unicode_space(p)))
    return F.filter(cleaned, lambda p: p != "")
