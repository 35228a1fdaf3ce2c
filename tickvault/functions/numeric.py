"""Rounding, percentage change and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int) -> Column:
    """Round half away from zero on the decimal form of a double.

    The double is first taken to ``DECIMAL(38,9)``, which drops binary noise
    below 1e-9, and then rounded with HALF_UP on the decimal. This matches
    rounding the 15-significant-digit form except within 1e-9 of a tie.
    NULL, NaN, infinities and magnitudes beyond the decimal range pass through.
    """
    x = _col(c)
    rounded = F.round(x.cast("decimal(38,9)"), digits).cast("double")
    return F.when(F.abs(x) < F.lit(1e28), rounded).otherwise(x)


def pct_change(new, old) -> Column:
    """``(new / old - 1) * 100``; NULL when ``old`` is NULL or 0."""
    return (F.try_divide(_col(new), _col(old)) - F.lit(1.0)) * F.lit(100.0)


def safe_pct_change(new, old, digits: int = 3) -> Column:
    """Live-quote change: rounded percentage, and 0.0 when ``old`` is 0."""
    return F.when(_col(old) == 0, F.lit(0.0)).otherwise(rnd(pct_change(new, old), digits))


#: A decimal number, with an exponent or without. A cast alone also takes type suffixes and hexadecimals.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_price(text) -> Column:
    """The finite decimal number a text spells, else NULL (empty, junk, NaN, inf)."""
    v = _col(text).try_cast("double")
    return F.when(_col(text).rlike(PLAIN_NUMBER) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_volume(text) -> Column:
    """The integer a text spells (``1234`` or ``1234.0``), else NULL.

    A number with a fractional part fails the query, as a share count that
    is not whole means the extract is corrupt.
    """
    t = _col(text)
    d = F.trim(t).try_cast("decimal(38,9)")
    whole = d == F.floor(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("bigint"))
        .when(whole, d.try_cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("fractional volume: "), t)).cast("bigint"))
    )
