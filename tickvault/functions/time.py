"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of one micro-batch of the live feed, in milliseconds.
BATCH_MS = 5000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_prefix(text) -> Column:
    """The ``yyyy-MM-dd`` date in the first 10 characters, else NULL."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def epoch_ms_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no floating division)."""
    return F.timestamp_millis(_col(ms))


def minute_of(ts) -> Column:
    """Floor a timestamp to its minute."""
    return F.date_trunc("minute", _col(ts))


def batch_id_of(broker_ts, width_ms: int = BATCH_MS) -> Column:
    """Micro-batch number of a broker timestamp: floor(epoch ms / width)."""
    return F.floor(F.unix_millis(_col(broker_ts)) / F.lit(width_ms)).cast("bigint")


def ts_literal(value) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC.

    Making the value zone-aware keeps the literal independent of the
    Python process's local time zone.
    """
    import datetime as dt

    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
