"""Column expressions shared by the operators; all are Spark built-ins."""

from tickvault.functions.numeric import pct_change, parse_price, parse_volume, rnd, safe_pct_change
from tickvault.functions.text import split_symbols, strip_unicode_space
from tickvault.functions.time import batch_id_of, epoch_ms_to_ts, minute_of, parse_date_prefix

__all__ = [
    "batch_id_of", "epoch_ms_to_ts", "minute_of", "parse_date_prefix", "parse_price",
    "parse_volume", "pct_change", "rnd", "safe_pct_change", "split_symbols", "strip_unicode_space",
]
