"""Watch lists as the symbol universe that limits the daily and live feeds.

Symbols are split on commas, stripped of any white space, upper-cased and
blanks dropped; case, spacing, order and repetition within a list do not
matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions import split_symbols
from tickvault.operators.joins import bounded_join


def list_symbols(watchlists: DataFrame) -> DataFrame:
    """One row per ``(list_id, distinct normalised symbol)``."""
    return (watchlists.select("list_id", F.explode(split_symbols("symbols")).alias("ticker"))
            .distinct())


def symbol_universe(watchlists: DataFrame) -> DataFrame:
    """The distinct normalised symbols of all lists."""
    return watchlists.select(F.explode(split_symbols("symbols")).alias("ticker")).distinct()


def watchlist_history(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Stored bars of every symbol on any watch list, each row once."""
    return bounded_join(prices, symbol_universe(watchlists), "ticker", "left_semi")


def watchlist_leaderboard(summary: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per list, its symbols' performance rows, best period return first."""
    members = list_symbols(watchlists)
    cols = ["last_close", "period_return_pct", "volatility_30d", "avg_volume"]
    return (members.join(summary.select("ticker", *cols), "ticker", "inner")
            .select("list_id", "ticker", *cols)
            .orderBy("list_id", F.desc_nulls_first("period_return_pct"), "ticker"))


def watchlist_quote_filter(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Valid ticks of symbols on any watch list, duplicates kept."""
    return bounded_join(ticks, symbol_universe(watchlists), "ticker", "left_semi") \
        .select("partition", "offset", "ticker", "price", "volume", "ts")


# Expected-result SQL (DuckDB) over ``watchlists`` (and ``stock_prices``).
_PIECES = """
SELECT list_id, upper(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS ticker
FROM watchlists, unnest(string_split(coalesce(symbols, ''), ',')) AS t(p)
"""
LIST_SYMBOLS_SQL = f"SELECT DISTINCT list_id, ticker FROM ({_PIECES}) WHERE ticker <> ''"
SYMBOL_UNIVERSE_SQL = f"SELECT DISTINCT ticker FROM ({LIST_SYMBOLS_SQL})"
WATCHLIST_HISTORY_SQL = f"SELECT * FROM stock_prices WHERE ticker IN ({SYMBOL_UNIVERSE_SQL})"


def _watchlist_quotes_sql():
    from tickvault.operators.ticks import TICKS_SQL

    return f"""
SELECT "partition", "offset", ticker, price, volume, ts FROM ({TICKS_SQL})
WHERE ticker IN ({SYMBOL_UNIVERSE_SQL})
"""


WATCHLIST_QUOTE_FILTER_SQL = _watchlist_quotes_sql()
