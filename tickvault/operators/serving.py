"""Read-side queries behind the dashboard: series, boards and tails.

A ticker filter is applied before the window or aggregate that feeds it;
since it is on the partition key, Catalyst pushes it through to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators import analytics

TAIL_BARS = 60


def candle_series(prices: DataFrame, ticker: str) -> DataFrame:
    """One ticker's daily candles, oldest first."""
    return (prices.filter(F.col("ticker") == F.lit(ticker))
            .select("trade_date", "open", "high", "low", "close").orderBy("trade_date"))


def moving_average_series(prices: DataFrame, ticker: str) -> DataFrame:
    """One ticker's close with its moving averages, oldest first."""
    one = prices.filter(F.col("ticker") == F.lit(ticker))
    return analytics.moving_averages(one).select("trade_date", "close", "ma_7", "ma_30").orderBy("trade_date")


def return_series(prices: DataFrame, ticker: str) -> DataFrame:
    """One ticker's daily returns, oldest first, with the leading NULL."""
    one = prices.filter(F.col("ticker") == F.lit(ticker))
    return analytics.daily_returns(one).select("trade_date", "daily_return_pct").orderBy("trade_date")


def leaderboard(summary: DataFrame) -> DataFrame:
    """The performance table, best period return first, NULLs first."""
    return summary.select("ticker", "last_close", "period_return_pct", "volatility_30d", "avg_volume") \
        .orderBy(F.desc_nulls_first("period_return_pct"), F.asc("ticker"))


def live_board(quotes: DataFrame) -> DataFrame:
    """Every ticker's latest price and change, by ticker."""
    return quotes.select("ticker", "price", "change_pct").orderBy("ticker")


def intraday_tail(bars: DataFrame, ticker: str, n: int = TAIL_BARS) -> DataFrame:
    """One ticker's newest ``n`` bars, re-sorted oldest first.

    Planned as a top-k (``TakeOrderedAndProject``), so only ``n`` rows per
    task reach the final sort.
    """
    newest = (bars.filter(F.col("ticker") == F.lit(ticker))
              .orderBy(F.desc("minute_ts")).limit(n).select("minute_ts", "close"))
    return newest.orderBy("minute_ts")


def intraday_tails(bars: DataFrame, n: int = TAIL_BARS) -> DataFrame:
    """Every ticker's newest ``n`` bars, oldest first.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a busy ticker sends at most ``n`` bars per task.
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("minute_ts"))
    return (bars.select("ticker", "minute_ts", "close", F.row_number().over(w).alias("_rn"))
            .filter(F.col("_rn") <= n).drop("_rn").orderBy("ticker", "minute_ts"))


def dashboard_pages(summary: DataFrame, daily: DataFrame, quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """One page per ticker of ``summary``: its figures, daily charts, live quote and intraday line.

    ``daily`` is the daily analytics with prices. The days of a ticker come
    from a window over it, so they are put together where they are, without
    another shuffle. A ticker without a quote has no live price, and one without
    bars an empty intraday line.
    """
    chart = F.struct("trade_date", "open", "high", "low", "close", "ma_7", "ma_30", "daily_return_pct")
    charts = daily.groupBy("ticker").agg(F.sort_array(F.collect_list(chart)).alias("daily"))
    lines = (intraday_tails(bars).groupBy("ticker")
             .agg(F.sort_array(F.collect_list(F.struct("minute_ts", "close"))).alias("intraday")))
    live = quotes.select("ticker", F.col("price").alias("live_price"), F.col("change_pct").alias("live_change_pct"))
    return (charts.join(summary, "ticker").join(live, "ticker", "left").join(lines, "ticker", "left")
            .select("ticker", "last_close", "period_return_pct", "volatility_30d", "avg_volume", "live_price", "live_change_pct",
                    "daily", F.coalesce("intraday", F.array().cast(lines.schema["intraday"].dataType)).alias("intraday")))


CANDLE_SERIES_SQL = """
SELECT trade_date, open, high, low, close FROM stock_prices WHERE ticker = 'ZQRV' ORDER BY trade_date
"""
MOVING_AVERAGE_SERIES_SQL = f"""
SELECT trade_date, close, ma_7, ma_30 FROM ({analytics.MOVING_AVERAGES_SQL}) WHERE ticker = 'ZQRV'
ORDER BY trade_date
"""
RETURN_SERIES_SQL = f"""
SELECT trade_date, daily_return_pct FROM ({analytics.DAILY_RETURNS_SQL}) WHERE ticker = 'ZQRV'
ORDER BY trade_date
"""
