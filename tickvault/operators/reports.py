"""Reports that set the stored history, the live feed and the watch lists side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import pct_change, rnd
from tickvault.operators import analytics, ticks
from tickvault.operators.universe import LIST_SYMBOLS_SQL, list_symbols

REASONS = ("malformed", "no_ticker", "no_ts", "bad_price")
#: Percentiles of a delay are off by at most this part of an hour's ticks.
PERCENTILE_ERROR = 1 / 20_000


def history_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker, how many market days it has and lacks, and the lacking ones as ranges.

    A market day is one on which any ticker has a row. A ticker is expected on
    every market day from its first row to the table's last day.
    """
    in_order = Window.orderBy("trade_date")
    # One row per calendar day at most, so a single task can number them and every task can hold them.
    days = prices.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(in_order).alias("number"),
        F.lag("trade_date").over(in_order).alias("day_before"), F.lead("trade_date").over(in_order).alias("day_after"))
    last = days.agg(F.max("number").alias("last_number"), F.max("trade_date").alias("last_day"))
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    rows = prices.select("ticker", "trade_date").join(F.broadcast(days), "trade_date").select(
        "*", F.lead("number").over(by_day).alias("next_number"), F.lead("day_before").over(by_day).alias("next_before"))
    missing = F.coalesce("next_number", F.col("last_number") + 1) - F.col("number") - 1
    gap = F.struct(F.col("day_after").alias("gap_start"), F.coalesce("next_before", "last_day").alias("gap_end"))
    return rows.join(F.broadcast(last)).groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("stored_days"), F.sum(missing).alias("missing_days"),
        F.sort_array(F.collect_list(F.when(missing > 0, gap))).alias("gaps"))


def basket_performance(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Every watch list as a basket whose members weigh the same each day.

    Only finite closes above 0 count. The index starts at 100 before the first
    day with a return, and the peak includes that start.
    """
    counted = prices.filter((F.col("close") > 0) & (F.col("close") < float("inf"))).select("ticker", "trade_date", "close")
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    returns = counted.select("ticker", "trade_date", "close", before.alias("before")).filter("before IS NOT NULL").select(
        "ticker", "trade_date", pct_change("close", "before").alias("return_pct"))
    baskets = returns.join(list_symbols(watchlists), "ticker").groupBy("list_id", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("return_pct").alias("basket_return_pct"))
    by_day = Window.partitionBy("list_id").orderBy("trade_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    month = by_day.rowsBetween(1 - analytics.VOLATILITY_WINDOW, 0)
    levels = baskets.select(
        "*", (F.product(1 + F.col("basket_return_pct") / 100).over(so_far) * 100).alias("index_level"),
        F.stddev_samp("basket_return_pct").over(month).alias("volatility_30d"))
    return levels.withColumn("peak", F.greatest(F.lit(100.0), F.max("index_level").over(so_far))).select(
        "list_id", "trade_date", "members", "basket_return_pct", "index_level",
        ((F.col("index_level") / F.col("peak") - 1) * 100).alias("drawdown_pct"), "volatility_30d")


def live_day_report(tick_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ticker's live trading days beside the daily history.

    ``tick_rows`` are ticks with their event time. The day's own close and the
    last stored row before it come from one window over both sides, so no day is
    joined to a ticker's whole history.
    """
    live = ticks.ohlc_bars(tick_rows.withColumn("trade_date", F.to_date("event_time")), group=("ticker", "trade_date"))
    live = live.select("ticker", "trade_date", F.struct("open", "high", "low", "close", "tick_count").alias("live"))
    stored = analytics.volatility_frame(prices).select(
        "ticker", "trade_date", F.struct("trade_date", "close", "volatility_30d").alias("stored"))
    by_day = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date"))
    both = live.unionByName(stored, allowMissingColumns=True).select(
        "ticker", "trade_date", "live",
        F.last("stored", ignorenulls=True).over(by_day.rangeBetween(0, 0)).alias("today"),
        F.last("stored", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, -1)).alias("before"))
    return both.filter("live IS NOT NULL").select(
        "ticker", "trade_date",
        *(F.col(f"live.{c}").alias(f"live_{c}") for c in ("open", "high", "low", "close")),
        F.col("live.tick_count").cast("bigint").alias("tick_count"),
        F.col("today.close").alias("close"), F.col("before.trade_date").alias("prev_date"),
        F.col("before.close").alias("prev_close"), F.col("before.volatility_30d").alias("volatility_30d"),
        rnd(pct_change(F.col("live.close"), F.col("before.close")), 3).alias("move_pct"),
        rnd(pct_change(F.col("live.close"), F.col("today.close")), 3).alias("gap_pct"))


def feed_events(messages: DataFrame) -> DataFrame:
    """What ``feed_health`` needs of every message: its hour, why it failed, if it did, and its delay."""
    return ticks.classify(messages).select(
        F.date_trunc("hour", "timestamp").alias("hour_ts"), "reason", "partition", "offset", "value",
        F.when(F.col("reason").isNull(), F.unix_millis("timestamp") - F.col("ts")).alias("delay_ms"))


def feed_health(events: DataFrame) -> DataFrame:
    """Per hour of broker time: messages, ticks, failures by reason, re-sent ticks and delays.

    A tick is re-sent if an earlier one of its partition has the same bytes. So
    an hour's re-sent ticks are its ticks less those that were the first of
    their kind. ``events`` is read twice; pass a written table.
    """
    delay = lambda share: F.percentile_approx("delay_ms", share, int(1 / PERCENTILE_ERROR))
    hours = events.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("ticks"),
        *(F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(r) for r in REASONS),
        F.max("delay_ms").alias("max_delay_ms"), delay(0.5).alias("p50_delay_ms"), delay(0.99).alias("p99_delay_ms"))
    firsts = (events.filter("reason IS NULL").groupBy("partition", "value").agg(F.min_by("hour_ts", "offset").alias("hour_ts"))
              .groupBy("hour_ts").agg(F.count(F.lit(1)).alias("firsts")))
    return hours.join(firsts, "hour_ts", "left").select(
        "hour_ts", "messages", "ticks", *REASONS, (F.col("ticks") - F.coalesce("firsts", F.lit(0))).alias("resent_ticks"),
        "max_delay_ms", "p50_delay_ms", "p99_delay_ms")


# Expected-result SQL (DuckDB) over the input tables.
BASKET_PERFORMANCE_SQL = f"""
WITH closes AS (SELECT ticker, trade_date, close FROM stock_prices WHERE isfinite(close) AND close > 0),
returns AS (
  SELECT ticker, trade_date, (close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) * 100 AS r FROM closes),
baskets AS (
  SELECT list_id, trade_date, count(*) AS members, avg(r) AS basket_return_pct
  FROM returns JOIN ({LIST_SYMBOLS_SQL}) USING (ticker) WHERE r IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT *, 100 * exp(sum(ln(1 + basket_return_pct / 100)) OVER (PARTITION BY list_id ORDER BY trade_date)) AS index_level,
         stddev_samp(basket_return_pct) OVER (PARTITION BY list_id ORDER BY trade_date ROWS 29 PRECEDING) AS volatility_30d
  FROM baskets)
SELECT list_id, trade_date, members, basket_return_pct, index_level,
       (index_level / greatest(100, max(index_level) OVER (PARTITION BY list_id ORDER BY trade_date)) - 1) * 100 AS drawdown_pct,
       volatility_30d
FROM levels
"""

FEED_HEALTH_SQL = f"""
WITH decoded AS (
  SELECT "partition", "offset", value, "timestamp", ts,
         CASE WHEN NOT ok THEN 'malformed' WHEN ticker IS NULL OR ticker = '' THEN 'no_ticker' WHEN ts IS NULL THEN 'no_ts'
              WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price' ELSE 'tick' END AS kind
  FROM ({ticks.DECODED_SQL})),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY kind, "partition", value ORDER BY "offset") AS sent,
         CASE WHEN kind = 'tick' THEN epoch_ms("timestamp") - ts END AS delay
  FROM decoded)
SELECT date_trunc('hour', "timestamp") AS hour_ts, count(*) AS messages, count(*) FILTER (kind = 'tick') AS ticks,
       count(*) FILTER (kind = 'malformed') AS malformed, count(*) FILTER (kind = 'no_ticker') AS no_ticker,
       count(*) FILTER (kind = 'no_ts') AS no_ts, count(*) FILTER (kind = 'bad_price') AS bad_price,
       count(*) FILTER (kind = 'tick' AND sent > 1) AS resent_ticks, max(delay) AS max_delay_ms,
       quantile_disc(delay, 0.5) AS p50_delay_ms, quantile_disc(delay, 0.99) AS p99_delay_ms
FROM numbered GROUP BY ALL
"""
