"""Named queries over a folder of input tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. The read-only
queries are lazy plans; the jobs that write (staging, upsert, publish,
streams) run against a fresh warehouse under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import analytics, cleaning, microbatch, reports, serving, ticks, trades, universe
from tickvault.plans import daily, dashboard, extracts, restated
from tickvault.plans.database import PriceDatabase
from tickvault.plans.warehouse import Warehouse
from tickvault.plans.warehouse import table_read as read_table
from tickvault.session import materialize, prepare, run_dir
from tickvault.sources import history, jdbc, tables
from tickvault.streaming import feed, live, sources

# The busiest symbol, shown by the single-ticker dashboard queries.
DEFAULT_TICKER = "ZQRV"
# The download's default universe: the eight most traded symbols.
HOT_SYMBOLS = ["ZQRV", "XKTL", "VWPN", "JQMB", "YRXF", "KZVD", "QWLT", "FZNX"]


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.stock_prices(spark, folder)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.raw_history(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.quote_messages(spark, folder)


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return ticks.valid_ticks(_messages(spark, folder))


def _batched_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return microbatch.with_batch_id(ticks.quote_event_time(_ticks(spark, folder)))


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.trade_frames(spark, folder)


# Daily analytics -----------------------------------------------------------

def daily_returns(spark, folder):
    """Previous close and percentage return per ticker and day."""
    return analytics.daily_returns(_prices(spark, folder))


def moving_averages(spark, folder):
    """Mean close of the trailing 7 and 30 rows per ticker and day."""
    return analytics.moving_averages(_prices(spark, folder))


def volatility(spark, folder):
    """30-row sample standard deviation of the rounded daily returns."""
    return analytics.volatility(_prices(spark, folder))


def daily_metrics(spark, folder):
    """Returns, both moving averages and volatility in one row per ticker and day."""
    return analytics.daily_metrics(_prices(spark, folder))


def latest_metrics(spark, folder):
    """Each ticker's newest volatility and daily return, NULLs kept."""
    return analytics.latest_metrics(analytics.volatility(_prices(spark, folder)))


def period_bounds(spark, folder):
    """Per ticker: first and last date, mean volume, highest high, lowest low."""
    return analytics.period_bounds(_prices(spark, folder))


def first_last_close(spark, folder):
    """Per ticker: the close on its first and on its last stored date."""
    return analytics.first_last_close(_prices(spark, folder))


def summary_enrich(spark, folder):
    """Period bounds, first and last close and latest metrics per ticker, unrounded."""
    return analytics.summary_enrich(_prices(spark, folder))


def ticker_list(spark, folder):
    """Distinct tickers of the core table in code-point order."""
    return analytics.ticker_list(_prices(spark, folder))


def leaderboard(spark, folder, run_ts: dt.datetime | None = None):
    """Last close, period return, volatility and mean volume, best return first."""
    summary = analytics.ticker_summary(_prices(spark, folder), run_ts or cleaning.utc_now())
    return serving.leaderboard(summary)


def candle_series(spark, folder, ticker: str = DEFAULT_TICKER):
    """One ticker's daily candles, oldest first."""
    return serving.candle_series(_prices(spark, folder), ticker)


def moving_average_series(spark, folder, ticker: str = DEFAULT_TICKER):
    """One ticker's close and moving averages, oldest first."""
    return serving.moving_average_series(_prices(spark, folder), ticker)


def return_series(spark, folder, ticker: str = DEFAULT_TICKER):
    """One ticker's daily returns, oldest first, with the leading NULL."""
    return serving.return_series(_prices(spark, folder), ticker)


# Watch lists ---------------------------------------------------------------

def symbol_universe(spark, folder):
    """Distinct normalised symbols over all watch lists."""
    prepare(spark)
    return universe.symbol_universe(tables.watchlists(spark, folder))


def watchlist_history(spark, folder):
    """Stored bars of every symbol on any watch list."""
    return universe.watchlist_history(_prices(spark, folder), tables.watchlists(spark, folder))


def watchlist_leaderboard(spark, folder, run_ts: dt.datetime | None = None):
    """Per watch list, its symbols' summary rows, best return first."""
    summary = analytics.ticker_summary(_prices(spark, folder), run_ts or cleaning.utc_now())
    return universe.watchlist_leaderboard(summary, tables.watchlists(spark, folder))


def watchlist_quote_filter(spark, folder):
    """Valid ticks of watch-listed symbols, duplicates kept."""
    return universe.watchlist_quote_filter(_ticks(spark, folder), tables.watchlists(spark, folder))


# Landed history ------------------------------------------------------------

def history_scan(spark, folder, symbols=None, as_of: dt.date = history.DEFAULT_AS_OF):
    """Landed rows of the symbols and look-back window, still as text."""
    return history.history_scan(_raw(spark, folder), symbols, as_of)


def history_unpivot(spark, folder, tickers=None):
    """The wide download as one row per ticker and date."""
    prepare(spark)
    return history.history_unpivot(tables.wide_history(spark, folder), tickers or HOT_SYMBOLS)


def history_union(spark, folder, tickers=None):
    """Landed extracts plus the unpivoted download, aligned by column name."""
    unpivoted = history_unpivot(spark, folder, tickers)
    return history.history_union(_raw(spark, folder), unpivoted)


def history_conform(spark, folder):
    """Landed rows with warehouse column names, still as text."""
    return cleaning.history_conform(_raw(spark, folder))


def history_cast(spark, folder):
    """Conformed rows with types; bad numbers become NULL."""
    return cleaning.history_cast(cleaning.history_conform(_raw(spark, folder)))


def history_require_close(spark, folder):
    """Typed rows that have a close."""
    return cleaning.history_require_close(history_cast(spark, folder))


def history_dedupe(spark, folder):
    """The last delivered row per ticker and day."""
    return cleaning.history_dedupe(history_require_close(spark, folder))


def history_stamp(spark, folder, run_ts: dt.datetime | None = None):
    """Deduplicated rows stamped with the run's ingestion time."""
    return cleaning.history_stamp(history_dedupe(spark, folder), run_ts or cleaning.utc_now())


def history_clean(spark, folder, run_ts: dt.datetime | None = None):
    """All landed history cleaned, one row per ticker and day."""
    return cleaning.history_clean(_raw(spark, folder), run_ts or cleaning.utc_now())


def nonempty_guard(spark, folder, as_of: dt.date = history.DEFAULT_AS_OF):
    """The cleaned row count of the look-back window; fails when it is zero."""
    batch = cleaning.history_clean(history.history_scan(_raw(spark, folder), None, as_of),
                                   cleaning.utc_now())
    n = cleaning.nonempty_guard(batch)
    return spark.range(1).selectExpr(f"CAST({int(n)} AS BIGINT) AS rows")


# Live feed -------------------------------------------------------------------

def quote_decode(spark, folder):
    """Every message decoded with the quote schema."""
    return ticks.quote_decode(_messages(spark, folder))


def quote_rejects(spark, folder):
    """Messages that cannot become ticks, with the first rule they fail."""
    return ticks.quote_rejects(_messages(spark, folder))


def quote_event_time(spark, folder):
    """Valid ticks with their event time and minute."""
    return ticks.quote_event_time(_ticks(spark, folder)).drop("timestamp")


def ohlc_1min(spark, folder):
    """One-minute bars of the whole feed as one batch."""
    return ticks.ohlc_1min(_ticks(spark, folder))


def latest_quotes(spark, folder):
    """Each ticker's last tick of the whole feed."""
    return ticks.latest_quotes(_ticks(spark, folder))


def quote_change(spark, folder):
    """Per 5 s batch and ticker: last price, the stored price before it, the change."""
    quotes = materialize(microbatch.batch_quotes(_batched_ticks(spark, folder)), "batch-quotes")
    return microbatch.quote_changes(quotes)


def ohlc_merge(spark, folder):
    """Bars after folding the 5 s batches in arrival order."""
    return microbatch.ohlc_merge(_batched_ticks(spark, folder))


def late_ticks(spark, folder):
    """Bars after folding the 5 s batches by event time."""
    return microbatch.late_ticks(_batched_ticks(spark, folder))


def live_quotes_upsert(spark, folder):
    """The latest-quote table after folding the 5 s batches."""
    return microbatch.live_quotes_upsert(_batched_ticks(spark, folder))


def live_board(spark, folder):
    """Every ticker's latest price and change, by ticker."""
    return serving.live_board(live_quotes_upsert(spark, folder))


def intraday_tail(spark, folder, ticker: str = DEFAULT_TICKER):
    """One ticker's newest 60 bars, oldest first."""
    return serving.intraday_tail(ohlc_merge(spark, folder), ticker)


def intraday_tails(spark, folder):
    """Every ticker's newest 60 bars, oldest first."""
    return serving.intraday_tails(ohlc_merge(spark, folder))


def trade_explode(spark, folder):
    """One raw trade per element of each captured trade frame."""
    return trades.trade_explode(_frames(spark, folder))


def quote_normalize(spark, folder):
    """Trades as quote values: price to 4 places, whole volume."""
    return trades.quote_normalize(trades.trade_explode(_frames(spark, folder)))


def quote_publish(spark, folder):
    """Trades as keyed quote messages."""
    return trades.quote_publish(quote_normalize(spark, folder))


def trade_frames_ohlc(spark, folder):
    """One-minute bars straight from captured frames."""
    return trades.trade_frames_ohlc(_frames(spark, folder))


# Warehouse jobs ---------------------------------------------------------------
# Each run writes into a fresh warehouse under the shared checkpoint folder,
# seeded with the folder's core price table, and returns what it wrote.

def _warehouse(spark: SparkSession, folder: str, seed_core: bool = True):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:10]}_").init()
    if seed_core:
        wh.load_core(tables.stock_prices(spark, folder))
    return wh


def staging_replace(spark, folder, as_of: dt.date = history.DEFAULT_AS_OF, run_ts=None):
    """The staging table after replacing it with the cleaned window."""
    wh = _warehouse(spark, folder, seed_core=False)
    return daily.staging_job(wh, _raw(spark, folder), run_ts or cleaning.utc_now(), as_of)


def prices_upsert(spark, folder, as_of: dt.date = history.DEFAULT_AS_OF, run_ts=None):
    """The core table after upserting the cleaned window."""
    wh = _warehouse(spark, folder)
    daily.upsert_job(wh, _raw(spark, folder), run_ts or cleaning.utc_now(), as_of)
    return wh.core()


def history_backfill(spark, folder, run_ts=None):
    """The core table after merging every landed extract."""
    wh = _warehouse(spark, folder)
    daily.history_backfill(wh, _raw(spark, folder), run_ts or cleaning.utc_now())
    return wh.core()


def extract_ledger(spark, folder, run_ts=None):
    """What each landed extract brought, after loading all of them over the folder's core table."""
    wh = _warehouse(spark, folder)
    return extracts.load_extracts(wh, _raw(spark, folder), run_ts or cleaning.utc_now())


def daily_batch_job(spark, folder, as_of: dt.date = history.DEFAULT_AS_OF, run_ts=None):
    """The summary after a full daily run: scan, clean, stage, upsert, publish."""
    wh = _warehouse(spark, folder)
    return daily.daily_batch_job(wh, _raw(spark, folder), run_ts or cleaning.utc_now(), as_of).summary


def daily_runs_replay(spark, folder, run_ts=None):
    """The log of the daily loads, replayed one landing day at a time over the folder's core table."""
    wh = _warehouse(spark, folder)
    return daily.replay_daily_runs(wh, _raw(spark, folder), run_ts or cleaning.utc_now())


def wide_ingest_job(spark, folder, tickers=None, run_ts=None):
    """The core table after upserting the wide download."""
    wh = _warehouse(spark, folder)
    daily.wide_ingest_job(wh, tables.wide_history(spark, folder), tickers or HOT_SYMBOLS,
                          run_ts or cleaning.utc_now())
    return wh.core()


def analytics_publish(spark, folder, run_ts=None):
    """The published analytics views and summary table with their row counts."""
    wh = _warehouse(spark, folder)
    return wh.publish_analytics(run_ts or cleaning.utc_now())


def restated_metrics(spark, folder, run_ts=None):
    """The daily analytics that a catch-up load of all landed extracts changed, with their old and new figures."""
    wh = _warehouse(spark, folder)
    restated.publish_metrics(wh)
    return restated.refresh_metrics(wh, daily.history_backfill(wh, _raw(spark, folder), run_ts or cleaning.utc_now()).staged)


def dashboard_pages(spark, folder, run_ts=None):
    """Every ticker's dashboard page, read from tables published over the folder's prices and feed."""
    wh = _warehouse(spark, folder)
    wh.publish_analytics(run_ts or cleaning.utc_now(), with_counts=False)
    batched = materialize(_batched_ticks(spark, folder), "ticks")
    wh.publish_live(microbatch.ohlc_merge(batched), microbatch.live_quotes_upsert(batched))
    return dashboard.refresh_pages(wh)


def ticker_summary(spark, folder, run_ts=None):
    """The summary over the folder's core table, written as a table and
    read back in order."""
    wh = _warehouse(spark, folder, seed_core=False)
    summary = analytics.ticker_summary(_prices(spark, folder), run_ts or cleaning.utc_now())
    summary.write.mode("overwrite").option("path", f"{wh.location('analytics')}/ticker_summary") \
        .saveAsTable(wh.summary_table)
    return wh.summary()


def table_read(spark, folder, name: str = "stock_prices"):
    """A published price table read by name; empty, with the same columns, if there is none.

    The folder's price table is published where it lies, without a copy.
    """
    prepare(spark)
    layer = f"published_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {layer} LOCATION '{run_dir(spark, 'published')}'")
    spark.catalog.createTable(f"{layer}.stock_prices", path=tables.table_path(folder, "stock_prices"), source="parquet",
                              schema=schemas.STOCK_PRICES)
    return read_table(spark, f"{layer}.{name}", schemas.STOCK_PRICES)


def database_io(spark, folder):
    """The core table after a JDBC round trip with range-split reads."""
    prices = _prices(spark, folder)
    return jdbc.round_trip(prices, jdbc.embedded_derby_url(), "STOCK_PRICES", "trade_date",
                           driver=jdbc.DERBY_DRIVER)


def database_upsert(spark, folder, as_of: dt.date = history.DEFAULT_AS_OF, run_ts=None):
    """A dashboard's database after the daily batch, the live bars and the latest quotes were upserted into it."""
    database = PriceDatabase(spark, jdbc.embedded_derby_url(), jdbc.DERBY_DRIVER).init()
    jdbc.write_table(_prices(spark, folder), database.url, "stock_prices", database.driver, mode="append")
    database.upsert("stock_prices", materialize(daily.window_batch(_raw(spark, folder), run_ts or cleaning.utc_now(), as_of), "batch"))
    batched = materialize(_batched_ticks(spark, folder), "ticks")
    database.publish_live(microbatch.ohlc_merge(batched), microbatch.live_quotes_upsert(batched))
    return database.rows()


# Reports --------------------------------------------------------------------------

def history_coverage(spark, folder):
    """The market days each ticker lacks after a catch-up load, as ranges to download again."""
    return reports.history_coverage(history_backfill(spark, folder))


def basket_performance(spark, folder):
    """Every watch list followed as one equally weighted basket."""
    return reports.basket_performance(tables.watchlists(spark, folder), _prices(spark, folder))


def live_day_report(spark, folder):
    """Each live trading day beside the daily history after a catch-up load."""
    return reports.live_day_report(ticks.quote_event_time(_ticks(spark, folder)), history_backfill(spark, folder))


def feed_health(spark, folder):
    """The live feed hour by hour: failures, re-sent ticks and delays."""
    return reports.feed_health(materialize(reports.feed_events(_messages(spark, folder)), "feed-events"))


# Streams ------------------------------------------------------------------------
# Each run streams the folder's table as its source, into sinks and a
# checkpoint of its own under the shared checkpoint folder.

def _stream_dirs(spark, label):
    root = run_dir(spark, label)
    return f"{root}/sink", f"{root}/checkpoint"


def _live_run(spark, folder):
    prepare(spark)
    sink_root, checkpoint = _stream_dirs(spark, "live")
    sink = live.LiveSink(spark, sink_root)
    stream = sources.table_stream(spark, folder, "quote_messages", schemas.QUOTE_MESSAGES)
    live.start_live_job(stream, sink, checkpoint, available_now=True).awaitTermination()
    return sink


def quote_stream_job(spark, folder):
    """The live job over the folder's feed; returns the stored bars as
    published to the warehouse's realtime layer."""
    sink = _live_run(spark, folder)
    wh = _warehouse(spark, folder, seed_core=False)
    sink.publish(wh)
    return spark.table(f"{wh.db('realtime')}.ohlc_1min").drop("day")


def live_sink_compaction(spark, folder):
    """Stored bars and quotes of a sink that took the feed's 5 s batches a day at a time, folded after every day but the last."""
    sink_root, _ = _stream_dirs(spark, "compacted")
    sink = live.LiveSink(spark, sink_root).create()
    batched = materialize(_batched_ticks(spark, folder), "ticks")
    day = F.floor(F.col("batch_id") / microbatch.BATCHES_PER_DAY)
    # One row per calendar day at most.
    days = batched.groupBy(day.alias("day")).agg(F.max("batch_id").alias("upto")).orderBy("day").collect()
    for number, (of_day, upto) in enumerate(days, 1):
        sink.add(batched.filter(day == of_day), upto)
        if number < len(days):
            sink.compact(upto)
    bars = sink.bars().withColumnRenamed("minute_ts", "row_ts").withColumn("sink", F.lit("ohlc_1min"))
    quotes = sink.quotes().drop("updated_at").withColumnRenamed("quote_ts", "row_ts").withColumn("sink", F.lit("live_quotes"))
    return bars.unionByName(quotes, allowMissingColumns=True).select(
        "sink", "ticker", "row_ts", "open", "high", "low", "close", "tick_count", "price", "prev_price", "change_pct", "volume")


def live_quotes_stream(spark, folder):
    """The latest-quote table of the live job over the folder's feed."""
    sink = _live_run(spark, folder)
    wh = _warehouse(spark, folder, seed_core=False)
    sink.publish(wh)
    return spark.table(f"{wh.db('realtime')}.live_quotes")


def quote_source(spark, folder):
    """Every broker message delivered once by a stream."""
    prepare(spark)
    sink, checkpoint = _stream_dirs(spark, "quote-source")
    stream = sources.table_stream(spark, folder, "quote_messages", schemas.QUOTE_MESSAGES)
    feed.start_quote_copy(stream, sink, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(sink)


def trade_feed_job(spark, folder):
    """The producer stream's topic: one keyed message per trade."""
    prepare(spark)
    sink, checkpoint = _stream_dirs(spark, "trade-feed")
    stream = sources.table_stream(spark, folder, "trade_frames", schemas.TRADE_FRAMES)
    feed.start_trade_feed(stream, sink, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(sink)


def ohlc_1min_watermarked(spark, folder):
    """Bars from a native streaming aggregate with a 10-minute watermark."""
    prepare(spark)
    sink, checkpoint = _stream_dirs(spark, "watermarked")
    stream = sources.table_stream(spark, folder, "quote_messages", schemas.QUOTE_MESSAGES)
    feed.start_watermarked_bars(stream, sink, checkpoint, available_now=True).awaitTermination()
    return feed.finished_bars(spark, sink)


def live_quotes_event_time(spark, folder):
    """The latest-quote table when quotes rank by event time across the
    5 s broker-time batches: a stale late tick never replaces a newer quote."""
    return microbatch.fold_quotes(microbatch.batch_quotes(_batched_ticks(spark, folder)), "event_time")
