"""Physical plans: built-in expressions only, few shuffles, pushed filters."""

import pytest

from tickvault import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY = [
    "daily_returns", "moving_averages", "volatility", "daily_metrics", "latest_metrics", "period_bounds",
    "first_last_close", "summary_enrich", "ticker_list", "leaderboard", "candle_series", "moving_average_series",
    "return_series", "symbol_universe", "watchlist_history", "watchlist_leaderboard", "watchlist_quote_filter",
    "history_scan", "history_unpivot", "history_union", "history_conform", "history_cast", "history_dedupe",
    "history_clean", "quote_decode", "quote_rejects", "quote_event_time", "ohlc_1min", "latest_quotes",
    "quote_change", "ohlc_merge", "late_ticks", "live_quotes_upsert", "live_board", "intraday_tail",
    "intraday_tails", "trade_explode", "quote_normalize", "quote_publish", "trade_frames_ohlc",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, sf001, name):
    text = plan(getattr(catalog, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
    # A window without a partition spec would pull every row into one task.
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert all("], [], [" not in line for line in windows)


def test_daily_windows_take_one_scan_and_one_shuffle(spark, sf001):
    text = plan(catalog.daily_metrics(spark, sf001))
    final = text.split("== Initial Plan ==")[-1]
    assert final.count("Exchange hashpartitioning(ticker#") == 1 and final.count("FileScan parquet") == 1


def test_arrival_order_bars_take_one_shuffle_by_minute(spark, sf001):
    text = plan(catalog.ohlc_merge(spark, sf001)).split("== Initial Plan ==")[-1]
    assert text.count("Exchange hashpartitioning(ticker#") == 1


def test_summary_combines_per_ticker_before_its_shuffle(spark, sf001):
    text = plan(catalog.summary_enrich(spark, sf001))
    assert "partial_min_by" in text and "partial_max_by" in text


def test_tails_limit_groups_before_the_shuffle(spark, sf001):
    df = catalog.intraday_tails(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_series_filter_reaches_the_scan(spark, sf001):
    text = plan(catalog.return_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ZQRV)]" in text


def test_scan_prunes_columns_and_pushes_dates(spark, sf001):
    text = plan(catalog.history_scan(spark, sf001))
    assert "GreaterThanOrEqual(date_text,2025-09-07)" in text and "LessThan(date_text,2026-03-07)" in text
    text = plan(catalog.period_bounds(spark, sf001))
    assert "ReadSchema: struct<ticker:string,trade_date:date,high:double,low:double,volume:bigint>" in text


def test_bars_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(catalog.ohlc_1min(spark, sf001))
    assert "partial_min_by" in text and "partial_max_by" in text
