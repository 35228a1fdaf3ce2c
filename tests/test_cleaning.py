"""Cleaning landed history: coercion, close filter, last-delivered dedupe, guard."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tickvault.operators import cleaning

RUN_TS = dt.datetime(2024, 1, 10, 12, 0, tzinfo=dt.timezone.utc)
RAW = ("seq bigint, landed_at timestamp, ticker string, date_text string, open_text string, high_text string, "
       "low_text string, close_text string, adj_close_text string, volume_text string, dividends_text string, "
       "stock_splits_text string")


def raw(spark, rows):
    full = [(s, None, t, d, o, None, None, c, None, v, None, None) for s, t, d, o, c, v in rows]
    return spark.createDataFrame(full, RAW)


def test_cleaning_keeps_last_good_row_per_day(spark):
    df = raw(spark, [
        (1, "AAA", "2024-01-02", "10", "10.5", "100"),
        (2, "AAA", "2024-01-02", "10", "11", "200"),
        (3, "AAA", "2024-01-02", "10", "n/a", "300"),
        (4, "AAA", "2024-01-03 00:00:00", "x", "12", None),
        (5, "BBB", "2024-01-02", "5", "NaN", "50"),
        (6, "BBB", "2024-01-03", "5", "5", "70.0"),
    ])
    out = {(r.ticker, r.trade_date): r for r in cleaning.history_clean(df, RUN_TS).collect()}
    assert set(out) == {("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3)), ("BBB", dt.date(2024, 1, 3))}
    a2 = out[("AAA", dt.date(2024, 1, 2))]
    assert (a2.close, a2.volume) == (11.0, 200)
    a3 = out[("AAA", dt.date(2024, 1, 3))]
    assert (a3.open, a3.close, a3.volume) == (None, 12.0, None)
    assert out[("BBB", dt.date(2024, 1, 3))].volume == 70
    assert {r.ingested_at for r in out.values()} == {RUN_TS.replace(tzinfo=None)}


def test_junk_prices_become_null(spark):
    df = raw(spark, [(i, "AAA", f"2024-01-{i + 1:02d}", txt, "1", "1") for i, txt in
                     enumerate(["", "nan", "NaN", "n/a", "null", "-", None, "inf", "187.33999633789062"])])
    opens = [r.open for r in cleaning.history_cast(cleaning.history_conform(df)).orderBy("seq").collect()]
    assert opens == [None] * 8 + [187.33999633789062]


def test_fractional_volume_fails(spark):
    df = raw(spark, [(1, "AAA", "2024-01-02", "1", "1", "12.5")])
    with pytest.raises(PySparkException):
        cleaning.history_cast(cleaning.history_conform(df)).collect()


def test_unreadable_date_fails(spark):
    df = raw(spark, [(1, "AAA", "02/01/2024", "1", "1", "1")])
    with pytest.raises(PySparkException):
        cleaning.history_cast(cleaning.history_conform(df)).collect()


def test_guard_stops_on_empty_batch(spark):
    df = raw(spark, [(3, "AAA", "2024-01-02", "10", "n/a", "300"), (5, "BBB", "2024-01-02", "5", "NaN", "50")])
    with pytest.raises(cleaning.EmptyBatchError):
        cleaning.nonempty_guard(cleaning.history_clean(df, RUN_TS))


def test_dedupe_ignores_row_order_and_partitioning(spark):
    rows = [(s, "AAA", "2024-01-02", "1", str(s), "1") for s in range(50)]
    df = raw(spark, rows)
    a = cleaning.history_clean(df, RUN_TS).collect()
    b = cleaning.history_clean(df.repartition(7).orderBy("seq", ascending=False), RUN_TS).collect()
    assert a == b and a[0].close == 49.0


def test_conform_fills_missing_columns(spark):
    df = spark.createDataFrame([(1, "AAA", "2024-01-02", "1")], "seq bigint, ticker string, date_text string, close_text string")
    out = cleaning.history_conform(df)
    assert out.columns == ["seq", "ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]
    assert out.first().open is None
