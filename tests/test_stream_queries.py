"""The stream queries over whole tables, checked by the laws they promise."""

import json

import pytest
from pyspark.sql import functions as F

from tickvault import catalog, schemas
from tickvault.functions import rnd
from tickvault.operators import ticks
from tickvault.sources import tables


@pytest.fixture
def parts(spark, tmp_path):
    """Tables stored as folders of three part files, as large ones are. Their messages and trades are made up."""
    quotes = [{"ticker": t, "price": 10.0 + n, "volume": n, "ts": 1704205800000 + 25_000 * n} for n in range(12) for t in ("AAA", "BBB")]
    messages = [(q["ticker"].encode(), json.dumps(q).encode(), "quotes", 0, n, None, 0) for n, q in enumerate(quotes)]
    frames = [(None, json.dumps({"type": "trade", "data": [{"s": q["ticker"], "p": q["price"], "v": 1, "t": q["ts"]}]})) for q in quotes]
    for name, rows, schema in (("quote_messages", messages, schemas.QUOTE_MESSAGES), ("trade_frames", frames, schemas.TRADE_FRAMES)):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_quote_source_delivers_a_table_of_many_files(spark, parts):
    got = catalog.quote_source(spark, parts)
    want = tables.quote_messages(spark, parts).select(got.columns)
    assert got.count() == want.count() == 24
    assert got.exceptAll(want).count() == 0


def test_live_job_reads_a_table_of_many_files(spark, parts):
    assert catalog.quote_stream_job(spark, parts).count() == catalog.ohlc_1min(spark, parts).count() == 10
    assert [r.ticker for r in catalog.live_quotes_stream(spark, parts).orderBy("ticker").collect()] == ["AAA", "BBB"]


def test_trade_feed_publishes_a_table_of_many_files(spark, parts):
    fed, published = catalog.trade_feed_job(spark, parts), catalog.quote_publish(spark, parts)
    assert fed.count() == published.count() == 24
    assert fed.exceptAll(published.select(fed.columns)).count() == 0


def test_watermarked_bars_of_a_table_of_many_files(spark, parts):
    bars = catalog.ohlc_1min_watermarked(spark, parts)
    assert bars.count() == 10
    assert bars.exceptAll(catalog.ohlc_1min(spark, parts).select(bars.columns)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_bars_agree_with_one_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    streamed = catalog.quote_stream_job(spark, folder).alias("s")
    one = catalog.ohlc_1min(spark, folder).alias("o")
    joined = streamed.join(one, ["ticker", "minute_ts"], "full_outer")
    assert joined.filter(F.col("s.open").isNull() | F.col("o.open").isNull()).count() == 0
    assert joined.filter((F.col("s.high") != F.col("o.high")) | (F.col("s.low") != F.col("o.low"))
                         | (F.col("s.tick_count") != F.col("o.tick_count"))).count() == 0
    t = ticks.quote_event_time(ticks.valid_ticks(tables.quote_messages(spark, folder)))
    prices = t.select("ticker", "minute_ts", F.col("price").alias("p")).distinct()
    for side in ("open", "close"):
        found = streamed.join(prices, ["ticker", "minute_ts"]).filter(F.col(side) == F.col("p"))
        assert found.select("ticker", "minute_ts").distinct().count() == streamed.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_quotes_follow_their_ticks(spark, request, which):
    folder = request.getfixturevalue(which)
    q = catalog.live_quotes_stream(spark, folder)
    t = ticks.quote_event_time(ticks.valid_ticks(tables.quote_messages(spark, folder)))
    one_tick = q.join(t.select("ticker", "price", F.coalesce("volume", F.lit(0)).alias("volume"),
                               F.col("event_time").alias("quote_ts")),
                      ["ticker", "price", "volume", "quote_ts"], "left_semi")
    assert one_tick.count() == q.count() == t.select("ticker").distinct().count()
    earlier = q.join(t.select("ticker", F.col("price").alias("prev_price")), ["ticker", "prev_price"], "left_semi")
    assert earlier.count() == q.count()
    change = F.when(F.col("prev_price") == 0, 0.0).otherwise(
        rnd((F.col("price") / F.col("prev_price") - 1) * 100, 3))
    assert q.filter(~F.col("change_pct").eqNullSafe(change)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_feed_publishes_every_trade(spark, request, which):
    folder = request.getfixturevalue(which)
    fed = catalog.trade_feed_job(spark, folder)
    published = catalog.quote_publish(spark, folder)
    cols = [F.col("key"), F.col("value").cast("string").alias("value")]
    assert fed.select(*cols).exceptAll(published.select(*cols)).count() == 0
    assert published.select(*cols).exceptAll(fed.select(*cols)).count() == 0


def test_watermarked_bars_are_bars_of_the_feed(spark, sf001):
    w = catalog.ohlc_1min_watermarked(spark, sf001)
    one = catalog.ohlc_1min(spark, sf001)
    assert w.count() == one.count() > 0
    assert w.exceptAll(one.select(w.columns)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compacted_sink_equals_the_fold_of_all_batches(spark, request, which):
    folder = request.getfixturevalue(which)
    got = catalog.live_sink_compaction(spark, folder).persist()
    bars, quotes = catalog.ohlc_merge(spark, folder), catalog.live_quotes_upsert(spark, folder)
    for name, at, want in (("ohlc_1min", "minute_ts", bars), ("live_quotes", "quote_ts", quotes.drop("updated_at"))):
        rows = got.filter(F.col("sink") == name).withColumnRenamed("row_ts", at).select(want.columns)
        assert rows.count() == want.count() > 0
        assert rows.exceptAll(want).count() == 0
