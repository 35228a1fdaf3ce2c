"""Decoding quote messages and captured trade frames."""

from pyspark.sql import functions as F

from tickvault.operators import ticks, trades, universe

MSG = "value binary, partition int, offset bigint, timestamp timestamp"


def messages(spark, values):
    return spark.createDataFrame([(v.encode() if v is not None else None, 0, i, None)
                                  for i, v in enumerate(values)], MSG)


def test_decode_and_reject_reasons(spark):
    # Made-up broker payloads, including deliberately broken ones.
    df = messages(spark, [
        '{"ticker": "AAA", "price": 10.5, "ts": 1000}',
        '{"ticker": "AAA", "price": "bad", "ts": 1000}',
        'oops',
        '{"ticker": "AAA", "price": 1.5, "vol',
        '{"ticker": "", "price": 1, "ts": 2}',
        '{"ticker": "AAA", "price": 2}',
        '{"ticker": "AAA", "price": NaN, "volume": 3, "ts": 4}',
        '{"price": "bad"}',
        '[1, 2]',
        None,
    ])
    got = [(r.reason, r.ticker, r.price, r.volume, r.ts) for r in ticks.classify(df).orderBy("offset").collect()]
    assert [g[0] for g in got] == [None, "bad_price", "malformed", "malformed", "no_ticker", "no_ts", "bad_price",
                                   "no_ticker", "malformed", "malformed"]
    assert got[0][1:] == ("AAA", 10.5, None, 1000)
    assert str(got[6][2]) == "nan"
    assert ticks.valid_ticks(df).count() == 1


def test_event_time_is_exact_milliseconds(spark):
    df = messages(spark, ['{"ticker": "AAA", "price": 1, "ts": 2208988800123}'])
    r = ticks.quote_event_time(ticks.valid_ticks(df)).first()
    assert (r.event_time.year, r.event_time.microsecond, r.minute_ts.second) == (2040, 123000, 0)


def test_trade_frames_flatten_and_normalize(spark):
    frames = spark.createDataFrame([
        (None, '{"type":"trade","data":[{"s":"AAA","p":10.123456,"v":2.9,"t":1000},{"s":"BBB","p":5,"t":2000}]}'),
        (None, '{"type":"ping"}'),
        (None, '{"type":"trade"}'),
        (None, '{"type":"trade","data":[]}'),
    ], "received_at timestamp, frame string")
    got = [tuple(r) for r in trades.quote_normalize(trades.trade_explode(frames)).select(
        "pos", "ticker", "price", "volume", "ts").collect()]
    assert sorted(got) == [(0, "AAA", 10.1235, 2, 1000), (1, "BBB", 5.0, 0, 2000)]


def test_publish_round_trips(spark):
    quotes = spark.createDataFrame([("AAA", 1.5, 2, 10), ("", 2.5, None, 11)],
                                   "ticker string, price double, volume bigint, ts bigint")
    out = trades.quote_publish(quotes).withColumn("value", F.col("value").cast("string"))
    decoded = out.select(F.col("key"), F.from_json("value", "ticker string, price double, volume bigint, ts bigint")
                         .alias("q")).collect()
    assert decoded[0].key == bytearray(b"AAA") and tuple(decoded[0].q) == ("AAA", 1.5, 2, 10)
    assert decoded[1].key is None and tuple(decoded[1].q) == ("", 2.5, None, 11)


def test_symbol_normalisation(spark):
    lists = spark.createDataFrame([(1, " aaa, ,Bbb,\t", ), (2, None), (3, "aaa,AAA, ccc "), (4, "")],
                                  "list_id bigint, symbols string")
    assert sorted(r.ticker for r in universe.symbol_universe(lists).collect()) == ["AAA", "BBB", "CCC"]
    assert sorted(tuple(r) for r in universe.list_symbols(lists).collect()) == [
        (1, "AAA"), (1, "BBB"), (3, "AAA"), (3, "CCC")]


def test_published_values_hold_exactly_the_quote_fields(spark, sf001):
    import json

    from tickvault import catalog

    rows = catalog.quote_publish(spark, sf001).collect()
    # Repeated frame rows publish their trades again, so counts match row for row.
    assert len(rows) == catalog.quote_normalize(spark, sf001).count() > 0
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"ticker", "price", "volume", "ts"}
        assert (r.key is None) == (obj["ticker"] in (None, ""))
        if r.key is not None:
            assert bytes(r.key).decode("utf-8") == obj["ticker"]


def test_fields_of_another_type_are_null(spark):
    # Made-up broker payloads with values of the wrong type, text after the object and a time out of range.
    df = messages(spark, [
        '{"ticker": 5, "price": 1.5, "ts": 1}',
        '{"ticker": true, "price": 1.5, "ts": 1}',
        '{"ticker": {"a": 1}, "price": 1.5, "ts": 1}',
        '{"ticker": "AAA", "price": "NaN", "ts": 1}',
        '{"ticker": "AAA", "price": 1.5, "ts": 1} junk',
        '{"ticker": "AAA", "price": 1.5, "ts": 1772000000000000000}',
        '{"ticker": "AAA", "price": 1.5, "ts": 1, "note": "\\"ticker\\": 5"} ',
        '{"meta": {"ticker": 5}, "ticker": "AAA", "price": 1.5, "ts": 1}',
    ])
    got = [(r.reason, r.ticker, r.price) for r in ticks.classify(df).orderBy("offset").collect()]
    assert [g[0] for g in got] == ["no_ticker", "no_ticker", "no_ticker", "bad_price", "malformed", "no_ts", None, None]
    assert got[3][2] is None and got[0][1] is None
    assert ticks.quote_event_time(ticks.valid_ticks(df)).count() == 2


def test_only_one_whole_object_is_a_message(spark):
    # Made-up broker payloads around a good one.
    good = '{"ticker": "AAA", "price": 1.5, "ts": 1}'
    bad = [f'{good} {{"x": 1}}', f"{good} junk}}", good.replace('"', "'"), f"{good}, {good}", f"{good}]", f"{good}] {good}", f"{good}, {{}}] {{}}",
           f"{good},", "", " ", "null", "5", '"text"', "[]", f"[{good}]", "{ticker: 1}"]
    got = [(r.reason, r.ticker, r.price, r.volume, r.ts) for r in ticks.classify(messages(spark, [*bad, f"\n {good}\t", "{}"])).orderBy("offset").collect()]
    assert got == [("malformed", None, None, None, None)] * len(bad) + [(None, "AAA", 1.5, None, 1), ("no_ticker", None, None, None, None)]


def test_prices_are_plain_decimal_numbers(spark):
    from tickvault.functions.numeric import parse_price

    texts = ["12.5d", "12.5f", "0x1p3", "NaN", "inf", "", None, "-", "1e2", " 12.5 ", ".5", "-3.", "+7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_price("t").alias("v")).orderBy("i").collect()]
    assert got == [None] * 8 + [100.0, 12.5, 0.5, -3.0, 7.0]
