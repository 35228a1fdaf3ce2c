"""Quote messages to ticks, one-minute bars and latest quotes.

A message's value is UTF-8 JSON ``{"ticker", "price", "volume", "ts"}``.
A field that is absent or not of its type decodes as NULL, and a value
that is not a JSON object decodes as all NULL. A tick is a decoded message
with a non-empty ticker, a time and a finite price; everything else goes to
the rejects output with the first rule it fails. Ticks of a ticker are
ordered by ``(ts, partition, offset)``: for a keyed topic the offset orders
a ticker's messages within its partition.

Bars and latest quotes are aggregates, not windows: Spark reduces each map
partition to one row per group before the shuffle, so a symbol carrying a
large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import schemas
from tickvault.functions import epoch_ms_to_ts, minute_of

TICK_ORDER = ("ts", "partition", "offset")
#: Milliseconds that a timestamp's microseconds can hold.
MAX_TS = (2**63 - 1) // 1000
#: Stands behind each message while it is parsed; the number is no message's time.
_MARK = -(2**63)
#: How JSON text begins that isn't a string: a number, true, false, an array or an object.
_NOT_TEXT = [*"-0123456789tf[{"]


def _value_text() -> Column:
    return F.col("value").cast("string")


def decode_fields(messages: DataFrame) -> DataFrame:
    """Messages with ``is_object`` and the four decoded fields added.

    A value is parsed inside an array, before a mark. Only if exactly the value's
    fields and the mark come out was it one JSON object and nothing else. The parse
    sits inside a one-element ``inline`` so the optimizer cannot copy it into later
    filters: each message is parsed once.
    """
    text = _value_text()
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"ts":{_MARK}}}]')), T.ArrayType(schemas.QUOTE_PAYLOAD),
                         {"allowSingleQuotes": "false"})
    out = messages.select("*", F.inline(F.array(F.struct(listed.alias("_listed")))))
    value, mark = F.get("_listed", F.lit(0)), F.get("_listed", F.lit(1))
    is_object = F.coalesce((F.size("_listed") == 2) & value.isNotNull() & (mark["ts"] == _MARK), F.lit(False))
    out = out.select(*messages.columns, is_object.alias("is_object"), value.alias("_q"))
    # The typed parse turns other values into text and the strings "NaN" and "Infinity" into numbers. Only where a
    # field came out like that is its type looked up; a NaN token fails that parse, and is a number.
    kind = lambda name: F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    endless = F.isnan("_q.price") | (F.abs("_q.price") == float("inf"))
    odd = {"ticker": F.substring("_q.ticker", 1, 1).isin(_NOT_TEXT) & text.rlike(r'"ticker"\s*+:\s*+[^"\s]')
                     & (F.coalesce(kind("ticker"), F.lit("")) != "STRING"),
           "price": endless & text.rlike(r'"price"\s*+:\s*+"') & (F.coalesce(kind("price"), F.lit("STRING")) == "STRING"),
           "ts": F.abs(F.col("_q.ts")) > MAX_TS}
    fields = [F.when(F.col("is_object") & ~F.coalesce(odd.get(n, F.lit(False)), F.lit(False)), F.col(f"_q.{n}")).alias(n)
              for n in schemas.QUOTE_PAYLOAD.fieldNames()]
    return out.select(*messages.columns, "is_object", *fields)


def reject_reason() -> Column:
    """The first rule a decoded message fails, or NULL for a valid tick."""
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("no_ticker"))
        .when(F.col("ts").isNull(), F.lit("no_ts"))
        .when(F.col("price").isNull() | F.isnan("price")
              | (F.abs("price") == F.lit(float("inf"))), F.lit("bad_price"))
    )


def quote_decode(messages: DataFrame) -> DataFrame:
    """Every message, identified by ``(partition, offset)``, decoded; nothing filtered."""
    return decode_fields(messages).select("partition", "offset", "ticker", "price", "volume", "ts")


def classify(messages: DataFrame) -> DataFrame:
    """Decoded messages with their reject reason (NULL for ticks)."""
    return decode_fields(messages).withColumn("reason", reject_reason())


def quote_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a tick, with the value as text and the reason."""
    return (classify(messages).filter(F.col("reason").isNotNull())
            .select("partition", "offset", _value_text().alias("value"), "reason"))


def valid_ticks(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Decoded ticks; re-sent duplicates stay separate ticks."""
    extra = [c for c in keep if c in messages.columns]
    return (classify(messages).filter(F.col("reason").isNull())
            .select("partition", "offset", "ticker", "price", "volume", "ts", *extra))


def quote_event_time(ticks: DataFrame) -> DataFrame:
    """Ticks with their UTC event time (ms precision) and minute bucket."""
    event = epoch_ms_to_ts("ts")
    return ticks.withColumn("event_time", event).withColumn("minute_ts", minute_of(event))


def _order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def ohlc_bars(ticks: DataFrame, order: tuple[str, ...] = TICK_ORDER,
              group: tuple[str | Column, ...] = ("ticker", "minute_ts")) -> DataFrame:
    """Open, high, low, close and tick count per group from ordered ticks.

    ``min_by``/``max_by`` over the ordering struct give the first and last
    price; the whole bar is one partial-then-final aggregate.
    """
    o = _order(*order)
    return ticks.groupBy(*group).agg(
        F.min_by("price", o).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", o).alias("close"),
        F.count(F.lit(1)).cast("int").alias("tick_count"),
    )


def ohlc_1min(ticks: DataFrame) -> DataFrame:
    """One-minute bars of all ticks as a single batch."""
    return ohlc_bars(quote_event_time(ticks))


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Each ticker's last tick: price, volume (NULL kept) and quote time."""
    last = F.max_by(F.struct("price", "volume", "ts"), _order(*TICK_ORDER)).alias("_q")
    return ticks.groupBy("ticker").agg(last).select(
        "ticker", "_q.price", "_q.volume", epoch_ms_to_ts("_q.ts").alias("quote_ts"))


# Expected-result SQL (DuckDB) over a table ``quote_messages``.
DECODED_SQL = """
SELECT "partition", "offset", "timestamp", value,
       CASE WHEN ok THEN try_cast(j->>'ticker' AS VARCHAR) END AS ticker,
       CASE WHEN ok AND json_type(j, 'price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'price' AS DOUBLE)
            WHEN ok AND json_type(j, 'price') = 'VARCHAR' AND (j->>'price') = 'NaN' THEN 'NaN'::DOUBLE END AS price,
       CASE WHEN ok AND json_type(j, 'volume') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'volume' AS BIGINT) END AS volume,
       CASE WHEN ok AND json_type(j, 'ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'ts' AS BIGINT) END AS ts,
       ok
FROM (SELECT *, json_type(j) = 'OBJECT' AND j IS NOT NULL AS ok
      FROM (SELECT *, try_cast(replace(decode(value), ': NaN', ': "NaN"') AS JSON) AS j
            FROM quote_messages))
"""

TICKS_SQL = f"""
SELECT "partition", "offset", "timestamp", ticker, price, volume, ts FROM ({DECODED_SQL})
WHERE ok AND ticker IS NOT NULL AND ticker <> '' AND ts IS NOT NULL AND price IS NOT NULL AND isfinite(price)
"""

QUOTE_DECODE_SQL = f'SELECT "partition", "offset", ticker, price, volume, ts FROM ({DECODED_SQL})'

QUOTE_REJECTS_SQL = f"""
SELECT "partition", "offset", decode(value) AS value,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN ticker IS NULL OR ticker = '' THEN 'no_ticker'
            WHEN ts IS NULL THEN 'no_ts'
            ELSE 'bad_price' END AS reason
FROM ({DECODED_SQL})
WHERE NOT (ok AND ticker IS NOT NULL AND ticker <> '' AND ts IS NOT NULL AND price IS NOT NULL
           AND isfinite(price))
"""

QUOTE_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", ticker, price, volume, ts, epoch_ms(ts) AS event_time,
       date_trunc('minute', epoch_ms(ts)) AS minute_ts
FROM ({TICKS_SQL})
"""

OHLC_1MIN_SQL = f"""
SELECT ticker, date_trunc('minute', epoch_ms(ts)) AS minute_ts,
       first(price ORDER BY ts, "partition", "offset") AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS close,
       CAST(count(*) AS INTEGER) AS tick_count
FROM ({TICKS_SQL}) GROUP BY ALL
"""

LATEST_QUOTES_SQL = f"""
SELECT ticker, first(price ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS price,
       first(volume ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS volume,
       epoch_ms(max(ts)) AS quote_ts
FROM ({TICKS_SQL}) GROUP BY ticker
"""
