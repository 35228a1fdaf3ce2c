"""Captured websocket trade frames to quote values and keyed messages.

Only frames of type ``trade`` carry trades; each element of ``data``
becomes one row, numbered by its position. Pings, errors and frames with
no or empty ``data`` give nothing; a repeated frame row gives its trades
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions import rnd
from tickvault.operators.ticks import ohlc_bars, quote_event_time


def trade_explode(frames: DataFrame) -> DataFrame:
    """One raw trade per element of a trade frame; missing volume is 0."""
    parsed = frames.select("received_at", F.from_json("frame", schemas.TRADE_FRAME_PAYLOAD).alias("f"))
    return (parsed.filter(F.col("f.type") == "trade")
            .select("received_at", F.posexplode("f.data").alias("pos", "t"))
            .select(
                "received_at",
                F.col("pos").cast("int").alias("pos"),
                F.col("t.s").alias("ticker"),
                F.col("t.p").alias("price"),
                F.coalesce(F.col("t.v"), F.lit(0.0)).alias("volume"),
                F.col("t.t").alias("ts"),
            ))


def quote_normalize(trades: DataFrame) -> DataFrame:
    """Price to 4 places; volume truncated toward zero to an integer."""
    return trades.select(
        "received_at", "pos", "ticker",
        rnd("price", 4).alias("price"),
        F.col("volume").try_cast("bigint").alias("volume"),
        "ts",
    )


def quote_publish(quotes: DataFrame) -> DataFrame:
    """Keyed quote messages: key is the ticker as UTF-8 (NULL when empty),
    value a JSON object with exactly ticker, price, volume and ts."""
    payload = F.to_json(F.struct("ticker", "price", "volume", "ts"), {"ignoreNullFields": "false"})
    return quotes.select(
        F.nullif(F.col("ticker"), F.lit("")).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def trade_frames_ohlc(frames: DataFrame) -> DataFrame:
    """One-minute bars straight from captured frames, as one batch.

    Ticks are ordered within a ticker by ``(ts, received_at, pos)``.
    """
    ticks = quote_event_time(quote_normalize(trade_explode(frames)))
    return ohlc_bars(ticks, order=("ts", "received_at", "pos"))


# Expected-result SQL (DuckDB) over ``trade_frames``.
TRADE_EXPLODE_SQL = """
WITH f AS (
  SELECT received_at,
         json_transform(frame, '{"type":"VARCHAR","data":[{"s":"VARCHAR","p":"DOUBLE","v":"DOUBLE","t":"BIGINT"}]}') AS j
  FROM trade_frames)
SELECT received_at, CAST(i - 1 AS INTEGER) AS pos, j.data[i].s AS ticker, j.data[i].p AS price,
       coalesce(j.data[i].v, 0.0) AS volume, j.data[i].t AS ts
FROM f, LATERAL range(1, len(j.data) + 1) AS r(i)
WHERE j.type = 'trade' AND j.data IS NOT NULL
"""

QUOTE_NORMALIZE_SQL = f"""
SELECT received_at, pos, ticker, CAST(round(CAST(price AS DECIMAL(38,9)), 4) AS DOUBLE) AS price,
       CAST(trunc(volume) AS BIGINT) AS volume, ts
FROM ({TRADE_EXPLODE_SQL})
"""

TRADE_FRAMES_OHLC_SQL = f"""
SELECT ticker, date_trunc('minute', epoch_ms(ts)) AS minute_ts,
       first(price ORDER BY ts, received_at, pos) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, received_at DESC, pos DESC) AS close,
       CAST(count(*) AS INTEGER) AS tick_count
FROM ({QUOTE_NORMALIZE_SQL}) GROUP BY ALL
"""
