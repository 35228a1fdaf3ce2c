"""Explicit schemas for every relation the library reads or writes."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Landed daily extracts as the vendor delivers them: every value is text.
RAW_HISTORY = _struct(
    ("seq", L, True), ("landed_at", TS, True), ("ticker", S, True), ("date_text", S, True),
    ("open_text", S, True), ("high_text", S, True), ("low_text", S, True),
    ("close_text", S, True), ("adj_close_text", S, True), ("volume_text", S, True),
    ("dividends_text", S, True), ("stock_splits_text", S, True),
)

# The core price table; (ticker, trade_date) is its key.
STOCK_PRICES = _struct(
    ("ticker", S, True), ("trade_date", DT, True), ("open", D, True), ("high", D, True),
    ("low", D, True), ("close", D, True), ("adj_close", D, True), ("volume", L, True),
    ("ingested_at", TS, True),
)
PRICE_COLUMNS = [f.name for f in STOCK_PRICES.fields]

# One ticker's struct inside the wide download, fields in vendor naming.
WIDE_FIELDS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]

WATCHLISTS = _struct(
    ("list_id", L, True), ("list_name", S, True), ("symbols", S, True), ("updated_at", TS, True),
)

# Broker messages as a topic source delivers them.
QUOTE_MESSAGES = _struct(
    ("key", B, True), ("value", B, True), ("topic", S, True), ("partition", I, True),
    ("offset", L, True), ("timestamp", TS, True), ("timestampType", I, True),
)

# The JSON payload of one quote message.
QUOTE_PAYLOAD = _struct(("ticker", S, True), ("price", D, True), ("volume", L, True), ("ts", L, True))

TRADE_FRAMES = _struct(("received_at", TS, True), ("frame", S, True))

# The JSON of one websocket frame; only trade frames carry data.
TRADE_FRAME_PAYLOAD = T.StructType([
    T.StructField("type", S),
    T.StructField("data", T.ArrayType(_struct(("s", S, True), ("p", D, True), ("v", D, True), ("t", L, True)))),
])

OHLC_1MIN = _struct(
    ("ticker", S, True), ("minute_ts", TS, True), ("open", D, True), ("high", D, True),
    ("low", D, True), ("close", D, True), ("tick_count", I, True),
)

LIVE_QUOTES = _struct(
    ("ticker", S, True), ("price", D, True), ("prev_price", D, True), ("change_pct", D, True),
    ("volume", L, True), ("quote_ts", TS, True), ("updated_at", TS, True),
)

TICKER_SUMMARY = _struct(
    ("ticker", S, True), ("last_close", D, True), ("period_return_pct", D, True),
    ("last_daily_return_pct", D, True), ("volatility_30d", D, True), ("period_high", D, True),
    ("period_low", D, True), ("avg_volume", D, True), ("last_date", DT, True),
    ("refreshed_at", TS, True),
)
