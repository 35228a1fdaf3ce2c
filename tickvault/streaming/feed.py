"""Stream jobs with built-in exactly-once sinks.

* the producer: captured trade frames -> keyed quote messages in a topic;
* the subscriber copy: quote messages delivered once each, across restarts;
* native one-minute bars with an event-time watermark.

File sinks keep a commit log next to the data, so a restarted query
neither loses nor duplicates output; with the Kafka sink the same plan
writes to a topic instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators import ticks, trades

BAR_VALUES = ("open", "high", "low", "close", "tick_count")
WRITTEN_BARS = ("ticker string, minute_ts timestamp, open double, high double, low double, close double, tick_count int, "
                "batch_id bigint")


def _start(df: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
           available_now: bool = False, trigger: str | None = None, mode: str = "append",
           options: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def quote_messages_of_frames(frames: DataFrame) -> DataFrame:
    """Keyed quote messages from captured frames, one per trade."""
    return trades.quote_publish(trades.quote_normalize(trades.trade_explode(frames)))


def start_trade_feed(frames: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                     trigger: str | None = None) -> StreamingQuery:
    """Publish one keyed quote message per trade into a file topic sink."""
    return _start(quote_messages_of_frames(frames), sink, checkpoint, available_now=available_now,
                  trigger=trigger)


def start_trade_feed_kafka(frames: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """The same producer writing to a Kafka topic (needs the connector)."""
    return _start(quote_messages_of_frames(frames), None, checkpoint, fmt="kafka",
                  options={"kafka.bootstrap.servers": servers, "topic": topic})


def start_quote_copy(messages: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Deliver every broker message once, unchanged, into a file sink."""
    cols = messages.select("key", "value", "partition", "offset", "timestamp")
    return _start(cols, sink, checkpoint, available_now=available_now)


def watermarked_bars(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One-minute bars as a native streaming aggregate.

    Ticks older than the watermark (latest event time minus ``delay``) are
    dropped, which bounds the state.
    """
    t = ticks.quote_event_time(ticks.valid_ticks(messages)).withWatermark("event_time", delay)
    bars = ticks.ohlc_bars(t, group=("ticker", F.window("event_time", "1 minute")))
    return bars.select("ticker", F.col("window.start").alias("minute_ts"), *BAR_VALUES)


def start_watermarked_bars(messages: DataFrame, sink: str, checkpoint: str, delay: str = "10 minutes",
                           available_now: bool = False) -> StreamingQuery:
    """Write every bar each time it changes, so the newest minutes are there at once.

    A batch that is run again replaces what it wrote. Read the sink with
    ``finished_bars``.
    """

    def write(bars: DataFrame, batch_id: int) -> None:
        (bars.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    writer = (watermarked_bars(messages, delay).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finished_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The last state of every bar that ``start_watermarked_bars`` wrote."""
    written = spark.read.schema(WRITTEN_BARS).parquet(sink)
    return written.groupBy("ticker", "minute_ts").agg(F.max_by(F.struct(*BAR_VALUES), "batch_id").alias("bar")).select(
        "ticker", "minute_ts", "bar.*")


# Expected-result SQL (DuckDB): the subscriber delivers every message once, unchanged.
QUOTE_SOURCE_SQL = 'SELECT key, value, "partition", "offset", "timestamp" FROM quote_messages'
