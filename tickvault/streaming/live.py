"""The live job: quote messages to one-minute bars and latest quotes.

Every micro-batch is decoded; messages that are not ticks go to a rejects
output. The batch's own bars and last quote per ticker are written as a
*delta* under ``upto=<last batch id>`` with a dynamic partition overwrite, so a
replayed batch rewrites exactly its own delta and changes nothing. The
stored tables ``ohlc_1min`` and ``live_quotes`` are folds over the deltas
(see :mod:`tickvault.operators.microbatch`).

:meth:`LiveSink.compact` folds deltas into snapshots. Bars have one snapshot a
day, which knows the last batch folded into it; a reader takes each day's newest
snapshot and the deltas it lacks. So a stop between the snapshots of two days
does no harm, and days without new ticks are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions.time import ts_literal
from tickvault.operators import microbatch, ticks
from tickvault.plans.warehouse import hadoop_delete
from tickvault.session import prepare, spread

_AT = T.StructType([T.StructField("ts", T.LongType()), T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType())])
BAR_DELTA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("minute_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("tick_count", T.LongType()), T.StructField("first_batch", T.LongType()),
    T.StructField("last_batch", T.LongType()), T.StructField("open_at", _AT),
    T.StructField("close_at", _AT), T.StructField("upto", T.LongType()),
])
BAR_SNAPSHOT = T.StructType([*BAR_DELTA.fields[:-1], T.StructField("day", T.DateType()), BAR_DELTA.fields[-1]])
QUOTE_DELTA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("upto", T.LongType()),
])
REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


# Fold deltas into a new snapshot after this many batches: hourly at 5 s.
COMPACT_EVERY = 720


class LiveSink:
    """Delta folders and folded views of the live job, rooted at ``root``.

    Every ``compact_every`` batches the handler folds the deltas into
    snapshots, so reading the stored tables never scans more than that many
    deltas; ``0`` turns compaction off. With a ``warehouse``, each compaction
    also refreshes its ``realtime`` tables.

    Folded deltas and replaced snapshots are deleted one compaction later, when
    readers that began before are done. Only folders that this object wrote are
    deleted; those of an earlier process stay, unread.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY, warehouse=None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.warehouse = warehouse
        self._written: set[tuple[str, dt.date | None, int]] = set()
        self._outdated: set[tuple[str, dt.date | None, int]] = set()
        self._published = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> "LiveSink":
        """Create the delta and snapshot folders if they are missing.

        Every read names its schema, so an empty folder reads as an empty
        table.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in ("bar_deltas", "quote_deltas", "rejects", "bar_snapshot", "quote_snapshot"):
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                fs.mkdirs(path)
        return self

    def bind(self, checkpoint: str) -> "LiveSink":
        """Tie the sink to one stream checkpoint.

        Batch ids restart with a new checkpoint, so deltas of two checkpoints
        would be folded as if they were one feed. The first start records its
        checkpoint in the sink; a later start with another one is refused.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        marker = jvm.org.apache.hadoop.fs.Path(self.path("_checkpoint"))
        fs = marker.getFileSystem(conf)
        wanted = checkpoint.rstrip("/")
        if fs.exists(marker):
            stream = fs.open(marker)
            try:
                recorded = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if recorded != wanted:
                raise ValueError(f"sink {self.root} belongs to checkpoint {recorded}, not {wanted}")
            return self
        out = fs.create(marker, False)
        try:
            out.write(bytearray(wanted.encode("utf-8")))
        finally:
            out.close()
        return self

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _overwrite(self, df: DataFrame, name: str, *parts: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(self.path(name))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: write this epoch's rejects, bars and quotes.

        The decoded batch is persisted once and feeds all three writes.
        """
        if not batch.isEmpty():
            decoded = (ticks.classify(spread(batch, "partition", "offset"))
                       .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                       .select("partition", "offset", "value", "ticker", "price", "volume", "ts", "reason", "batch_id")
                       .persist())
            try:
                rejects = decoded.filter(F.col("reason").isNotNull()).select(
                    "partition", "offset", F.col("value").cast("string").alias("value"), "reason", "batch_id")
                self._overwrite(rejects, "rejects", "batch_id")
                self.add(ticks.quote_event_time(
                    decoded.filter(F.col("reason").isNull())
                    .select("partition", "offset", "ticker", "price", "volume", "ts", "batch_id")), batch_id)
            finally:
                decoded.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            # Until both steps are done, what is published may lack days that are folded already.
            whole, self._published = not self._published, False
            days = self.compact(batch_id)
            if self.warehouse is not None:
                self.publish(self.warehouse, None if whole else days)
                self._published = True

    def add(self, tick_rows: DataFrame, upto: int) -> None:
        """Write the bars and quotes of one or more batches, of which ``upto`` is the last, as one delta."""
        last = F.lit(upto).cast("bigint")
        now = ts_literal(dt.datetime.now(dt.timezone.utc))
        for name, schema, rows in (("bar_deltas", BAR_DELTA, microbatch.batch_bars(tick_rows)),
                                   ("quote_deltas", QUOTE_DELTA, microbatch.batch_quotes(tick_rows, updated_at=now))):
            self._overwrite(rows.withColumn("upto", last).select(*schema.fieldNames()), name, "upto")
            self._written.add((name, None, upto))

    # Folded views ----------------------------------------------------------
    def _bar_parts(self) -> tuple[DataFrame, DataFrame]:
        """Each day's newest snapshot, and the bars of deltas that it lacks."""
        stored = self._read("bar_snapshot", BAR_SNAPSHOT)
        deltas = self._read("bar_deltas", BAR_DELTA).withColumn("day", F.to_date("minute_ts"))
        # One row per calendar day at most.
        newest = F.broadcast(stored.groupBy("day").agg(F.max("upto").alias("newest")))
        return (stored.join(newest, "day").filter("upto = newest").drop("newest"),
                deltas.join(newest, "day", "left").filter("newest IS NULL OR upto > newest").drop("newest"))

    def _quote_parts(self) -> tuple[DataFrame, DataFrame, int]:
        """The newest snapshot, the deltas it lacks and the last batch folded into it."""
        stored = self._read("quote_snapshot", QUOTE_DELTA)
        newest = stored.agg(F.max("upto")).first()[0]
        newest = -1 if newest is None else int(newest)
        return stored.filter(F.col("upto") == newest), self._read("quote_deltas", QUOTE_DELTA).filter(F.col("upto") > newest), newest

    def bars(self, order: str = "arrival") -> DataFrame:
        """The stored one-minute bars."""
        stored, new = self._bar_parts()
        return microbatch.fold_bars(stored.unionByName(new), order)

    def quotes(self, order: str = "arrival") -> DataFrame:
        """The stored latest-quote table."""
        stored, new, _ = self._quote_parts()
        return microbatch.fold_quotes(stored.unionByName(new), order)

    def rejects(self) -> DataFrame:
        return self._read("rejects", REJECTS)

    def compact(self, upto: int) -> list[dt.date]:
        """Fold the deltas up to batch ``upto`` into snapshots; return the days that changed.

        Bars keep their fold keys and quotes keep each ticker's two newest
        batch quotes by arrival and by event time, so folding a snapshot
        with later deltas gives the same result as folding every delta.
        Doing it again, or for an older batch, changes nothing.
        """
        last = F.lit(upto).cast("bigint")
        stored, new = self._bar_parts()
        new = new.filter(F.col("upto") <= last)
        days = [row.day for row in new.select("day").distinct().collect()]
        if days:
            rows = stored.filter(F.col("day").isin(days)).unionByName(new)
            folded = (microbatch.fold_bars(rows, "arrival", keep_keys=True)
                      .withColumns({"tick_count": F.col("tick_count").cast("bigint"), "day": F.to_date("minute_ts"), "upto": last}))
            self._overwrite(folded.select(*BAR_SNAPSHOT.fieldNames()).hint("rebalance", "day"), "bar_snapshot", "day", "upto")
        stored, new, newest = self._quote_parts()
        if upto > newest:
            kept = microbatch.quotes_to_keep(stored.unionByName(new.filter(F.col("upto") <= last))).withColumn("upto", last)
            self._overwrite(kept.select(*QUOTE_DELTA.fieldNames()), "quote_snapshot", "upto")
        self._delete_outdated(upto, days)
        return days

    def _delete_outdated(self, upto: int, days: list[dt.date]) -> None:
        """Delete what the compaction before this one replaced, and note what this one did."""
        for name, day, batch in self._outdated:
            hadoop_delete(self.spark, self.path(f"{name}/day={day}/upto={batch}" if day else f"{name}/upto={batch}"))
        self._outdated = {(name, day, batch) for name, day, batch in self._written
                          if (batch <= upto if name.endswith("_deltas") else batch < upto and (day is None or day in days))}
        self._written -= self._outdated
        self._written |= {("quote_snapshot", None, upto), *(("bar_snapshot", day, upto) for day in days)}

    def publish(self, warehouse, days: list[dt.date] | None = None) -> None:
        """Write the stored bars, of ``days`` or all, and the quotes into the warehouse's
        ``realtime.ohlc_1min`` and ``realtime.live_quotes`` tables."""
        warehouse.init()
        bars = self.bars()
        warehouse.publish_live(bars if days is None else bars.filter(F.to_date("minute_ts").isin(days)), self.quotes())


def start_live_job(messages: DataFrame, sink: LiveSink, checkpoint: str,
                   trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the live job on a stream of quote messages.

    The sink folders are created first and the sink is tied to
    ``checkpoint``, which lets a restarted query resume after the last
    committed epoch.
    """
    sink.create().bind(checkpoint)
    writer = messages.writeStream.foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
