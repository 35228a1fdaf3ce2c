"""Reading input tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.session import spread


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet with a declared schema, so no file footers are sampled for
    inference and columns outside the schema are never read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "stock_prices"), schemas.STOCK_PRICES)


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "raw_history"), schemas.RAW_HISTORY)


def wide_history(spark: SparkSession, folder: str) -> DataFrame:
    # The wide download has one struct column per ticker, so its schema is
    # the file's own.
    return read_parquet(spark, table_path(folder, "wide_history"))


def watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "watchlists"), schemas.WATCHLISTS)


def quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages; spread over the cores, as decoding them is JSON work."""
    return spread(read_parquet(spark, table_path(folder, "quote_messages"), schemas.QUOTE_MESSAGES),
                  "partition", "offset")


def trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Captured frames; spread over the cores, as decoding them is JSON work."""
    return spread(read_parquet(spark, table_path(folder, "trade_frames"), schemas.TRADE_FRAMES),
                  "received_at", "frame")
