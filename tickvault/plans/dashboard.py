"""Refreshing the dashboard from the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickvault import schemas
from tickvault.operators import serving
from tickvault.plans.warehouse import Warehouse, table_read


def refresh_pages(wh: Warehouse) -> DataFrame:
    """The page of every stored ticker, read from the warehouse's tables by name.

    Before the live feed has run there may be no live tables, which count as
    empty. Any other table that is missing or unreadable stops the refresh.
    """
    spark = wh.spark
    return serving.dashboard_pages(
        spark.table(wh.summary_table), spark.table(wh.view("daily_metrics")),
        table_read(spark, f"{wh.db('realtime')}.live_quotes", schemas.LIVE_QUOTES),
        table_read(spark, f"{wh.db('realtime')}.ohlc_1min", schemas.OHLC_1MIN))
