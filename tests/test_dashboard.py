"""Dashboard pages against the queries they are made of."""

import datetime as dt
import uuid

import pytest

from tickvault import catalog
from tickvault.plans import dashboard
from tickvault.plans.warehouse import Warehouse
from tickvault.sources import tables

NOW = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def test_missing_live_tables_count_as_empty_and_others_stop_the_refresh(spark, tmp_path, data_root):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix=f"t{uuid.uuid4().hex[:8]}_").init()
    wh.load_core(tables.stock_prices(spark, f"{data_root}/sf0.001"))
    with pytest.raises(Exception, match="ticker_summary"):
        dashboard.refresh_pages(wh)
    wh.publish_analytics(NOW, with_counts=False)
    for name in ("live_quotes", "ohlc_1min"):
        spark.sql(f"DROP TABLE {wh.db('realtime')}.{name}")
    pages = dashboard.refresh_pages(wh).collect()
    assert pages and all(p.live_price is None and p.intraday == [] and p.daily for p in pages)
