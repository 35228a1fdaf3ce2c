"""The warehouse upsert, staging, publishing and reads."""

import datetime as dt
import pathlib
import uuid

import pytest
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import cleaning
from tickvault.plans import daily
from tickvault.plans.journal import Journal
from tickvault.plans.warehouse import Warehouse, table_read
from tickvault.sources import tables

D = dt.date
OLD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NEW = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def prices(spark, rows, ts):
    return spark.createDataFrame(
        [(t, d, None, None, None, c, None, v, ts) for t, d, c, v in rows], schemas.STOCK_PRICES)


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), prefix=f"t{uuid.uuid4().hex[:8]}_").init()


def core_rows(wh):
    return sorted((r.ticker, r.trade_date, r.close, r.volume, r.ingested_at) for r in wh.core().collect())


def test_upsert_replaces_keys_and_keeps_others(spark, wh):
    wh.load_core(prices(spark, [("AAA", D(2024, 1, 2), 10.0, 100), ("AAA", D(2024, 1, 3), 11.0, 200),
                                ("AAA", D(2023, 6, 1), 9.0, 5)], OLD))
    batch = prices(spark, [("AAA", D(2024, 1, 3), 12.0, None), ("AAA", D(2024, 1, 4), 13.0, 300)], NEW)
    assert wh.prices_upsert(batch) == 2
    old, new = OLD.replace(tzinfo=None), NEW.replace(tzinfo=None)
    expected = [("AAA", D(2023, 6, 1), 9.0, 5, old), ("AAA", D(2024, 1, 2), 10.0, 100, old),
                ("AAA", D(2024, 1, 3), 12.0, None, new), ("AAA", D(2024, 1, 4), 13.0, 300, new)]
    assert core_rows(wh) == expected
    wh.prices_upsert(batch)
    assert core_rows(wh) == expected


class Crash(Exception):
    """Stands for the death of a run."""


def dies(*args, **kwargs):
    raise Crash


#: Where a run can die once its years are written.
MOMENTS = {"before the entry": (Journal, "add"), "before the table is pointed": (Warehouse, "_point")}


@pytest.mark.parametrize("moment", MOMENTS)
def test_upsert_after_a_crash_loses_no_row(spark, wh, monkeypatch, moment):
    """A run dies; every year stays readable, and the next run, on a new object, ends as if nothing had happened."""
    wh.load_core(prices(spark, [("AAA", D(2023, 6, 1), 9.0, 5), ("AAA", D(2024, 1, 2), 10.0, 100)], OLD))
    before = core_rows(wh)
    with monkeypatch.context() as patched, pytest.raises(Crash):
        patched.setattr(*MOMENTS[moment], dies)
        wh.prices_upsert(prices(spark, [("AAA", D(2024, 1, 3), 11.0, 1), ("AAA", D(2023, 6, 1), 8.0, 5)], NEW))
    assert core_rows(wh) == before
    again = Warehouse(spark, wh.root, prefix=wh.prefix).init()
    entered = moment != "before the entry"
    assert [r[2] for r in core_rows(again)] == ([8.0, 10.0, 11.0] if entered else [9.0, 10.0])
    again.prices_upsert(prices(spark, [("AAA", D(2024, 1, 3), 11.0, 1), ("BBB", D(2024, 1, 4), 7.0, 2)], NEW))
    assert [r[:3] for r in core_rows(again)] == [("AAA", D(2023, 6, 1), 8.0 if entered else 9.0), ("AAA", D(2024, 1, 2), 10.0),
                                                 ("AAA", D(2024, 1, 3), 11.0), ("BBB", D(2024, 1, 4), 7.0)]


def test_core_is_found_again_without_its_catalog(spark, wh):
    """A new application whose catalog knows nothing finds every year where the last run left it."""
    for close in (1.0, 2.0, 3.0):
        wh.prices_upsert(prices(spark, [("AAA", D(2022, 6, 1), close, 5), ("AAA", D(2023 + int(close), 1, 2), close, 1)], NEW))
    other = Warehouse(spark, wh.root, prefix=f"t{uuid.uuid4().hex[:8]}_").init()
    assert core_rows(other) == core_rows(wh) and [r[2] for r in core_rows(other)] == [3.0, 1.0, 2.0, 3.0]


def test_each_year_is_written_once(spark, wh):
    wh.load_core(prices(spark, [("AAA", D(year, 6, 1), 9.0, 5) for year in (2022, 2023, 2024)], OLD))
    folder = pathlib.Path(wh.root, "core", "stock_prices")
    stored = {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}
    wh.prices_upsert(prices(spark, [("AAA", D(2024, 6, 2), 9.5, 5)], NEW))
    now = {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}
    assert stored.items() <= now.items() and [p.parent.name for p in now.keys() - stored.keys()] == ["trade_year=2024"]


def plain_log(spark, core, raw):
    """What each landing day does to a set of keys."""
    keys, log = set(core), []
    for day in sorted({r.landed_at.date() for r in raw.select("landed_at").distinct().collect()}):
        landed = raw.filter(F.to_date("landed_at") == F.lit(day))
        clean = {(r.ticker, r.trade_date) for r in cleaning.history_clean(landed, NEW).select("ticker", "trade_date").collect()}
        inserted = len(clean - keys)
        keys |= clean
        log.append((day, landed.count(), len(clean), inserted, len(clean) - inserted, len(keys)))
    return log


def test_replayed_runs_leave_the_same_log_after_crashes(spark, tmp_path, sf001, monkeypatch):
    core = tables.stock_prices(spark, sf001)
    raw = tables.raw_history(spark, sf001)
    # A day made up for the test, with nothing but a row without a close.
    junk = spark.createDataFrame([(10**9, dt.datetime(2026, 3, 5, 23, tzinfo=dt.timezone.utc) - dt.timedelta(days=30), "AAA", "2026-02-02",
                                   "1", "1", "1", "n/a", None, "1", None, None)], schemas.RAW_HISTORY)
    raw = raw.unionByName(junk)

    def warehouse(name):
        found = Warehouse(spark, str(tmp_path / name), prefix=f"t{uuid.uuid4().hex[:8]}_").init()
        found.load_core(core)
        return found

    calm, shaken = warehouse("calm"), warehouse("shaken")
    log = [tuple(r) for r in daily.replay_daily_runs(calm, raw, NEW).collect()]
    assert log == plain_log(spark, [(r.ticker, r.trade_date) for r in core.select("ticker", "trade_date").collect()], raw)
    assert log[0][1:5] == (1, 0, 0, 0)
    for moment in MOMENTS.values():
        calls = []
        whole = getattr(*moment)

        def dies_later(*args, **kwargs):
            calls.append(args)
            return dies() if len(calls) == 2 else whole(*args, **kwargs)

        with monkeypatch.context() as patched, pytest.raises(Crash):
            patched.setattr(*moment, dies_later)
            daily.replay_daily_runs(shaken, raw, NEW)
        shaken = Warehouse(spark, shaken.root, prefix=f"t{uuid.uuid4().hex[:8]}_")
    assert [tuple(r) for r in daily.replay_daily_runs(shaken, raw, NEW).collect()] == log
    assert core_rows(shaken) == core_rows(calm)


def test_daily_job_is_rerunnable(spark, wh, sf001):
    from tickvault.sources import tables

    wh.load_core(tables.stock_prices(spark, sf001))
    raw = tables.raw_history(spark, sf001)
    first = daily.daily_batch_job(wh, raw, NEW)
    staged1 = first.staged.count()
    summary1 = sorted(tuple(r)[:-1] for r in first.summary.collect())
    core1 = sorted(tuple(r)[:-1] for r in wh.core().collect())
    second = daily.daily_batch_job(wh, raw, NEW + dt.timedelta(days=1))
    assert sorted(tuple(r)[:-1] for r in second.summary.collect()) == summary1
    assert sorted(tuple(r)[:-1] for r in wh.core().collect()) == core1
    assert first.affected == second.affected == staged1
    views = {r.object_name: r.row_count for r in wh.publish_analytics(NEW).collect()}
    n = wh.core().count()
    assert views == {"daily_returns": n, "moving_averages": n, "volatility": n, "ticker_summary": len(summary1)}


def test_empty_batch_writes_nothing(spark, wh):
    raw = spark.createDataFrame([(1, None, "AAA", "2026-03-02", "1", "1", "1", "n/a", None, "1", None, None)],
                                schemas.RAW_HISTORY)
    with pytest.raises(cleaning.EmptyBatchError):
        daily.daily_batch_job(wh, raw, NEW)
    assert not spark.catalog.tableExists(wh.staging_table)


def test_backfill_equals_extracts_in_landing_order(spark, wh, sf001):
    from tickvault.sources import tables

    raw = tables.raw_history(spark, sf001)
    wh.load_core(tables.stock_prices(spark, sf001))
    daily.history_backfill(wh, raw, NEW)
    at_once = core_rows(wh)
    wh2 = Warehouse(spark, wh.root + "-2", prefix=f"t{uuid.uuid4().hex[:8]}_").init()
    wh2.load_core(tables.stock_prices(spark, sf001))
    for landed in sorted(r[0] for r in raw.select("landed_at").distinct().collect()):
        extract = cleaning.history_clean(raw.filter(raw.landed_at == landed), NEW)
        wh2.prices_upsert(extract)
    assert core_rows(wh2) == at_once


def test_table_read_missing_is_typed_empty(spark, wh):
    missing = table_read(spark, f"{wh.db('core')}.no_such_table", schemas.STOCK_PRICES)
    assert missing.count() == 0 and missing.schema == schemas.STOCK_PRICES


def test_upsert_keeps_other_years_even_if_session_was_static(spark, wh):
    wh.load_core(prices(spark, [("AAA", D(2019, 3, 1), 1.0, 1), ("AAA", D(2024, 1, 2), 10.0, 100)], OLD))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        wh.prices_upsert(prices(spark, [("AAA", D(2024, 1, 3), 12.0, 5)], NEW))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert [r[1] for r in core_rows(wh)] == [D(2019, 3, 1), D(2024, 1, 2), D(2024, 1, 3)]
