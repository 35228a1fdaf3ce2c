"""Loading new extracts once, and the ledger of what they brought."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tickvault import catalog, schemas
from tickvault.plans import extracts
from tickvault.plans.daily import HISTORY_BACKFILL_SQL
from tickvault.plans.journal import Journal
from tickvault.plans.warehouse import Warehouse
from tickvault.sources import tables

from .helpers import assert_matches_sql

NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def landed(day):
    return dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc)


def raw(spark, *rows):
    """Landed rows, made up for the test, of ``(ticker, landed_at, date_text, close_text)``."""
    return spark.createDataFrame([(n, at, ticker, day, None, None, None, close, None, "5", None, None)
                                  for n, (ticker, at, day, close) in enumerate(rows)], schemas.RAW_HISTORY)


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), prefix=f"t{uuid.uuid4().hex[:8]}_").init()


def counts(df):
    return {(r.ticker, r.landed_at.day): tuple(r)[2:] for r in df.collect()}


def closes(wh):
    return {(r.ticker, r.trade_date.isoformat()): r.close for r in wh.core().collect()}


FIRST = (("AAA", landed(1), "2024-01-02", "10"), ("AAA", landed(1), "2024-01-02", "11"), ("AAA", landed(1), "soon", "12"),
         ("AAA", landed(1), "2024-01-03", "n/a"), ("BBB", landed(1), None, "1"))
SECOND = (("AAA", landed(3), "2024-01-02", "11.0000001"), ("AAA", landed(3), "2024-01-04", "13"))
#: Landed before the second extract, but delivered after it.
LATE = (("AAA", landed(2), "2019-01-02", "7"), ("AAA", landed(2), "2024-01-04", "14"))


def test_each_extract_is_loaded_once(spark, wh):
    first = {("AAA", 1): (4, 1, 1, 1, 1, 0, 0), ("BBB", 1): (1, 1, 0, 0, 0, 0, 0)}
    assert counts(extracts.load_extracts(wh, raw(spark, *FIRST), NOW)) == first
    second = first | {("AAA", 3): (2, 0, 0, 0, 1, 0, 1)}
    assert counts(extracts.load_extracts(wh, raw(spark, *FIRST, *SECOND), NOW)) == second
    runs = wh.journal.last()[0]
    assert counts(extracts.load_extracts(wh, raw(spark, *FIRST, *SECOND), NOW)) == second
    assert wh.journal.last()[0] == runs
    late = second | {("AAA", 2): (2, 0, 0, 0, 1, 1, 0)}
    assert counts(extracts.load_extracts(wh, raw(spark, *FIRST, *SECOND, *LATE), NOW)) == late
    assert closes(wh) == {("AAA", "2019-01-02"): 7.0, ("AAA", "2024-01-02"): 11.0000001, ("AAA", "2024-01-04"): 14.0}


def test_extracts_without_a_usable_row_are_noted(spark, wh):
    assert counts(extracts.load_extracts(wh, raw(spark, FIRST[2]), NOW)) == {("AAA", 1): (1, 1, 0, 0, 0, 0, 0)}
    assert counts(extracts.load_extracts(wh, raw(spark, FIRST[2]).limit(0), NOW)) == {("AAA", 1): (1, 1, 0, 0, 0, 0, 0)}
    assert closes(wh) == {}


def test_a_load_that_died_is_repeated(spark, wh, monkeypatch):
    def dies(*args):
        raise RuntimeError("the run died")

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "add", dies)
        with pytest.raises(RuntimeError, match="died"):
            extracts.load_extracts(wh, raw(spark, *SECOND), NOW)
    assert extracts.ledger(wh).isEmpty() and closes(wh) == {}
    assert counts(extracts.load_extracts(wh, raw(spark, *SECOND), NOW)) == {("AAA", 3): (2, 0, 0, 0, 2, 0, 0)}
    assert len(closes(wh)) == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_matches_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(catalog.extract_ledger(spark, folder), folder, extracts.EXTRACT_LEDGER_SQL)


def test_core_equals_a_backfill(spark, sf001, wh):
    """Loading in two parts ends where one merge of everything does."""
    wh.load_core(tables.stock_prices(spark, sf001))
    landed_rows = tables.raw_history(spark, sf001)
    middle = landed_rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    cut = landed_rows.filter(F.col("seq") <= middle).agg(F.max("landed_at")).first()[0]
    for part in (landed_rows.filter(F.col("landed_at") <= F.lit(cut)), landed_rows):
        extracts.load_extracts(wh, part, NOW)
    assert_matches_sql(wh.core(), sf001, HISTORY_BACKFILL_SQL, drop=("ingested_at",))
