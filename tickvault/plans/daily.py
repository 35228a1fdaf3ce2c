"""The daily batch run and its variants, as rerunnable jobs.

    scan landed extracts -> clean -> guard -> staging -> upsert core -> publish

Rerunning a job on the same input leaves the same core and summary apart
from audit timestamps: cleaning is deterministic, the upsert replaces a key
with the same values, and publishing rebuilds from core.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import cleaning
from tickvault.plans.warehouse import Warehouse
from tickvault.sources import history

#: Names the scheduled daily load in the journal.
DAILY = "daily"


@dataclass
class RunResult:
    """What a batch run wrote: the staged rows, the upsert's affected row
    count and (when published) the summary."""

    staged: DataFrame
    affected: int
    summary: DataFrame | None = None


def stage_batch(wh: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Guard, then replace staging with the cleaned batch.

    Returns the staged table, which is the batch from here on; reading it
    back also cuts the cleaning lineage.
    """
    cleaned = cleaned.persist()
    try:
        cleaning.nonempty_guard(cleaned)
        return wh.staging_replace(cleaned)
    finally:
        cleaned.unpersist()


def window_batch(raw: DataFrame, run_ts: dt.datetime, as_of: dt.date = history.DEFAULT_AS_OF,
                 symbols: Iterable[str] | None = None) -> DataFrame:
    """The cleaned look-back window of landed extracts."""
    return cleaning.history_clean(history.history_scan(raw, symbols, as_of), run_ts)


def staging_job(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime,
                as_of: dt.date = history.DEFAULT_AS_OF) -> DataFrame:
    """Replace staging with this run's cleaned batch; return it read back."""
    wh.init()
    return stage_batch(wh, window_batch(raw, run_ts, as_of))


def upsert_job(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime,
               as_of: dt.date = history.DEFAULT_AS_OF) -> RunResult:
    """Clean the look-back window, stage it and upsert it into core."""
    wh.init()
    staged = stage_batch(wh, window_batch(raw, run_ts, as_of))
    return RunResult(staged, wh.prices_upsert(staged))


def daily_batch_job(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime,
                    as_of: dt.date = history.DEFAULT_AS_OF, symbols: Iterable[str] | None = None) -> RunResult:
    """Initialise, ingest the look-back window of landed extracts, publish."""
    wh.init()
    staged = stage_batch(wh, window_batch(raw, run_ts, as_of, symbols))
    affected = wh.prices_upsert(staged)
    wh.publish_analytics(run_ts, with_counts=False)
    return RunResult(staged, affected, wh.summary())


def wide_ingest_job(wh: Warehouse, wide: DataFrame, tickers: Iterable[str], run_ts: dt.datetime) -> RunResult:
    """Unpivot the wide download, clean it and upsert it into core.

    Each (ticker, Date) is already unique in the download; rows without a
    close are dropped.
    """
    wh.init()
    bars = history.wide_to_bars(history.history_unpivot(wide, tickers))
    cleaned = cleaning.history_stamp(cleaning.history_require_close(bars), run_ts)
    staged = stage_batch(wh, cleaned)
    affected = wh.prices_upsert(staged)
    return RunResult(staged, affected)


def history_backfill(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> RunResult:
    """Merge every landed extract, late backfills included, into core.

    Keeping the greatest ``seq`` per key before one upsert equals applying
    the extracts one by one in landing order.
    """
    wh.init()
    staged = stage_batch(wh, cleaning.history_clean(raw, run_ts))
    affected = wh.prices_upsert(staged)
    return RunResult(staged, affected)


def replay_daily_runs(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Run the daily load once for each UTC date on which extracts landed, in order; return the log of these runs.

    A run's batch is all that landed on its date. A run without a usable row
    writes nothing, is logged and doesn't stop the next one. Runs that the
    journal knows are done and not repeated. So the whole replay can be started
    again after a crash, in another session too, and leaves the same core and log.
    """
    wh.init()
    landed = raw.groupBy(F.to_date("landed_at").alias("run_date")).count()
    done = wh.journal.entries().filter(F.col("run") == DAILY).select("run_date")
    # One row per calendar day at most.
    for run_date, rows in landed.join(F.broadcast(done), "run_date", "left_anti").orderBy("run_date").collect():
        about = {"run": DAILY, "run_date": run_date.isoformat(), "landed_rows": rows}
        day = F.lit(run_date).cast("timestamp")
        extracts = raw.filter((F.col("landed_at") >= day) & (F.col("landed_at") < day + F.expr("INTERVAL 1 DAY")))
        try:
            staged = stage_batch(wh, cleaning.history_clean(extracts, run_ts))
        except cleaning.EmptyBatchError:
            wh.note_run(**about)
            continue
        wh.prices_upsert(staged, **about)
    return (wh.journal.entries().filter(F.col("run") == DAILY)
            .select("run_date", "landed_rows", "clean_rows", "inserted_rows", "updated_rows", "core_rows").orderBy("run_date"))


# Expected-result SQL (DuckDB) for the jobs' results, without the run's own
# timestamps (ingested_at, refreshed_at); used by the tests.
def _jobs_sql():
    from tickvault.operators.cleaning import HISTORY_CLEAN_SQL, _cleaning_sql

    window_clean = _cleaning_sql(f"({history.HISTORY_SCAN_SQL})")[4]
    cols = "ticker, trade_date, open, high, low, close, adj_close, volume"

    def merged(batch: str) -> str:
        return f"""
SELECT {cols} FROM ({batch})
UNION ALL
SELECT {cols} FROM stock_prices s
WHERE NOT EXISTS (SELECT 1 FROM ({batch}) b WHERE b.ticker = s.ticker AND b.trade_date = s.trade_date)
"""

    upsert = merged(window_clean)
    return window_clean, upsert, merged(HISTORY_CLEAN_SQL)


STAGING_REPLACE_SQL, PRICES_UPSERT_SQL, HISTORY_BACKFILL_SQL = _jobs_sql()
