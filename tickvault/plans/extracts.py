"""Loading only new vendor extracts, with a ledger of what each one brought.

An extract is everything landed for one ticker at one moment. A load takes the
extracts that the ledger lacks, whatever dates they hold, compares each with the
prices stored just before it, and upserts them together.

A load's ledger rows are written first, under an id that the warehouse's journal
records along with the upsert. Rows of a load that the journal doesn't know, as
after a crash, don't count, and their extracts are loaded by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import parse_date_prefix, parse_price, parse_volume
from tickvault.operators import cleaning
from tickvault.plans.warehouse import YEAR, Warehouse
from tickvault.session import hadoop_files, materialize

EXTRACT = ["ticker", "landed_at"]
BAR = [*cleaning.PRICE_FIELDS, "volume"]
LEDGER = """ticker STRING, landed_at TIMESTAMP, landed_rows BIGINT, bad_dates BIGINT, bad_closes BIGINT, repeated_rows BIGINT,
  new_days BIGINT, revised_days BIGINT, same_days BIGINT"""
#: Prices this close, as a share, are the same but for the vendor's float noise.
NOISE = 1e-7


def ledger(wh: Warehouse) -> DataFrame:
    """One row for every extract loaded into ``wh``."""
    files, folder = hadoop_files(wh.spark, _path(wh))
    if not files.exists(folder):
        return wh.spark.createDataFrame([], LEDGER)
    loads = wh.journal.entries().select(F.col("run").alias("load"))
    rows = wh.spark.read.schema(f"{LEDGER}, load STRING").parquet(_path(wh))
    return rows.join(F.broadcast(loads), "load", "left_semi").drop("load")


def _path(wh: Warehouse) -> str:
    return f"{wh.root}/extracts"


def _same_price(a: Column, b: Column) -> Column:
    near = F.abs(a - b) <= NOISE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def load_extracts(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert the extracts in ``raw`` that no earlier load has taken; return the whole ledger.

    Rows with an unreadable date or no usable close are counted and stay out of
    core. Of an extract's rows for one day the one with the greatest ``seq`` counts.
    """
    wh.init()
    new = raw.join(ledger(wh).select(*EXTRACT), EXTRACT, "left_anti")
    typed = new.select(*EXTRACT, "seq", parse_date_prefix("date_text").alias("trade_date"),
                       *(parse_price(f"{c}_text").alias(c) for c in cleaning.PRICE_FIELDS), parse_volume("volume_text").alias("volume"))
    # One row per extract and day; rows without a date or a close gather in two rows of their own.
    dated = F.col("trade_date").isNotNull()
    usable = dated & F.col("close").isNotNull()
    days = materialize(
        typed.groupBy(*EXTRACT, F.when(usable, F.col("trade_date")).alias("trade_date"), dated.alias("dated"))
        .agg(F.count(F.lit(1)).alias("landed"), F.max_by(F.struct(*BAR), "seq").alias("bar")), "extracts")
    bars = days.filter("trade_date IS NOT NULL")
    # One row per calendar year at most.
    years = [row[0] for row in bars.select(F.year("trade_date")).distinct().collect()]
    if not years and days.isEmpty():
        return ledger(wh)
    stored = wh.spark.table(wh.core_table).filter(F.col(YEAR).isin(years)).select("ticker", "trade_date", F.struct(*BAR).alias("stored"))
    earlier = F.lag("bar").over(Window.partitionBy("ticker", "trade_date").orderBy("landed_at"))
    compared = bars.withColumn("earlier", earlier).join(stored, ["ticker", "trade_date"], "left").withColumn(
        "before", F.coalesce("earlier", "stored"))
    same = F.col("bar.volume").eqNullSafe(F.col("before.volume"))
    for name in cleaning.PRICE_FIELDS:
        same = same & _same_price(F.col(f"bar.{name}"), F.col(f"before.{name}"))
    change = F.when(F.col("before").isNull(), "new").when(same, "same").otherwise("revised")
    outcome = compared.select(*EXTRACT, "dated", "landed", change.alias("change")).unionByName(
        days.filter("trade_date IS NULL").select(*EXTRACT, "dated", "landed", F.lit(None).cast("string").alias("change")))
    rows = outcome.groupBy(*EXTRACT).agg(
        F.sum("landed").alias("landed_rows"),
        *(F.coalesce(F.sum(F.when(F.col("change").isNull() & (F.col("dated") == ok), F.col("landed"))), F.lit(0)).alias(name)
          for name, ok in (("bad_dates", False), ("bad_closes", True))),
        F.coalesce(F.sum(F.when(F.col("change").isNotNull(), F.col("landed") - 1)), F.lit(0)).alias("repeated_rows"),
        *(F.count_if(F.col("change") == kind).alias(f"{kind}_days") for kind in ("new", "revised", "same")))
    load = f"extracts-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{_path(wh)}/load={load}")
    about = {"run": load, "run_date": run_ts.date().isoformat(), "landed_rows": days.agg(F.sum("landed")).first()[0]}
    if years:
        last = bars.groupBy("ticker", "trade_date").agg(F.max_by("bar", "landed_at").alias("bar")).select("ticker", "trade_date", "bar.*")
        wh.prices_upsert(wh.staging_replace(cleaning.history_stamp(last, run_ts)), **about)
    else:
        wh.note_run(**about)
    return ledger(wh)


def _ledger_sql() -> str:
    price = "CASE WHEN isfinite(try_cast({c}_text AS DOUBLE)) THEN try_cast({c}_text AS DOUBLE) END AS {c}"
    prices = ", ".join(price.format(c=c) for c in cleaning.PRICE_FIELDS)
    same = " AND ".join(
        f"(n.{c} IS NOT DISTINCT FROM p.{c} OR coalesce(abs(n.{c} - p.{c}) <= {NOISE} * greatest(abs(n.{c}), abs(p.{c})), false))"
        for c in cleaning.PRICE_FIELDS)
    return f"""
WITH typed AS (
  SELECT ticker, landed_at, seq, CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) AS trade_date, {prices},
         CASE WHEN v = floor(v) THEN CAST(v AS BIGINT) END AS volume
  FROM (SELECT *, try_cast(trim(volume_text) AS DECIMAL(38,9)) AS v FROM raw_history)),
kept AS (
  SELECT * FROM typed WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, landed_at, trade_date ORDER BY seq DESC) = 1),
versions AS (
  SELECT ticker, landed_at, trade_date, open, high, low, close, adj_close, volume FROM kept
  UNION ALL SELECT ticker, NULL, trade_date, open, high, low, close, adj_close, volume FROM stock_prices),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at NULLS FIRST) AS n FROM versions),
changes AS (
  SELECT n.ticker, n.landed_at,
         CASE WHEN p.ticker IS NULL THEN 'new' WHEN n.volume IS NOT DISTINCT FROM p.volume AND {same} THEN 'same' ELSE 'revised' END AS change
  FROM numbered n LEFT JOIN numbered p ON p.ticker = n.ticker AND p.trade_date = n.trade_date AND p.n = n.n - 1
  WHERE n.landed_at IS NOT NULL),
days AS (
  SELECT ticker, landed_at, count(*) AS kept_days, count_if(change = 'new') AS new_days, count_if(change = 'revised') AS revised_days,
         count_if(change = 'same') AS same_days FROM changes GROUP BY ALL),
landed AS (
  SELECT ticker, landed_at, count(*) AS landed_rows, count_if(trade_date IS NULL) AS bad_dates,
         count_if(trade_date IS NOT NULL AND close IS NULL) AS bad_closes FROM typed GROUP BY ALL)
SELECT ticker, landed_at, landed_rows, bad_dates, bad_closes,
       landed_rows - bad_dates - bad_closes - coalesce(kept_days, 0) AS repeated_rows,
       coalesce(new_days, 0) AS new_days, coalesce(revised_days, 0) AS revised_days, coalesce(same_days, 0) AS same_days
FROM landed LEFT JOIN days USING (ticker, landed_at)
"""


# Expected-result SQL (DuckDB): the ledger after one load of all landed extracts over the stored prices.
EXTRACT_LEDGER_SQL = _ledger_sql()
