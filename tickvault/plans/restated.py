"""Daily analytics kept as a stored table, refreshed where a load changed them.

A corrected or late bar also moves the returns, means and volatilities of the
bars after it. After a load, the analytics of the tickers in it are computed anew
from core and compared with what is stored. Only rows that differ are put in, and
only the years that hold such rows are written.

The table can always be derived from core. If a refresh dies while it writes a
year, the next one for the same tickers finds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import analytics
from tickvault.operators.analytics import DAILY_METRICS_SQL
from tickvault.plans.daily import HISTORY_BACKFILL_SQL
from tickvault.plans.warehouse import YEAR, Warehouse, _cluster
from tickvault.session import materialize

KEY = ["ticker", "trade_date"]
#: Figures that are the same only if they are equal.
EXACT = ["daily_return_pct", "ma_7", "ma_30", "volatility_30d"]
FIGURES = ["close", *EXACT]
#: Closing prices this close, as a share, are the same.
NOISE = 1e-7


def metrics_table(wh: Warehouse) -> str:
    return f"{wh.db('analytics')}.stored_metrics"


def _write(wh: Warehouse, metrics: DataFrame) -> None:
    """Replace the years that ``metrics`` holds rows of."""
    rows = _cluster(metrics.select(*KEY, *FIGURES, F.year("trade_date").alias(YEAR)))
    rows.write.mode("overwrite").insertInto(metrics_table(wh))


def publish_metrics(wh: Warehouse) -> None:
    """Create the stored table if it is missing, and fill it from core."""
    figures = ", ".join(f"{name} DOUBLE" for name in FIGURES)
    wh.spark.sql(f"""CREATE TABLE IF NOT EXISTS {metrics_table(wh)} (ticker STRING, trade_date DATE, {figures}, {YEAR} INT)
                     USING parquet PARTITIONED BY ({YEAR}) LOCATION '{wh.location('analytics')}/stored_metrics'""")
    _write(wh, analytics.daily_metrics(wh.core()))


def refresh_metrics(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """Bring the stored analytics up to date after ``loaded`` was upserted; return the rows that changed, with their old figures."""
    tickers = loaded.select("ticker").distinct()
    stored = wh.spark.table(metrics_table(wh))
    old = stored.join(tickers, "ticker", "left_semi").select(*KEY, F.lit(True).alias("known"), *(F.col(c).alias(f"old_{c}") for c in FIGURES))
    moved = F.abs(F.col("close") - F.col("old_close")) > NOISE * F.greatest(F.abs("close"), F.abs("old_close"))
    differs = F.coalesce(moved, ~F.col("close").eqNullSafe(F.col("old_close")))
    for name in EXACT:
        differs = differs | ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
    changed = materialize(
        analytics.daily_metrics(wh.core().join(tickers, "ticker", "left_semi")).join(old, KEY, "left")
        .withColumn("change", F.when(F.col("known").isNull(), "new").when(differs, "changed")).filter("change IS NOT NULL")
        .select(*KEY, "change", *FIGURES, *(f"old_{c}" for c in FIGURES)), "restated")
    # One row per calendar year at most.
    years = [row[0] for row in changed.select(F.year("trade_date")).distinct().collect()]
    if years:
        kept = stored.filter(F.col(YEAR).isin(years)).join(changed.select(*KEY), KEY, "left_anti").select(*KEY, *FIGURES)
        # A table can't be read while its years are replaced.
        _write(wh, materialize(kept.unionByName(changed.select(*KEY, *FIGURES)), "restated"))
    return changed


def _restated_sql() -> str:
    after = DAILY_METRICS_SQL.replace("stock_prices", "after_load")
    exact = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in EXACT)
    return f"""
WITH after_load AS (SELECT * FROM ({HISTORY_BACKFILL_SQL})), a AS MATERIALIZED ({after}), b AS MATERIALIZED ({DAILY_METRICS_SQL})
SELECT a.ticker, a.trade_date, CASE WHEN b.ticker IS NULL THEN 'new' ELSE 'changed' END AS change,
       {", ".join(f"a.{c}" for c in FIGURES)}, {", ".join(f"b.{c} AS old_{c}" for c in FIGURES)}
FROM a LEFT JOIN b ON b.ticker = a.ticker AND b.trade_date = a.trade_date
WHERE b.ticker IS NULL OR {exact} OR abs(a.close - b.close) > {NOISE} * greatest(abs(a.close), abs(b.close))
"""


# Expected-result SQL (DuckDB): what a merge of all landed extracts changes in the daily analytics.
RESTATED_METRICS_SQL = _restated_sql()
