"""A layered Parquet warehouse: staging, core, analytics and realtime.

Each layer is a catalog database with its own location under the
warehouse root. ``core.stock_prices`` is partitioned by trade year and
sorted by ticker and date inside each file, so an upsert rewrites only the
years its batch touches and a ticker filter skips row groups by their
statistics. A year of daily bars for a whole market is a few gigabytes at
most, a healthy partition; months would make many small files.

Parquet enforces no key, so the upsert maintains ``(ticker, trade_date)``. It
merges the batch with the touched years and writes each of them once, beside
the copy in use: every year has two places that take turns. An entry in the
journal then makes all new copies count at once, and the table's partitions are
pointed at them. A run that dies before its entry leaves core as it was; one that
dies after it is finished by the next ``init`` or upsert. One writer is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.operators import analytics
from tickvault.plans.journal import Journal
from tickvault.session import hadoop_files, prepare

LAYERS = ("staging", "core", "analytics", "realtime")
YEAR = "trade_year"
#: Which of a year's two places a copy lies in.
COPY = "copy"
#: Table property: the number of the last run whose years the partitions point at.
POINTED = "tickvault.run"

_PRICE_DDL = """ticker STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
  adj_close DOUBLE, volume BIGINT, ingested_at TIMESTAMP"""
_OHLC_DDL = """ticker STRING, minute_ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
  tick_count INT"""
_QUOTES_DDL = """ticker STRING, price DOUBLE, prev_price DOUBLE, change_pct DOUBLE, volume BIGINT,
  quote_ts TIMESTAMP, updated_at TIMESTAMP"""

# The analytics views, in Spark SQL over the core table. One computes all that
# analytics.daily_metrics does, and the others pick their columns; window functions
# that a reader doesn't ask for are not run.
_RND = "CAST(round(CAST({x} AS DECIMAL(38,9)), {n}) AS DOUBLE)"
_W = "PARTITION BY ticker ORDER BY trade_date"
DAILY_METRICS_VIEW = f"""
SELECT ticker, trade_date, open, high, low, close, prev_close, daily_return_pct,
       {_RND.format(x="mean_7", n=2)} AS ma_7, {_RND.format(x="mean_30", n=2)} AS ma_30,
       {_RND.format(x=f"stddev_samp(daily_return_pct) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", n=3)}
         AS volatility_30d
FROM (SELECT *, {_RND.format(x="(try_divide(close, prev_close) - 1) * 100", n=3)} AS daily_return_pct
      FROM (SELECT *, lag(close) OVER ({_W}) AS prev_close,
                   avg(close) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
                   avg(close) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30
            FROM {{core}}))
"""
VIEWS = {
    "daily_returns": "ticker, trade_date, close, prev_close, daily_return_pct",
    "moving_averages": "ticker, trade_date, close, ma_7, ma_30",
    "volatility": "ticker, trade_date, daily_return_pct, volatility_30d",
}


def _cluster(df: DataFrame) -> DataFrame:
    """Lay rows out by year, sorted by ticker and date inside each file.

    The rebalance hint lets adaptive execution split a large year over
    several tasks and merge small ones, so files come out evenly sized.
    """
    return df.hint("rebalance", YEAR).sortWithinPartitions(YEAR, "ticker", "trade_date")


def hadoop_delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created, through the cluster's file system."""
    files, target = hadoop_files(spark, path)
    files.delete(target, True)


class Warehouse:
    """The warehouse rooted at ``root``.

    ``prefix`` is put before each layer's database name, so several
    warehouses can share one session catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.journal = Journal(spark, f"{self.root}/runs")

    # Names ---------------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    @property
    def core_table(self) -> str:
        return f"{self.db('core')}.stock_prices"

    @property
    def staging_table(self) -> str:
        return f"{self.db('staging')}.stock_prices_raw"

    @property
    def summary_table(self) -> str:
        return f"{self.db('analytics')}.ticker_summary"

    def view(self, name: str) -> str:
        return f"{self.db('analytics')}.{name}"

    # Layers and tables ---------------------------------------------------
    def init(self) -> "Warehouse":
        """Create the four layers and the typed tables if they are missing; finish an upsert that was cut short."""
        sql = self.spark.sql
        for layer in LAYERS:
            sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.location(layer)}'")
        sql(f"""CREATE TABLE IF NOT EXISTS {self.core_table} ({_PRICE_DDL}, {YEAR} INT)
                USING parquet PARTITIONED BY ({YEAR})
                LOCATION '{self.location('core')}/stock_prices'""")
        sql(f"""CREATE TABLE IF NOT EXISTS {self.db('realtime')}.ohlc_1min ({_OHLC_DDL}, day DATE)
                USING parquet PARTITIONED BY (day) LOCATION '{self.location('realtime')}/ohlc_1min'""")
        sql(f"""CREATE TABLE IF NOT EXISTS {self.db('realtime')}.live_quotes ({_QUOTES_DDL})
                USING parquet LOCATION '{self.location('realtime')}/live_quotes'""")
        self._settle()
        return self

    def core(self) -> DataFrame:
        """The core price table in its declared columns."""
        return self.spark.table(self.core_table).select(*schemas.PRICE_COLUMNS)

    def _with_year(self, df: DataFrame) -> DataFrame:
        return df.select(*schemas.PRICE_COLUMNS).withColumn(YEAR, F.year("trade_date"))

    def _place(self, year: int | str, copy: int) -> str:
        return f"{self.location('core')}/stock_prices/{COPY}={copy}/{YEAR}={year}"

    def _point(self, number: int, new: dict[str, int], stored: dict[str, int]) -> None:
        """Let the table's partitions be these copies of ``new`` and of already ``stored`` years, as run ``number`` left them."""
        if new:
            places = " ".join(f"PARTITION ({YEAR}={y}) LOCATION '{self._place(y, c)}'" for y, c in new.items())
            self.spark.sql(f"ALTER TABLE {self.core_table} ADD IF NOT EXISTS {places}")
        for year, copy in stored.items():
            self.spark.sql(f"ALTER TABLE {self.core_table} PARTITION ({YEAR}={year}) SET LOCATION '{self._place(year, copy)}'")
        self.spark.sql(f"ALTER TABLE {self.core_table} SET TBLPROPERTIES ('{POINTED}' = '{number}')")

    def _settle(self) -> tuple[int, dict]:
        """The last recorded run, after making sure that the table shows what it left."""
        number, entry = self.journal.last()
        shown = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.core_table}").collect()}.get(POINTED, "0")
        if int(shown) != number:
            self._point(number, entry["years"], entry["years"])
        return number, entry

    def _replace_years(self, settled: tuple[int, dict], rows: DataFrame, years: list[int], **about) -> dict:
        """Write ``rows`` as the whole of ``years``, record it with ``about`` and show it; return what was recorded.

        Rows are counted from file footers, before and after. Rows that were not
        there before count as inserted, and the other ``clean_rows`` as updated.
        """
        number, last = settled
        known = last.get("years", {})
        copies = {str(year): 1 - known.get(str(year), 1) for year in years}
        stored, touched = self.spark.table(self.core_table).agg(F.count(F.lit(1)), F.count_if(F.col(YEAR).isin(years))).head()
        first = [int(year) for year, copy in copies.items() if copy == 0]
        (_cluster(rows).withColumn(COPY, F.when(F.col(YEAR).isin(first), 0).otherwise(1))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(COPY, YEAR)
         .parquet(f"{self.location('core')}/stock_prices"))
        written = self.spark.read.schema(_PRICE_DDL).parquet(*(self._place(*place) for place in copies.items())).count() if copies else 0
        inserted = written - touched
        entry = {"clean_rows": written, **about, "inserted_rows": inserted, "core_rows": stored + inserted,
                 "years": known | copies}
        entry["updated_rows"] = entry["clean_rows"] - inserted
        self.journal.add(number + 1, entry)
        self._point(number + 1, {y: c for y, c in copies.items() if y not in known}, {y: c for y, c in copies.items() if y in known})
        return entry

    def load_core(self, prices: DataFrame) -> None:
        """Initial load of an existing price table into core."""
        rows = self._with_year(prices)
        self._replace_years(self._settle(), rows, [r[0] for r in rows.select(YEAR).distinct().collect()], run="load")

    # Staging -------------------------------------------------------------
    def staging_replace(self, batch: DataFrame) -> DataFrame:
        """Replace staging with this run's cleaned batch; return it read back."""
        (batch.select(*schemas.PRICE_COLUMNS).write.mode("overwrite")
         .option("path", f"{self.location('staging')}/stock_prices_raw")
         .saveAsTable(self.staging_table))
        return self.spark.table(self.staging_table)

    # Upsert --------------------------------------------------------------
    def prices_upsert(self, batch: DataFrame, **about) -> int:
        """Upsert a cleaned batch (unique keys, non-NULL close) into core; return the rows inserted plus updated.

        A batch key takes all batch values, NULLs included; keys only in core
        keep their rows; nothing is deleted. The year list is bounded by the
        calendar, so it is collected to restrict the core scan to the touched
        partitions. ``about`` goes into the run's journal entry.
        """
        settled = self._settle()
        staged = self._with_year(batch)
        rows = dict(staged.groupBy(YEAR).count().collect())
        existing = self.spark.table(self.core_table).filter(F.col(YEAR).isin([*rows]))
        kept = existing.join(staged.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
        merged = kept.select(*schemas.PRICE_COLUMNS, YEAR).unionByName(staged)
        return self._replace_years(settled, merged, [*rows], clean_rows=sum(rows.values()), **about)["clean_rows"]

    def note_run(self, **about) -> None:
        """Record a run that wrote nothing to core."""
        number, last = self._settle()
        self.journal.add(number + 1, {"clean_rows": 0, "inserted_rows": 0, "updated_rows": 0, **about,
                                      "core_rows": last.get("core_rows", 0), "years": last.get("years", {})})
        self._point(number + 1, {}, {})

    # Live tables ---------------------------------------------------------
    def publish_live(self, bars: DataFrame, quotes: DataFrame) -> None:
        """Replace the live quotes, and the one-minute bars of the days in ``bars``."""
        realtime = self.db("realtime")
        days = bars.select(*schemas.OHLC_1MIN.fieldNames(), F.to_date("minute_ts").alias("day")).hint("rebalance", "day")
        days.write.mode("overwrite").insertInto(f"{realtime}.ohlc_1min")
        quotes.select(*schemas.LIVE_QUOTES.fieldNames()).write.mode("overwrite").insertInto(f"{realtime}.live_quotes")

    # Analytics -----------------------------------------------------------
    def publish_analytics(self, run_ts: dt.datetime, with_counts: bool = True) -> DataFrame | None:
        """Replace the analytics views and rebuild the summary table.

        Returns one row per published object with its row count, or nothing
        when ``with_counts`` is off (counting runs every view once).
        """
        sql = self.spark.sql
        metrics = self.view("daily_metrics")
        sql(f"CREATE OR REPLACE VIEW {metrics} AS {DAILY_METRICS_VIEW.format(core=self.core_table)}")
        for name, columns in VIEWS.items():
            sql(f"CREATE OR REPLACE VIEW {self.view(name)} AS SELECT {columns} FROM {metrics}")
        summary = analytics.ticker_summary(self.core(), run_ts)
        (summary.write.mode("overwrite")
         .option("path", f"{self.location('analytics')}/ticker_summary")
         .saveAsTable(self.summary_table))
        if not with_counts:
            return None
        rows = [
            ("analytics", name, "view", self.spark.table(self.view(name)).count())
            for name in VIEWS
        ]
        rows.append(("analytics", "ticker_summary", "table", self.spark.table(self.summary_table).count()))
        return self.spark.createDataFrame(rows, "layer string, object_name string, kind string, row_count bigint")

    def summary(self) -> DataFrame:
        """The published summary, best period return first."""
        return self.spark.table(self.summary_table).orderBy(
            F.desc_nulls_first("period_return_pct"), F.asc("ticker"))


def table_read(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a published table; a missing table gives a typed empty result.

    Only absence is forgiven: any other failure raises.
    """
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], schema)
    return spark.table(name).select(*schema.fieldNames())


# Expected-result SQL (DuckDB): reading the core table back returns it unchanged.
TABLE_READ_SQL = "SELECT * FROM stock_prices"
