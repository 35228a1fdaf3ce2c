"""Cleaning landed daily history into typed, unique-per-day bars.

The steps run in a fixed order: conform the vendor columns, cast them,
drop rows without a close, keep the last delivered row per
``(ticker, trade_date)``, then stamp the run's ingestion time. Dropping
closes before deduplication means a later junk row never displaces an
earlier good one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import parse_date_prefix, parse_price, parse_volume
from tickvault.functions.time import ts_literal

# Landed text column -> warehouse column.
CONFORM_MAP = {
    "date_text": "trade_date",
    "open_text": "open",
    "high_text": "high",
    "low_text": "low",
    "close_text": "close",
    "adj_close_text": "adj_close",
    "volume_text": "volume",
}
PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]
TYPED_COLUMNS = ["seq", "ticker", "trade_date", *PRICE_FIELDS, "volume"]


def history_conform(raw: DataFrame) -> DataFrame:
    """Rename landed text columns to warehouse names and drop the rest.

    ``ticker`` and ``seq`` stay; extra vendor columns and ``landed_at`` go.
    A known column absent from the input comes out as a NULL string.
    """
    present = set(raw.columns)

    def pick(name: str, alias: str, dtype: str) -> Column:
        return (F.col(name) if name in present else F.lit(None).cast(dtype)).alias(alias)

    return raw.select(
        pick("seq", "seq", "bigint"),
        pick("ticker", "ticker", "string"),
        *[pick(src, dst, "string") for src, dst in CONFORM_MAP.items()],
    )


def history_cast(conformed: DataFrame) -> DataFrame:
    """Type conformed history; bad numbers become NULL.

    The date is the ``yyyy-MM-dd`` in the first 10 characters; an unreadable
    date, or a volume with a fractional part, fails the query.
    """
    date = parse_date_prefix("trade_date")
    return conformed.select(
        "seq",
        "ticker",
        F.when(date.isNull(), F.raise_error(F.concat(F.lit("unreadable date: "),
                                                     F.coalesce(F.col("trade_date"), F.lit("NULL")))))
        .otherwise(date).cast("date").alias("trade_date"),
        *[parse_price(c).alias(c) for c in PRICE_FIELDS],
        parse_volume("volume").alias("volume"),
    )


def history_require_close(typed: DataFrame) -> DataFrame:
    """Keep rows that have a closing price."""
    return typed.filter(F.col("close").isNotNull())


def history_dedupe(typed: DataFrame, order: str = "seq") -> DataFrame:
    """Keep, per ``(ticker, trade_date)``, the row with the greatest ``seq``.

    Written as an aggregate rather than a window so that Spark combines
    copies map-side before the shuffle: a key re-sent many times costs one
    row per map task, however hot it is.
    """
    others = [c for c in typed.columns if c not in ("ticker", "trade_date")]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return (
        typed.groupBy("ticker", "trade_date")
        .agg(latest)
        .select("ticker", "trade_date", *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*typed.columns)
    )


def history_stamp(deduped: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Drop ``seq`` (if present) and stamp every row with the run's one
    ingestion time."""
    return deduped.select(
        "ticker", "trade_date", *PRICE_FIELDS, "volume",
        ts_literal(run_ts).alias("ingested_at"),
    )


def history_clean(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """All cleaning steps, from landed text to rows ready for staging."""
    typed = history_cast(history_conform(raw))
    return history_stamp(history_dedupe(history_require_close(typed)), run_ts)


class EmptyBatchError(RuntimeError):
    """Cleaning left no rows; nothing may be written."""


def nonempty_guard(cleaned: DataFrame) -> int:
    """Count the cleaned rows and stop the run when there are none.

    Call on a persisted batch so the count does not recompute the cleaning.
    """
    n = cleaned.count()
    if n == 0:
        raise EmptyBatchError("cleaning left no rows; the run writes nothing")
    return n


def utc_now() -> dt.datetime:
    """The current UTC time, for ``run_ts`` defaults."""
    return dt.datetime.now(dt.timezone.utc)


# Expected-result SQL (DuckDB) over a table ``raw_history``; used by the tests.
def _cleaning_sql(source: str) -> tuple[str, str, str, str, str]:
    conform = f"""
SELECT seq, ticker, date_text AS trade_date, open_text AS open, high_text AS high, low_text AS low,
       close_text AS close, adj_close_text AS adj_close, volume_text AS volume
FROM {source}
"""
    finite = "CASE WHEN isfinite(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END AS {c}"
    cast = f"""
SELECT seq, ticker, CAST(strptime(substr(trade_date, 1, 10), '%Y-%m-%d') AS DATE) AS trade_date,
       {finite.format(c="open")}, {finite.format(c="high")}, {finite.format(c="low")},
       {finite.format(c="close")}, {finite.format(c="adj_close")},
       CASE WHEN v = floor(v) THEN CAST(v AS BIGINT) END AS volume
FROM (SELECT *, try_cast(trim(volume) AS DECIMAL(38,9)) AS v FROM ({conform}))
"""
    require_close = f"SELECT * FROM ({cast}) WHERE close IS NOT NULL"
    dedupe = f"""
SELECT seq, ticker, trade_date, open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq DESC) AS rn
      FROM ({require_close}))
WHERE rn = 1
"""
    clean = f"SELECT ticker, trade_date, open, high, low, close, adj_close, volume FROM ({dedupe})"
    return conform, cast, require_close, dedupe, clean


(HISTORY_CONFORM_SQL, HISTORY_CAST_SQL, HISTORY_REQUIRE_CLOSE_SQL, HISTORY_DEDUPE_SQL,
 HISTORY_CLEAN_SQL) = _cleaning_sql("raw_history")
