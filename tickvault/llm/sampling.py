"""Bounded, repeatable samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(key: Column | str, parts: int) -> Column:
    """Which of ``parts`` equal shares a key falls into: crc32 of its text, modulo.

    NULL keys fall into no share.
    """
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % parts


def labelled_ids(labels: DataFrame, label: str, id_column: str = "doc_id", per_label: int = 3000) -> DataFrame:
    """At most ``per_label`` ids of each label value, as ``(id_column, label)``.

    Ids are hashed into ``per_label`` slots and the smallest of each slot is
    taken, so the choice is the same on every run and combines before the
    shuffle. Rows without an id or label are left out.
    """
    known = labels.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    slot = F.pmod(F.xxhash64(F.col(id_column)), F.lit(per_label)).alias("slot")
    return (
        known.groupBy(F.col(label), slot)
        .agg(F.min(id_column).alias(id_column))
        .select(id_column, label)
    )


def rows_of_ids(table: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``table`` with one of ``ids``, a table that ``labelled_ids`` bounds."""
    return table.join(F.broadcast(ids), id_column)


def one_of_near_copies(sample: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``sample`` with one row of each group of near copies, so that no text counts as evidence many times.

    A row goes if it has a MinHash value over runs of three words in common with
    one of smaller id; four values are compared one after another, so an edited copy stays only
    if the edits changed all four.
    """
    runs = F.transform(F.array(F.split(F.lower("text"), r"\s+")), lambda words: F.transform(
        words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))[0]
    ends = F.transform(F.array(runs), lambda run: F.struct(
        F.array_min(run).alias("lowest"), F.array_max(run).alias("highest"),
        F.array_min(F.filter(run, lambda x: x >= 0)).alias("above"), F.array_max(F.filter(run, lambda x: x < 0)).alias("below")))[0]
    values = ("lowest", "highest", "above", "below")
    rows = sample.select(F.col(id_column).alias("id"), ends.alias("ends")).select("id", "ends.*")
    for value in values:
        rest = [name for name in values if name != value]
        rows = rows.groupBy(value).agg(F.min(F.struct("id", *rest)).alias("row")).select(value, "row.*")
    return rows_of_ids(sample, rows.select(F.col("id").alias(id_column)), id_column)
