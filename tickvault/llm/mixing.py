"""Mixing sources to target weights by systematic sampling.

Every source gets a target, a number of words. Its documents are put in order
of size, each adds the copies expected of it to a running sum that starts at a
random offset, and a document is taken once for each whole number that its part
of the sum crosses. So copies differ by at most one within a source, and long and
short documents are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.session import materialize

#: A source is taken at most this many times over.
MAX_REPEATS = 3
#: Documents of similar size are ranked in so many shares, so a large source spreads over tasks.
SHARES = 64
#: Random offsets that are tried; the one that brings a source nearest to its target is used.
OFFSETS = 16
#: Steps of size in which documents are ranked, for each factor e.
STEPS = 8


def source_key(source: Column) -> Column:
    """A source as text that is never NULL; NULL is a source of its own and differs from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source_size, weight)`` rows, one for each source.

    Targets share out the sum of all sizes by weight. None exceeds
    ``max_repeats`` times its source's size; what is left over goes to the others
    by weight. Sources fill up in order of the size they have for each unit of
    weight. What a unit gets grows with every source that is full and falls again
    if one is taken for full that isn't, so its largest value is the right one. One
    task looks at all sources, which are few.
    """
    most = F.col("source_size") * max_repeats
    order = Window.orderBy((most / F.col("weight")).asc(), "source_size", "weight")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # What one unit of weight gets if every source before this one is full and no later one is.
    unit = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    return (sizes.withColumn("_unit", unit).withColumn("_unit", F.max("_unit").over(whole))
            .withColumn("target", F.least(most.cast("double"), F.col("_unit") * F.col("weight"))).drop("_unit"))


def plan_copies(rows: DataFrame, weights: DataFrame, seed: int = 42, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``rows`` with ``doc_id``, ``source`` and ``size``.

    ``weights`` holds ``(source, weight)`` with a weight above 0 for every source
    of the rows. The same rows and seed give the same copies. A NULL source is one
    of its own; a source whose documents are all empty is not taken; repeated rows
    are documents of their own. Empty tables stay empty. ``rows`` is read three
    times, so hand over a written, narrow table.
    """
    placed = rows.withColumns({
        "_source": source_key(F.col("source")),
        "_step": F.floor(F.log1p("size") * STEPS).cast("int"),
        "_share": F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"),
    })
    group = ["_source", "_step", "_share"]
    groups = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
    sizes = groups.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    known = weights.select(source_key(F.col("source")).alias("_source"), "weight")
    targets = source_targets(sizes.join(known, "_source"), max_repeats).drop("weight")
    earlier = Window.partitionBy("_source").orderBy("_step", "_share").rowsBetween(Window.unboundedPreceding, -1)
    begins = (groups.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .join(targets, "_source").select(*group, "_before", "source_size", "target"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id"))
    ranked = materialize(placed.withColumn("_rank", rank).join(begins, group)
                         .withColumn("_upto", F.col("_before") + F.col("_rank")), "ranked")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        """Whole numbers that the running sum crosses at this document."""
        return (F.floor(F.col("_upto") * rate + offset) - F.floor((F.col("_upto") - 1) * rate + offset)).cast("long")

    # Offsets have few binary digits, so that adding one to three times a rank is exact.
    offsets = [(F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1024)) / 1024 + n / OFFSETS) % 1 for n in range(OFFSETS)]
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(offset)) - F.max("target")).alias("miss"), F.lit(n).alias("nth"))
              for n, offset in enumerate(offsets)]
    best = ranked.groupBy("_source").agg(F.least(*misses)["nth"].alias("_nth"))
    return (ranked.join(best, "_source").withColumn("copies", copies(F.element_at(F.array(*offsets), F.col("_nth") + 1)))
            .select(*rows.columns, "source_size", "target", "copies"))


def take_copies(planned: DataFrame) -> DataFrame:
    """Each row of ``planned`` as often as its ``copies`` say, numbered from 1 in ``copy``."""
    return (planned.filter("copies > 0")
            .select(*[c for c in planned.columns if c != "copies"], F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))
