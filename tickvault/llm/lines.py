"""Removal of lines that recur across documents, by a tree of line templates.

A line is led through a tree of fixed depth: first by its number of words, then
by its leading words, where words with digits count as variable fields. In a leaf
the most frequent line seeds a template, and lines that agree with it in most
places join it; places where they differ are variable fields too. The most frequent
line left over seeds the next one, until every line has its template. A template that
recurs across enough different documents is boilerplate, and its lines go.

Copies of a document repeat its lines without making them boilerplate. So
recurrence is counted over sketches of the lines around: four MinHash values over
runs of words. Texts that share two of them are copies or near copies and count
once; unrelated texts rarely do, however long they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import materialize

#: Leading words that the tree branches on.
DEPTH = 3
#: Different documents that make a template boilerplate.
MIN_DOCUMENTS = 5
#: Share of places in which a line must agree with its template.
AGREEMENT = 0.7
#: Lines of a leaf that are tried as seeds in the first pass over it; every further pass tries twice as many.
SEEDS = 16
#: The MinHash values of a sketch: the hashes at both ends of the range and on both sides of zero.
SKETCH = ("lowest", "highest", "above", "below")
#: Leaves, of one number each, that every task may hold; with more, lines are shuffled to them.
BROADCAST_LEAVES = 1_000_000


def _masked(line: Column) -> Column:
    """A line with every word that has a digit as a variable field."""
    plain = F.trim(line)
    return F.when(plain.rlike("[0-9]"), F.regexp_replace(plain, r"(?<!\S)[^\s\d]*+\d\S*+", "<*>")).otherwise(plain)


def _placed(line: Column) -> dict[str, Column]:
    """A masked line's own number, and that of its leaf: its count of words and its leading words."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" ")))
    return {"line_id": F.xxhash64(line), "leaf": F.xxhash64(words, F.substring_index(line, " ", DEPTH))}


def _sketches(lines: Column) -> Column:
    """Of every line the MinHash values over its runs of three words, NULL where it has none."""
    words = F.transform(lines, lambda line: F.split(line, " "))
    runs = F.transform(words, lambda own: F.transform(
        own, lambda word, at: F.when(word != "", F.xxhash64(word, F.get(own, at + 1), F.get(own, at + 2)))))
    return F.transform(runs, lambda run: F.struct(
        F.array_min(run).alias("lowest"), F.array_max(run).alias("highest"),
        F.array_min(F.filter(run, lambda x: x >= 0)).alias("above"), F.array_max(F.filter(run, lambda x: x < 0)).alias("below")))


def _index(documents: DataFrame) -> DataFrame:
    """Where each text has which line, with a sketch of the text's other lines.

    A value of the sketch is the best one of all lines but those that have the
    same best one.
    """
    texts = documents.filter(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("text_id"), F.length("text").alias("length"), F.split("text", "\n").alias("lines")
    ).withColumn("values", _sketches(F.col("lines")))
    best = {name: F.slice(F.sort_array(F.array_compact(F.array_distinct(F.col(f"values.{name}"))), name in ("lowest", "above")), 1, 2)
            for name in SKETCH}
    texts = texts.withColumns({f"best_{name}": column for name, column in best.items()})
    others = [F.coalesce(F.get(f"best_{name}", F.when(F.col(f"line.values.{name}") == F.get(f"best_{name}", F.lit(0)), 1).otherwise(0)),
                         F.lit(0)).alias(name) for name in SKETCH]
    return (texts.select("text_id", "length", *(f"best_{name}" for name in SKETCH), F.posexplode(F.arrays_zip("lines", "values")).alias("at", "line"))
            .select("text_id", "length", *others, "at", _masked(F.col("line.lines")).alias("masked"))
            .filter("masked != ''").withColumns(_placed(F.col("masked"))).drop("masked").distinct())


def _recurring(counts: DataFrame, key: str) -> DataFrame:
    """Keys that enough different documents have, of ``(key, text_id, length)`` rows with sketches."""
    texts = counts.groupBy(key, "text_id", "length").agg(*(F.min(name).alias(name) for name in SKETCH))
    # Of texts that share two values one stays, for each two in turn, so that an edit or two do not make a copy count.
    for pair in combinations(SKETCH, 2):
        rest = [name for name in SKETCH if name not in pair]
        texts = texts.groupBy(key, *pair).agg(F.min(F.struct("text_id", *rest)).alias("text")).select(key, *pair, "text.*")
    return texts.groupBy(key).count().filter(F.col("count") >= MIN_DOCUMENTS).select(key)


def _agree(words: Column, others: Column) -> Column:
    """Whether two lines of a leaf have the same word in most places."""
    same = F.aggregate(F.zip_with(words, others, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return same >= AGREEMENT * F.size(words)


def _templates(documents: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(line_id, template)`` for the lines of ``leaves``; a template is named by the line that seeds it."""
    lines = (documents.select(F.explode(F.split("text", "\n")).alias("line")).select(_masked(F.col("line")).alias("masked"))
             .withColumns(_placed(F.col("masked"))))
    rest = materialize(lines.join(leaves, "leaf").groupBy("leaf", "line_id", "masked").agg(F.count(F.lit(1)).alias("times"))
                       .select("leaf", "line_id", "times", F.split("masked", " ").alias("words")), "lines")
    found, tried = None, SEEDS
    while found is None or not rest.isEmpty():
        order = Window.partitionBy("leaf").orderBy(F.desc("times"), F.desc("line_id"))
        ranked = (rest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= tried)
                  .groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("rank", "line_id", "words"))).alias("ranked")))
        # A line that agrees with a more frequent seed joins it and seeds nothing.
        seeds = ranked.select("leaf", F.aggregate(
            "ranked", F.slice("ranked", 1, 0), lambda seeds, line: F.when(
                F.exists(seeds, lambda seed: _agree(line.words, seed.words)), seeds).otherwise(F.concat(seeds, F.array(line)))).alias("seeds"))
        first = F.get(F.filter("seeds", lambda seed: _agree(F.col("words"), seed.words)), F.lit(0))
        placed = materialize(rest.join(seeds, "leaf").select("leaf", "line_id", "times", "words", first.line_id.alias("template")), "lines")
        joined = placed.filter("template is not null").select("line_id", "template")
        found = joined if found is None else found.union(joined)
        rest, tried = placed.filter("template is null").drop("template"), 2 * tried
    return found


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and how many, as ``lines_dropped``.

    Every row comes back with all its columns; a text that is all boilerplate
    becomes empty, a NULL text stays NULL. Lines without words stay. Rows with
    the same text get the same result. A column ``lines_dropped`` is replaced.
    """
    index = materialize(_index(documents), "lines")
    # A template lies within one leaf, so only leaves that many documents reach can hold a recurring one.
    crowded = index.groupBy("leaf", *SKETCH[:2]).agg(F.lit(1)).groupBy("leaf").count().filter(F.col("count") >= MIN_DOCUMENTS)
    crowded = materialize(crowded.select("leaf"), "lines")
    if crowded.count() <= BROADCAST_LEAVES:
        crowded = F.broadcast(crowded)
    templates = materialize(_templates(documents, crowded), "lines")
    boilerplate = templates.join(_recurring(index.join(templates, "line_id"), "template"), "template", "left_semi")
    gone = (index.join(boilerplate.select("line_id"), "line_id", "left_semi")
            .groupBy("text_id", "length").agg(F.sort_array(F.collect_list("at")).alias("gone")))
    # The places that go, as one flag a line, so that each line is looked up at once.
    flags = F.aggregate(
        F.col("gone"), F.struct(F.lit("").alias("flags"), F.lit(0).alias("next")),
        lambda done, at: F.struct(F.concat(done.flags, F.repeat(F.lit("0"), at - done.next), F.lit("1")).alias("flags"),
                                  (at + 1).alias("next"))).flags
    gone = gone.select("text_id", "length", F.size("gone").alias("_dropped"), flags.alias("_flags"))
    marked = documents.drop("lines_dropped").withColumns({"_text_id": F.xxhash64("text"), "_length": F.length("text")})
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: F.substring("_flags", at + 1, F.lit(1)) != "1"), "\n")
    return marked.join(gone, (marked["_text_id"] == gone["text_id"]) & (marked["_length"] == gone["length"]), "left").select(
        *(F.when(F.col("_flags").isNull(), F.col("text")).otherwise(kept).alias(c) if c == "text" else marked[c]
          for c in documents.columns if c != "lines_dropped"),
        F.coalesce("_dropped", F.lit(0)).alias("lines_dropped"))
