"""The tree of turns that conversations begin with, built by ROLLUP.

Conversations that begin with the same turns share a node for each of them, so a
model's work on those turns can be shared too. Turns become ids, and a
conversation's ids stand in positional columns, ``BLOCK`` at a time. One ROLLUP
over the columns gives every prefix at once. A longer conversation goes on in a row
of its own, keyed by the node that the row before it ends in.

Of the conversations in a node, the one with the smallest id owns it. Once an
owner has a node, it has all nodes below it on its own path. Every other
conversation saves the words between a node and the place where it leaves
earlier conversations. These are sums over conversations, so a second ROLLUP
totals whole subtrees, however deep they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.session import materialize

#: Turns in one row of positional columns.
BLOCK = 8
#: Conversation ids in one piece of the list that is hashed for a node.
PIECE = 50_000
TURNS = [f"turn_{n}" for n in range(1, BLOCK + 1)]
#: Bytes of a turn id that name the turn; its number of words follows.
DIGEST = 16


def turn_id(role: str, text: str) -> bytes:
    """Names a turn by what is said and by whom, and ends in its number of words."""
    said = text.encode("utf-8", "surrogatepass")
    digest = hashlib.md5(b"%d:%s%s" % (len(role), role.encode("utf-8", "surrogatepass"), said)).digest()
    return digest + len(said.split()).to_bytes(8, "big")


def turn_blocks(conversations: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` turn ids, at least one for every conversation.

    ``node`` names the turns of the rows before, ``before`` counts their number and
    ``words_before`` their words; ``n_turns`` and ``n_words`` are those of the whole
    conversation. ``end`` names the whole conversation and stands in its last row.
    """
    names = ["conv_id", "node", "before", "words_before", "n_turns", "n_words", "end", *TURNS]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                ids = [turn_id(t["role"] or "", t["text"] or "") if t else turn_id("", "") for t in turns.as_py() or ()]
                words = [int.from_bytes(i[DIGEST:], "big") for i in ids]
                node, seen = b"", 0
                for begin in range(0, max(1, len(ids)), BLOCK):
                    some = ids[begin:begin + BLOCK]
                    after = hashlib.md5(node + b"".join(some)).digest() if some else node
                    rows.append((conv_id, node, begin, seen, len(ids), sum(words),
                                 after if begin + BLOCK >= len(ids) else None, *some, *[None] * (BLOCK - len(some))))
                    node, seen = after, seen + sum(words[begin:begin + BLOCK])
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 4, *[pa.binary()] * (BLOCK + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    kinds = ["long", "binary", *["long"] * 4, *["binary"] * (BLOCK + 1)]
    rows = conversations.select(F.col("conv_id").cast("long"), "turns")
    return rows.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def words_of(turn: Column) -> Column:
    """The number of words that a turn id ends in; 0 for NULL."""
    return F.coalesce(F.conv(F.hex(F.substring(turn, DIGEST + 1, 8)), 16, 10).cast("long"), F.lit(0))


def every_prefix(blocks: DataFrame, **sums: str) -> DataFrame:
    """One row for each node of the tree, with ``sums``, SQL aggregates over the conversations in it.

    ``key`` and ``parent_key`` name the node and the one above it, and
    ``words_above`` counts the words on the way there, without its own last turn.
    """
    rows = blocks.sparkSession.sql(f"""
        SELECT node, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, max(before) AS before,
               max(words_before) AS words_before, {", ".join(f"{text} AS {name}" for name, text in sums.items())}
        FROM {{blocks}} GROUP BY node, ROLLUP ({", ".join(TURNS)})""", blocks=blocks)
    turns, level = [F.col(name) for name in TURNS], F.col("level")
    last = F.get(F.array(*turns), level - 1)
    above = [F.when(level > n, turn) for n, turn in enumerate(turns, 1)]

    def name(*ids: Column) -> Column:
        return F.unhex(F.md5(F.concat("node", *(F.coalesce(i, F.lit(b"")) for i in ids))))

    # Shorter conversations have no turn at the deeper levels. What all turns before a row share is a node of the row before.
    return (rows.filter(last.isNotNull() | ((level == 0) & (F.col("before") == 0)))
            .select((F.col("before") + level).alias("depth"), *sums,
                    F.when(level == 0, F.col("node")).otherwise(name(*turns)).alias("key"),
                    F.when(level == 1, F.col("node")).when(level > 1, name(*above)).alias("parent_key"),
                    reduce(Column.__add__, map(words_of, above), F.col("words_before")).alias("words_above")))


def hashed_ends(blocks: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of nodes where conversations end: a digest of their ids, ascending, with commas between.

    The list is put together in pieces, so no row holds the ids of all copies of a
    conversation; the pieces of a node are hashed one after another.
    """
    pieces = (blocks.filter(F.col("end").isNotNull()).groupBy("end", F.floor(F.col("conv_id") / PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha = None, hashlib.sha256()
        for frame in frames:
            done = []
            for end, ids in zip(frame["end"], frame["ids"]):
                if end == key:
                    sha.update(b",")
                else:
                    done.append((key, sha.hexdigest()))
                    key, sha = end, hashlib.sha256()
                sha.update(ids.encode())
            yield pd.DataFrame([row for row in done if row[0] is not None], columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "ends_sha256"])

    return (pieces.repartition("end").sortWithinPartitions("end", "piece")
            .select("end", "ids").mapInPandas(digest, "key binary, ends_sha256 string"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every sequence of turns that conversations begin with, as a node of a tree.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``(role, text)``
    in order. A node is named by the smallest ``conv_id`` in it and its depth; the
    root has depth 0 and holds all. ``parent_conv_id`` is the parent's (the root
    has none), ``n_convs`` counts the conversations in the node, ``n_children`` the
    nodes right below and ``n_leaves`` those without children at or below it.
    ``saved_tokens`` are the words at or below it that need no second reading if
    every node is read once. ``ends_sha256`` is a digest of the ids that end there.

    NULL roles and texts count as empty ones, and NULL or empty ``turns`` as a
    conversation that ends in the root. Rows without an id are left out, and a
    repeated row counts once; different rows must have different ids. An empty table
    has no nodes.
    """
    blocks = materialize(turn_blocks(conversations.filter(F.col("conv_id").isNotNull())).distinct(), "turns")
    owned = (every_prefix(blocks, conv_id="min(conv_id)", deepest="max(n_turns)")
             .groupBy("conv_id").agg(F.min("words_above").alias("shared"), F.max(F.col("deepest") == F.col("depth")).alias("leaf")))
    # A conversation that owns no node is a copy of an earlier one, or its beginning, and shares all its words.
    placed = blocks.join(owned, "conv_id", "left").withColumns({
        "shared": F.coalesce("shared", "n_words"), "leaf": F.coalesce("leaf", F.lit(False)).cast("long")})
    nodes = materialize(
        every_prefix(placed, conv_id="min(conv_id)", n_convs="count(*)", n_leaves="sum(leaf)",
                     shared_by_others="sum(shared) - min(shared)")
        .withColumn("saved_tokens", F.col("shared_by_others") - (F.col("n_convs") - 1) * F.col("words_above"))
        .drop("shared_by_others", "words_above"), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    # Most nodes may lie right below the root, whose name needs no join: it is the smallest id of all.
    root = nodes.filter("depth = 0").select("conv_id").head()
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("owner"))
    above = F.when(F.col("depth") > 1, F.col("parent_key")).otherwise(F.col("key"))
    parent = F.when(F.col("depth") == 1, F.lit(root and root.conv_id)).when(F.col("depth") > 1, F.col("owner"))
    return (nodes.withColumn("above", above).join(parents, "above")
            .join(children, "key", "left").join(hashed_ends(blocks), "key", "left")
            .select("conv_id", F.col("depth").cast("long"), parent.cast("long").alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
