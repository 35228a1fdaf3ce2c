"""Packing tokenized documents into training sequences by a plan over lengths.

Best fit runs over a histogram: how many pieces there are of each length, never
over the pieces themselves. The plan says, for runs of equal pieces, which
sequences take them and at which offset. A piece finds its place through its
rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CAPACITY = 2048
#: Id that ends every document.
END = 0
#: Pieces of one length are ranked in so many shares, so a frequent length spreads over tasks.
SHARES = 64
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Runs of Unicode white space too long for a regular expression that looks ahead.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: base64 token and rank on each line; the special token comes after them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, whatever it holds.

    A long run of white space is one unit of its own, but for its last character if more text follows.
    """
    ids, begin = [], 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        ids += encoding.encode(text[begin:blanks.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[blanks.start():end])
        begin = end
    return ids + encoding.encode(text[begin:], allowed_special="all")


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's token ids, cut only where longer than ``capacity``.

    A document is its text's ids and one end id; a NULL text is empty. Of a cut
    document the first piece is the shorter one. ``ids`` holds unsigned 32-bit
    little-endian numbers. The file at ``tokenizer_path`` must be readable on
    every worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), END], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((row, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            row, piece, start, length, ids = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Returns rows ``(length, rank, count, sequence, offset)``: the pieces of a
    length with ranks from ``rank`` on, ``count`` of them, go one each to the
    sequences from ``sequence`` on, all at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    free: list[int] = []  # sorted amounts of space left
    runs: dict[int, list[tuple[int, int]]] = {}  # of (sequence, count) by space left

    def put_back(space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in runs:
                bisect.insort(free, space)
                runs[space] = []
            runs[space].append((sequence, count))

    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                # Each new sequence takes as many pieces as fit before the next is begun.
                count = -(-left // (capacity // length))
                put_back(capacity, sequences, count)
                sequences += count
                at = len(free) - 1
            space = free[at]
            sequence, count = runs[space].pop()
            if not runs[space]:
                del runs[space], free[at]
            used = min(count, left)
            plan.append((length, rank, used, sequence, capacity - space))
            put_back(space, sequence + used, count - used)
            put_back(space - length, sequence, used)
            rank, left = rank + used, left - used
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences hold at most ``capacity`` tokens and are filled from offset 0
    without gaps. ``pieces`` is read twice, so hand over a written table. The
    driver sees one count for each length and share, whatever the number of pieces.
    An empty table stays empty.
    """
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)).cast("int")
    placed = pieces.withColumn("_share", share)
    counts = np.zeros((capacity + 1, SHARES), np.int64)
    for length, part, count in placed.groupBy("length", "_share").count().collect():
        counts[length, part] = count
    before = np.cumsum(counts, axis=1) - counts
    total = counts.sum(axis=1)
    plan = plan_sequences({int(n): int(total[n]) for n in np.flatnonzero(total)}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    most = int(total.max()) + 1
    begins = plan[:, 0] * most + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rank = before[length, part] + nth.to_numpy() - 1
        run = np.searchsorted(begins, length.to_numpy() * most + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": plan[run, 3] + rank - plan[run, 1], "offset": plan[run, 4]})

    ranked = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    return (placed.withColumn("_nth", F.row_number().over(ranked))
            .withColumn("_place", place("length", "_share", "_nth"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
