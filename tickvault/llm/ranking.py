"""The documents that match a text best by its words, found with K2-treaps.

Which word occurs in which document is a grid: a row for each word that is asked
for, a column for each document, and in every filled cell the word's impact there.
A K2-treap cuts the grid into quarters again and again and keeps, for every quarter
that isn't empty, the highest impact in it. A search follows the rows of all its
words at once from the whole range of documents into halves. The weighted sum of
the highest impacts bounds every score in a range, so the most promising ranges are
opened first, and those that can't reach the best documents found are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.llm.contamination import item_blocks
from tickvault.llm.text import text_slices
from tickvault.session import materialize

#: A document of average length counts as this long, and an empty one by ``LENGTH_SHARE`` less.
AVERAGE, LENGTH_SHARE = 100, 25
#: The highest impact a term can reach, times 1000, and how fast it gets there.
TOP, SATURATION = 1_000_000_000, 12
#: Characters of documents that are cut into terms in one go.
SEGMENT = 8_000_000
#: Document ranges that a search opens in one go.
STEP = 256
#: ASCII letters in lower case, digits and all of UTF-8's other bytes as they are, blanks for the rest.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: For a mask of quarters and a quarter: how many quarters of the mask come before it.
EARLIER = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)], np.int32)


def terms_of(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class K2Treap:
    """A square grid of positive numbers in quarters of quarters, each with its highest number.

    Cells of all levels stand in one list, the whole grid as number 1 and nothing
    as number 0. A cell keeps a mask of its quarters that aren't empty, the number of
    the first and the highest value.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, side: int):
        self.height = max(1, (side - 1).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= ((columns >> bit & 1) | (rows >> bit & 1) << 1) << 2 * bit
        order = np.argsort(code)
        code, best, mask, first = code[order], values[order], np.zeros(len(rows), np.uint8), np.zeros(len(rows), np.int64)
        levels = [(mask, first, best)]
        for _ in range(self.height if len(rows) else 0):
            parent = code >> 2
            first = np.flatnonzero(np.diff(parent, prepend=-1))
            mask = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first)
            best = np.maximum.reduceat(best, first)
            code = parent[first]
            levels.append((mask, first, best))
        levels.reverse()
        begins = 1 + np.cumsum([len(best) for _, _, best in levels])
        self.mask = np.concatenate([np.zeros(1, np.uint8), *(mask for mask, _, _ in levels)])
        self.first = np.concatenate([[0], *(first + begin for (_, first, _), begin in zip(levels, begins))]).astype(np.int32)
        self.best = np.concatenate([[0], *(best for _, _, best in levels)]).astype(np.int64)

    def top_columns(self, rows: np.ndarray, weights: np.ndarray, found: tuple[np.ndarray, np.ndarray], ids: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (scores and ids, best first) and the columns with the highest sums of weighted values in ``rows``.

        Only sums above 0 count. Of equal ones the column with the smaller of ``ids`` is better.
        """
        scores, names = found
        cells = np.full((1, len(rows)), min(1, len(self.best) - 1), np.int32)
        bound, level, begin = self.best[cells] @ weights, np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(bound):
            least = scores[-1] if len(scores) == k else 1
            hope = bound >= least
            bound, level, begin, cells = bound[hope], level[hope], begin[hope], cells[hope]
            some = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[some] = False
            open_cells, open_level = cells[some], level[some]
            quarter = (rows >> (self.height - 1 - open_level)[:, None] & 1) << 1
            mask, first = self.mask[open_cells], self.first[open_cells]
            halves = [np.where(mask >> (quarter | half) & 1, first + EARLIER[mask, quarter | half], 0) for half in (0, 1)]
            inner = np.concatenate(halves)
            inner_bound = self.best[inner] @ weights
            inner_level = np.tile(open_level + 1, 2)
            inner_begin = np.concatenate([begin[some] * 2, begin[some] * 2 + 1])
            done = (inner_level == self.height) & (inner_bound >= least)
            if done.any():
                scores, names = np.concatenate([scores, inner_bound[done]]), np.concatenate([names, ids[inner_begin[done]]])
                order = np.lexsort((names, -scores))[:k]
                scores, names = scores[order], names[order]
            more = inner_level < self.height
            bound, level = np.concatenate([bound[rest], inner_bound[more]]), np.concatenate([level[rest], inner_level[more]])
            begin, cells = np.concatenate([begin[rest], inner_begin[more]]), np.concatenate([cells[rest], inner[more]])
        return scores, names


def count_terms(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, times)``: how many terms a document has, and how often each of those in ``number``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts, SEGMENT):
                lengths, known = [], []
                for text in texts[part]:
                    terms = terms_of(text)
                    lengths.append(len(terms))
                    known.append(np.array([number[t] for t in terms if t in number], np.int64))
                row = np.repeat(np.arange(len(known)), [len(k) for k in known])
                key, times = np.unique(row * len(number) + np.concatenate([*known, np.zeros(0, np.int64)]), return_counts=True)
                ends = np.searchsorted(key, np.arange(len(known) + 1) * len(number))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                         for values in (key % max(1, len(number)), times)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], pa.array(lengths, pa.int64()), *lists],
                                                 ["doc_id", "length", "terms", "times"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>")


def _rank_for(documents: DataFrame, items: tuple[tuple[int, str], ...], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of ``items``."""
    wanted = {item: Counter(terms_of(text)) for item, text in items}
    number = {term: n for n, term in enumerate(sorted(set().union(*wanted.values())))}
    counted = materialize(count_terms(documents, number), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).head()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(number))], np.int64)
    asked = {item: (np.array([number[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for item, terms in wanted.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in asked}
        for batch in batches:
            ids, length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            terms, times = batch.column("terms"), batch.column("times")
            column = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            row, often = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
            relative = AVERAGE - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // max(1, n_terms)
            impact = TOP * often // (1000 * often + SATURATION * relative[column])
            treap = K2Treap(row, column, impact, max(len(number), len(ids)))
            for item, (rows, repeats) in asked.items():
                best[item] = treap.top_columns(rows, weight[rows] * repeats, best[item], ids, k)
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each item's text best, best first.

    Rare terms weigh more, repeated ones add less each time, and long documents
    count less. Only scores above 0 are listed; of equal ones the smaller ``doc_id``
    comes first. NULL and empty texts have no terms. Rows without an id are left
    out. Different texts with one ``item_id`` are one item. Repeated documents are
    ranked one by one. Items beyond some 20 million characters take another pass
    over the documents.
    """
    named = documents.filter(F.col("doc_id").isNotNull())
    whole = (items.filter(F.col("item_id").isNotNull()).groupBy("item_id")
             .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")))
    found = reduce(DataFrame.union, [materialize(_rank_for(named, block, k), "ranked") for block in item_blocks(whole)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
