"""Benchmark passages in documents, found by q-gram counts and banded alignment.

Benchmark items are cut into overlapping windows. If a window occurs in a text
with at most ``k`` edits, the two share at least ``length - q + 1 - k * q``
q-grams, all within ``k`` diagonals of each other. So shared q-grams are counted
in overlapping bands of diagonals, and only bands that reach the bound are
aligned. Case, punctuation and white space make no difference.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.text import code_points, text_slices

#: Characters of a q-gram, and of a window.
Q, WINDOW = 12, 100
#: Edits allowed for each character of a window.
EDIT_SHARE = 0.06
#: Characters of the benchmark that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
#: Characters that are searched in one go.
SEGMENT = 500_000
#: Places of shared q-grams that are counted in one go; repetitive texts have very many.
HITS = 1_000_000
#: Stands between texts and occurs in no item.
BREAK = 0xFFFFFFFF

Items = tuple[tuple[int, str], ...]


@functools.lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """Each code point's lower-case letter or digit; 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters, with one 0 for each run of anything else, and their places in the text."""
    codes = folded()[code_points(text)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    places = np.flatnonzero(keep)
    return codes[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` codes from each place on."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    base = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4)]
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * base[0] + one[1:]
    four = two[:-2] * base[1] + two[2:]
    eight = four[:-4] * base[2] + four[4:]
    mixed = eight[:-4] * base[2] + four[8:]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


class BenchmarkIndex:
    """The different windows of the items, which items have them, and where their q-grams are."""

    def __init__(self, items: Items):
        self.item_ids = [item for item, _ in items]
        owners: dict[bytes, set[int]] = {}
        for owner, (_, text) in enumerate(items):
            codes, _ = normalise(text)
            codes = np.trim_zeros(codes)
            if len(codes) < Q:
                continue
            last = max(0, len(codes) - WINDOW)
            for begin in sorted({*range(0, last, WINDOW // 2), last}):
                owners.setdefault(codes[begin:begin + WINDOW].tobytes(), set()).add(owner)
        windows = [np.frombuffer(window, np.uint32) for window in owners]
        self.owners = [np.array(sorted(items), np.int64) for items in owners.values()]
        self.length = np.array([len(w) for w in windows], np.int64)
        self.edits = (self.length * EDIT_SHARE).astype(np.int64)
        self.edits = np.minimum(self.edits, (self.length - Q) // Q)  # so that at least one shared q-gram is asked for
        self.bound = self.length - Q + 1 - self.edits * Q
        self.codes = np.full((len(windows), WINDOW), BREAK, np.uint32)
        hashes = []
        for row, window in enumerate(windows):
            self.codes[row, :len(window)] = window
            hashes.append(gram_hashes(window))
        counts = np.array([len(h) for h in hashes], np.int64)
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.window = np.repeat(np.arange(len(windows)), counts)[order]
        self.place = (np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.grams >> np.uint64(42)] = True

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the first diagonals of bands that hold enough of their q-grams."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.likely[hashes >> np.uint64(42)])
        gram = np.searchsorted(self.grams, hashes[at])
        same = (gram < len(self.grams)) & (self.grams[np.minimum(gram, len(self.grams) - 1)] == hashes[at])
        at, gram = at[same], gram[same]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        before = np.cumsum(self.times[gram])
        cuts = np.searchsorted(before, np.arange(HITS, before[-1] if len(before) else 0, HITS))
        for at, gram in zip(np.split(at, cuts), np.split(gram, cuts)):
            times = self.times[gram]
            hit = np.repeat(self.first[gram] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            window = self.window[hit]
            diagonal = np.repeat(at, times) - self.place[hit] + WINDOW
            step = self.edits[window] + 1
            # Bands are two steps wide and begin a step apart, so any k + 1 neighbouring diagonals lie in one.
            for shift in (0, 1):
                band = diagonal // step - shift
                found.append(np.unique(window * (len(codes) + 2 * WINDOW + 2) + band + 1, return_counts=True))
        key = np.concatenate([k for k, _ in found])
        count = np.concatenate([c for _, c in found])
        key, where = np.unique(key, return_inverse=True)
        count = np.bincount(where, count, minlength=len(key)).astype(np.int64)
        window, band = np.divmod(key, len(codes) + 2 * WINDOW + 2)
        enough = count >= self.bound[window]
        window, band = window[enough], band[enough] - 1
        return window, band * (self.edits[window] + 1) - WINDOW

    def align(self, codes: np.ndarray, window: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits between each window and the text along its band, and where it begins there."""
        most = int(self.edits.max()) if len(self.edits) else 0
        width = 4 * most + 3
        begin = diagonal - most
        padded = np.concatenate([np.full(2 * WINDOW, BREAK, np.uint32), codes, np.full(3 * WINDOW, BREAK, np.uint32)])
        lanes = np.arange(width)
        cost = np.zeros((len(window), width), np.int32)
        result, where = np.zeros(len(window), np.int64), np.zeros(len(window), np.int64)
        for row in range(WINDOW):
            text = padded[(begin + row + 2 * WINDOW)[:, None] + lanes]
            step = cost + (text != self.codes[window, row][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - lanes, axis=1) + lanes
            done = self.length[window] == row + 1
            if done.any():
                result[done], where[done] = cost[done].min(axis=1), cost[done].argmin(axis=1)
        return result, begin + where

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Rows ``(item, begin, end, edits)`` of windows that occur in the text within their edits."""
        rows = [np.zeros((0, 4), np.int64)]
        for start in range(0, len(codes) if len(self.owners) else 0, SEGMENT):
            part = codes[start:start + SEGMENT + 2 * WINDOW]
            window, diagonal = self.candidates(part)
            for first in range(0, len(window), 20_000):
                some = window[first:first + 20_000]
                edits, begin = self.align(part, some, diagonal[first:first + 20_000])
                fits = edits <= self.edits[some]
                some, begin = some[fits], np.clip(begin[fits], 0, len(part) - 1)
                end = np.minimum(begin + self.length[some], len(part))
                same = [self.owners[window] for window in some]
                times = [len(items) for items in same]
                place = np.repeat(np.stack([begin + start, end + start, edits[fits]], axis=1), times, axis=0)
                rows.append(np.column_stack([np.concatenate([*same, np.zeros(0, np.int64)]), place]))
        return np.concatenate(rows)


@functools.lru_cache(maxsize=1)
def benchmark_index(items: Items) -> BenchmarkIndex:
    """The index of these items; a Python worker builds it once."""
    return BenchmarkIndex(items)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items with a text, a bounded number of characters at a time."""
    block, chars = [], 0
    for row in benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if chars and chars + len(row.text) > BLOCK_CHARS:
            yield tuple(block)
            block, chars = [], 0
        block.append((row.item_id, row.text))
        chars += len(row.text)
    yield tuple(block)


def leaks_of(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int]]:
    """``(row, item, begin, end, edits)`` for every text and item that share a passage."""
    every = texts.to_pylist()
    return [(part.start + row, *found) for part in text_slices(every, SEGMENT)
            for row, *found in _leaks_of_slice(every[part], benchmark_index(items))]


def _leaks_of_slice(texts: list[str | None], index: BenchmarkIndex) -> list[tuple[int, int, int, int, int]]:
    parts, places, starts, at = [], [], [], 0
    for text in texts:
        codes, own = normalise(text or "")
        parts += [codes, np.array([BREAK], np.uint32)]
        places.append(own)
        starts.append(at)
        at += len(codes) + 1
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for item, begin, end, edits in index.search(np.concatenate(parts)).tolist() if parts else []:
        row = int(np.searchsorted(starts, begin, side="right")) - 1
        own = places[row]
        if not len(own):
            continue
        first, last = (int(own[min(len(own) - 1, max(0, x - starts[row]))]) for x in (begin, end - 1))
        old = found.get((row, item), (first, last + 1, edits))
        found[row, item] = (min(first, old[0]), max(last + 1, old[1]), min(edits, old[2]))
    return [(row, index.item_ids[item], *span) for (row, item), span in sorted(found.items())]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, begin, end, edits)`` for each document and each item it holds a passage of.

    ``begin`` and ``end`` span the passages found, in characters of the text, to
    within the edits allowed; ``edits`` is the least of any window. Whole texts
    are searched. NULL texts, and items of fewer than ``Q`` letters, match
    nothing. A benchmark too large for one pass is looked for in several.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, begin long, end long, edits long"

    def searched(items: Items) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = leaks_of(batch.column("text"), items)
                row, *rest = (pa.array(x, pa.int64()) for x in (zip(*found) if found else [()] * 5))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), *rest],
                                                 ["doc_id", "item_id", "begin", "end", "edits"])

        return rows.mapInArrow(search, schema)

    return functools.reduce(DataFrame.union, map(searched, item_blocks(benchmark)))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, whose text holds no passage of the benchmark."""

    def cleaned(rows: DataFrame, items: Items) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = {found[0] for found in leaks_of(batch.column("text"), items)}
                yield batch.filter(pa.array([row not in held for row in range(batch.num_rows)], pa.bool_()))

        return rows.mapInArrow(clean, rows.schema)

    return functools.reduce(cleaned, item_blocks(benchmark), documents)
