"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A 64-bit fingerprint is cut into two halves. When two fingerprints differ in at
most three bits, one of the halves differs in at most one, so the halves agree
once that bit is left out. Every half is therefore indexed once for each bit it
can leave out. Fingerprints that meet under a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.session import materialize

SEED = 42
#: Shingles whose bits are counted in one go.
CHUNK = 1 << 16
#: The two halves reach this distance: of three bits, one half has at most one.
MAX_BITS = 3


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The SimHash of a text in UTF-8: a bit is set if it is set in over half of the shingles' hashes.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(words, len(parts)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[begin:begin + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint's 64 bits as a signed long."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, fingerprint long")


def spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected by differences of at most ``max_bits``.

    Each fingerprint is reached once, so there are fewer links than members
    however many pairs are close.
    """
    rest = np.unique(members).view(np.uint64)
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                front.extend(found)
                yield np.full(len(found), at).view(np.int64), found.view(np.int64)


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links among the distinct ``fingerprint`` values, enough to connect all within ``max_bits``."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"two halves find differences of up to {MAX_BITS} bits")
    half = F.col("half")
    value = F.expr("shiftrightunsigned(fingerprint, 32 * half)").bitwiseAND(F.lit(0xFFFFFFFF))
    without = value.bitwiseAND(F.expr("~shiftleft(1L, bit)"))
    variants = (
        prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("variant"))
        .withColumns({"half": F.expr("variant div 32").cast("int"), "bit": F.col("variant") % 32})
        .select((F.col("variant").cast("long") * F.lit(1 << 32) + without).alias("signature"), "fingerprint")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by signature; those of the last one wait for the next frame."""
        waiting = np.zeros((0, 2), np.int64)
        for last, frame in _with_last(frames):
            rows = np.concatenate([waiting, frame.to_numpy(np.int64)]) if frame is not None else waiting
            if not len(rows):
                continue
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1))
            sizes = np.diff(starts, append=len(rows))
            if not last:
                waiting, starts, sizes = rows[starts[-1]:], starts[:-1], sizes[:-1]
            shared = sizes > 1
            links = [link for begin, size in zip(starts[shared], sizes[shared])
                     for link in spanning_links(rows[begin:begin + size, 1], max_bits)]
            if links:
                yield pd.DataFrame({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})

    return variants.repartition("signature").sortWithinPartitions("signature").mapInPandas(compare, "a long, b long")


def _with_last(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame | None]]:
    """Every frame, then once more nothing, marked as the last."""
    for frame in frames:
        yield False, frame
    yield True, None


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Fingerprints are linked when they differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Texts without words, NULL ones included, share fingerprint 0 and
    so one component. A row without ``doc_id`` never names a component. Only
    ``doc_id`` and ``text`` are read; repeated rows come back repeated.
    """
    rows = materialize(fingerprints(documents, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = materialize(distinct.join(found, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "components")
    named = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
