"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are spread over lists around centroids fitted on a bounded sample. A
query looks at its nearest lists. How near its neighbours are at least is known
from the sample before the first list is read. In a list the vectors, turned by a
random rotation, are read in blocks of columns: the distance over the columns so
far estimates the whole distance, and a hypothesis test abandons a candidate as
soon as it is all but surely farther than that. What is left is scored exactly on
the original vectors.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the centroids are fitted on.
SAMPLE = 20_000
#: Lists at most; their number grows with the square root of the table up to here.
MAX_LISTS = 4096
#: Vectors, and queries, that meet in one task at most.
BLOCK_ROWS = 8192
#: Columns that are read before each test.
COLUMNS = 16
#: How sure a test must be: standard deviations of the estimate that it allows for.
CAUTION = 2.1
#: Mixes the bits of an id before rows are dealt out by it.
MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is taken out first, so squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, lists: int, least: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by spherical k-means, and how many sample rows each has.

    Every centroid left has at least ``least`` sample rows, so a probed list is
    never without candidates.
    """
    points = unit(sample)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:lists]]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        filled = np.abs(sums).max(axis=1) > 1e-9
        centroids = unit(sums[filled])
    while True:
        size = np.bincount((points @ centroids.T).argmax(axis=1), minlength=len(centroids))
        if len(centroids) == 1 or size.min() >= least:
            return centroids, size
        centroids = np.delete(centroids, size.argmin(), axis=0)


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, limits: np.ndarray, k: int, chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row, by index, that may be among the query's ``k`` nearest.

    All are rotated unit vectors. ``limits`` bounds the squared distance of each
    query's ``k``-th neighbour and is tightened as rows are read. ``chunk`` pairs
    are looked at together, a block of columns at a time; pairs whose partial
    distance is too large for the limit are given up.
    """
    width, kept, limits = queries.shape[1], [], limits.copy()
    step = max(1, chunk // max(1, len(queries)))
    for begin in range(0, len(rows), step):
        block = rows[begin:begin + step]
        partial, alive = np.zeros((len(queries), len(block))), np.ones((len(queries), len(block)), bool)
        for column in range(0, width, COLUMNS):
            end = min(width, column + COLUMNS)
            ours, theirs = queries[:, column:end], block[:, column:end]
            partial += (ours**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1) - 2 * ours @ theirs.T
            slack = (1 + CAUTION / math.sqrt(end)) ** 2 if end < width else 1 + 1e-6
            alive &= partial <= (limits * slack * end / width + 1e-12)[:, None]
            near = alive.any(axis=0)
            if not near.all():
                # Rows that no query wants any more are not read further.
                block, partial, alive = block[near], partial[:, near], alive[:, near]
                rows_left = np.flatnonzero(near) if column == 0 else rows_left[near]
            elif column == 0:
                rows_left = np.arange(len(block))
        query, at = np.nonzero(alive)
        kept.append((query, rows_left[at] + begin))
        order = np.lexsort((partial[query, at], query))
        last = np.searchsorted(query, np.arange(len(queries))) + k - 1
        enough = np.bincount(query, minlength=len(queries)) >= k
        limits[enough] = np.minimum(limits[enough], partial[query, at][order][last[enough]])
    return np.concatenate([q for q, _ in kept]), np.concatenate([r for _, r in kept])


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, *more: Column) -> DataFrame:
    """``(id, vector, ...)`` of rows that can be compared.

    Rows without an id, and vectors that are NULL, zero, or hold a NULL or
    non-finite component, are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return table.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite
                        & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), *more)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", probe_share: float = 0.65, min_probes: int = 32) -> DataFrame:
    """The ``k`` nearest rows by cosine for every query: ``(query_id, rank, vec_id, score)``.

    Queries are the rows where ``is_query`` holds, candidates all rows but the
    query's own; ties go to the smaller id. Each query looks at ``min_probes``
    lists or ``probe_share`` of them, whichever is more. Only the ``k + 1``
    smallest ids of equal vectors are candidates, since no answer needs more.
    Repeated rows count once. Vectors of another length than the table's most
    common one take no part, nor do those that ``usable_vectors`` leaves out. An
    empty table gives an empty result.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_column, vector_column, is_query.alias("is_query"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").head()
    columns = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], columns)
    rows = rows.filter(F.size("vector") == widths["width"])
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = (rows.groupBy("vector", "id").agg(F.lit(1)).select("id", "vector")
                  .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    total = widths["count"]
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()])
    lists = min(MAX_LISTS, len(sample) // 32, math.isqrt(total) // 2) or 1
    sample = np.unique(sample, axis=0)
    centroids, size = fit_centroids(sample, lists, least=k + 1)
    known = unit(sample)
    blocks = np.ceil(size * (total / size.sum()) / BLOCK_ROWS).astype(int)
    probes = min(len(centroids), max(min_probes, math.ceil(len(centroids) * probe_share)))
    queries_each = rows.filter("is_query").count() * probes / len(centroids)
    query_blocks = max(1, math.ceil(queries_each / BLOCK_ROWS))

    def place(frames, nearest: int):
        """Each row once for every list, block of candidates and block of queries where it is needed."""
        for frame in frames:
            if not len(frame):
                continue
            near = unit(np.stack(frame["vector"].to_numpy())) @ centroids.T
            chosen = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest] if nearest < len(centroids) else np.tile(np.arange(len(centroids)), (len(frame), 1))
            own = frame["id"].to_numpy()
            row, which = np.repeat(np.arange(len(frame)), chosen.shape[1]), chosen.ravel()
            # A candidate lies in one block of its list and meets every block of queries; a query the other way round.
            fixed, other = (blocks[which], np.full(len(which), query_blocks)) if nearest == 1 else (np.full(len(which), query_blocks), blocks[which])
            again = np.repeat(np.arange(len(which)), other)
            nth = np.arange(len(again)) - np.repeat(np.cumsum(other) - other, other)
            mine = ((own[row].astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64) % fixed)[again]
            a, b = (mine, nth) if nearest == 1 else (nth, mine)
            placed = frame.iloc[row[again]].assign(list=which[again], block=a, query_block=b)
            if "limit" in placed:
                # Every list has more than k vectors. In the nearest one none is given up, so a query always finds k.
                placed["limit"] = placed["limit"].where(placed["list"] != near.argmax(axis=1)[row[again]], math.inf)
            yield placed

    def only_nearest(frames):
        return place(frames, 1)

    def every_probe(frames):
        """Queries also learn how near the ``k + 1`` nearest vectors of the sample are, themselves included."""
        return place(map(with_limit, frames), max(2, probes) if len(centroids) > 1 else 1)

    def with_limit(frame: pd.DataFrame) -> pd.DataFrame:
        if not len(frame) or len(known) <= k:
            return frame.assign(limit=math.inf)
        near = np.concatenate([np.partition(unit(np.stack(part)) @ known.T, -k - 1, axis=1)[:, -k - 1]
                               for part in np.array_split(frame["vector"].to_numpy(), len(frame) // 512 + 1)])
        return frame.assign(limit=2 - 2 * near)

    def scan(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        turn = rotation(widths["width"])
        asked, there = (unit(np.stack(x["vector"].to_numpy())) for x in (queries, found))
        ids, own = found["id"].to_numpy(), queries["id"].to_numpy()
        query, row = adaptive_scan(asked @ turn, there @ turn, queries["limit"].to_numpy() + 1e-9, k + 1)
        other = ids[row] != own[query]
        query, row = query[other], row[other]
        score = np.einsum("ij,ij->i", asked[query], there[row])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": score[best]})

    placed = "id long, vector array<double>, list int, block int, query_block int"
    keys = ["list", "block", "query_block"]
    asked = rows.filter("is_query").select("id", "vector").distinct().mapInPandas(every_probe, "id long, vector array<double>, limit double, list int, block int, query_block int")
    met = asked.groupBy(*keys).cogroup(candidates.mapInPandas(only_nearest, placed).groupBy(*keys)).applyInPandas(
        scan, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
