"""A quality classifier trained by co-training.

Two logistic models see a document from different sides: one its text, by form and
by words, the other only its metadata. In every round both score all unlabelled
documents; each labels some that it is surest of, and the other learns from them.
Labelled documents that neither has seen then calibrate both and weigh them
against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm import logistic
from tickvault.llm.sampling import labelled_ids, one_of_near_copies, rows_of_ids
from tickvault.llm.text import code_points
from tickvault.session import materialize

#: Labelled documents of each label that training reads.
PER_LABEL = 3000
ROUNDS = 6
#: Documents, of all unlabelled ones, that each model may label in a round; how sure it must be; what they weigh.
PICKS, SURE, WORTH = 400, 0.95, 0.5
#: Words are counted by hash in so many places.
PLACES = 1 << 16
METADATA = ("lang", "source", "n_chars")
SENTENCE_ENDS = (".", "!", "?", ":", "…", "。")


def _kinds() -> np.ndarray:
    """Kind of each code point: 0 space, 1 lower-case or uncased letter, 2 capital, 3 digit, 4 common sign, 5 other."""
    kinds = np.full(0x110000, 5, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            kinds[point] = 2 if char.isupper() else 1
        elif char.isspace():
            kinds[point] = 0
        elif char.isdigit():
            kinds[point] = 3
        elif char in ".,;:'\"-?()":
            kinds[point] = 4
    return kinds


_KINDS: list[np.ndarray] = []


@dataclass
class WordCounts:
    """In how many labelled documents words occur, by hashed word: row 0 counts bad documents, row 1 good ones."""

    seen: np.ndarray
    documents: np.ndarray

    def leaning(self, words: set[str], own: int = -1) -> float:
        """How much a text's words lean to good documents, as mean log-odds; unknown words are neutral.

        ``own`` is the label under which the text itself was counted; that count is left out.
        """
        at = places(words)
        if not len(at) or not self.documents.all():
            return 0.0
        bad, good = self.seen[:, at] - (np.arange(2) == own)[:, None]
        usual = self.documents[1] / self.documents.sum()
        return float(np.mean(np.log((good + 2 * usual) / (bad + 2 * (1 - usual)) * (1 - usual) / usual)))


def places(words: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((crc32(word.encode("utf-8", "surrogatepass")) % PLACES for word in words), np.int64, len(words)))


def text_features(text: str | None, counts: WordCounts, own: int = -1) -> list[float]:
    """What a text says of itself: signs, capitals, digits, repetition, word length, sentence ends, and its words."""
    if not _KINDS:
        _KINDS.append(_kinds())
    text = text or ""
    space, lower, upper, digits, signs, other = np.bincount(_KINDS[0][code_points(text)], minlength=6).tolist()
    chars, letters = max(1, len(text) - space), max(1, lower + upper)
    words = text.split()
    count = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / count
    lines = [line for line in text.split("\n") if line.strip()]
    ended = sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines) / max(1, len(lines))
    return [min(1.0, 4 * other / chars), upper / letters, digits / chars, signs / chars, again,
            1 - np.log1p(len(set(words))) / np.log1p(count), min(20.0, chars / count) / 20, ended, float(count < 5),
            counts.leaning(set(words), own)]


@dataclass
class QualityModel:
    """Weights of both views, learnt counts of words and rates of metadata values, and how the views combine."""

    words: WordCounts
    text: np.ndarray
    metadata: np.ndarray
    rates: dict[tuple[str, str], float]
    usual: float
    views: np.ndarray

    def metadata_features(self, rows: list[tuple]) -> np.ndarray:
        return np.array([[*(self.rates.get((name, str(value)), self.usual) for name, value in zip(METADATA, row[:2])),
                          np.log1p(max(0.0, float(row[2] or 0))) / 10, float(row[2] is None)] for row in rows], float).reshape(-1, 4)

    def score(self, texts: list[str | None], rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both views' scores and the combined one, each the probability of good quality."""
        by_text = logistic.probability(np.array([text_features(t, self.words) for t in texts], float).reshape(-1, len(self.text) - 1), self.text)
        by_metadata = logistic.probability(self.metadata_features(rows), self.metadata)
        return by_text, by_metadata, logistic.probability(_logits(by_text, by_metadata), self.views)


def _logits(*views: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log(np.clip(v, 1e-4, 1 - 1e-4) / (1 - np.clip(v, 1e-4, 1 - 1e-4))) for v in views])


def _confident(pool: DataFrame, model: QualityModel, turn: int) -> list:
    """For each view, documents of all of ``pool`` that it is surest of, as rows with ``view`` and ``guess``.

    Documents are hashed into ``PICKS`` slots, anew in every round, and the surest of each slot is taken.
    """

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_text = np.array(batch.column("by_text").to_pylist(), float).reshape(batch.num_rows, -1)
            for view, scores in enumerate((logistic.probability(by_text, model.text),
                                           logistic.probability(model.metadata_features(_metadata_of(batch)), model.metadata))):
                sure = pa.array(np.maximum(scores, 1 - scores) >= SURE)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(scores), view, np.int32)), pa.array(scores)],
                                                 [*batch.schema.names, "view", "guess"]).filter(sure)

    schema = ", ".join(f"{name} {kind}" for name, kind in pool.dtypes)
    chance = F.xxhash64("doc_id", F.lit(turn))
    order = F.struct(F.round(F.abs(F.col("guess") - 0.5), 2), chance)
    found = pool.mapInArrow(guess, f"{schema}, view int, guess double")
    return (found.groupBy("view", F.pmod(chance, F.lit(PICKS)).alias("slot"))
            .agg(F.max_by(F.struct("doc_id", "by_text", *METADATA, "guess"), order).alias("pick"))
            .orderBy("view", "slot").select("view", "pick.*").collect())


def co_train(model: QualityModel, pool: DataFrame, by_text: np.ndarray, by_metadata: np.ndarray, target: np.ndarray, worth: np.ndarray) -> None:
    """Fit both views of ``model`` on labelled rows and on what each tells the other about ``pool``."""
    learnt: tuple[dict, dict] = ({}, {})
    for turn in range(ROUNDS + 1):
        for view, features in enumerate((by_text, by_metadata)):
            told = list(learnt[view].values())
            weights = logistic.fit(np.vstack([features, *(row for row, _ in told)]), np.append(target, [goal for _, goal in told]),
                                   np.append(worth, np.full(len(told), WORTH)))
            if view:
                model.metadata = weights
            else:
                model.text = weights
        for row in _confident(pool, model, turn) if turn < ROUNDS else ():
            other = 1 - row.view
            seen = model.metadata_features([tuple(row[name] for name in METADATA)])[0] if other else np.array(row.by_text)
            learnt[other].setdefault(row.doc_id, (seen, float(row.guess > 0.5)))


def _count_words(sample: DataFrame, label: str) -> WordCounts:
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, value in zip(batch.column("text").to_pylist(), batch.column(label).to_pylist()):
                at = places(set((text or "").split()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), value, np.int32)), pa.array(at)], ["label", "at"])

    seen = np.zeros((2, PLACES), np.int64)
    for row in sample.mapInArrow(look, "label int, at long").groupBy("label", "at").count().collect():
        seen[row["label"], row["at"]] = row["count"]
    sizes = dict(sample.groupBy(label).count().collect())
    return WordCounts(seen, np.array([sizes.get(0, 0), sizes.get(1, 0)]))


def _with_features(documents: DataFrame, counts: WordCounts, label: str) -> DataFrame:
    """``(doc_id, label, metadata, by_text)`` of every row; a label of -1 stands for none."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text, counts, own) for text, own in zip(batch.column("text").to_pylist(), batch.column(label).to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", label, *METADATA)), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", label, *METADATA, "by_text"])

    return documents.select("doc_id", F.col(label).cast("int").alias(label), "text", *METADATA).mapInArrow(
        look, f"doc_id {dict(documents.dtypes)['doc_id']}, {label} int, lang string, source string, n_chars double, by_text array<double>")


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Train on ``documents``; ``labels(doc_id, label)`` marks some 1 for good and 0 for bad.

    At most ``PER_LABEL`` labelled documents of each kind are read, near copies
    once; all others take part in every round. Without labels of both kinds
    every document scores as the labels there are say, or as good where there
    are none. NULL texts count as empty ones, and rows without an id are scored
    but not learnt from.
    """
    labels = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = dict(labels.groupBy(label).count().collect())
    total = sum(sizes.values())
    usual = (sizes.get(1, 0) + 1) / (total + 1)
    nothing = WordCounts(np.zeros((2, PLACES), np.int64), np.zeros(2, np.int64))
    texts = documents.select("doc_id", "text", *_metadata())
    sample = materialize(rows_of_ids(texts, labelled_ids(labels, label, per_label=PER_LABEL)), "labelled") if len(sizes) == 2 else None
    counts = nothing if sample is None else _count_words(sample := materialize(one_of_near_copies(sample), "labelled"), label)
    if not counts.documents.all():
        constant = -40.0 if set(sizes) == {0} else 40.0
        return QualityModel(nothing, np.zeros(11), np.zeros(5), {}, usual, np.array([0.0, 0.0, constant]))
    rows = sorted(_with_features(sample, counts, label).collect(), key=lambda r: (r.doc_id, r[label]))
    target = np.array([row[label] for row in rows], int)
    worth = np.array([sizes[value] / counts.documents[value] for value in target])
    worth /= worth.mean()
    # Every fourth labelled row is kept for calibration.
    kept = np.arange(len(rows)) % 4 == 3
    sums: dict[tuple[str, str], list[float]] = {}
    for row, goal, weight, held in zip(rows, target, worth, kept):
        for name in METADATA[:2] if not held else ():
            seen = sums.setdefault((name, str(row[name])), [0.0, 0.0])
            seen[0] += weight * goal
            seen[1] += weight
    rates = {key: (good + 20 * usual) / (all_ + 20) for key, (good, all_) in sums.items()}
    model = QualityModel(counts, np.zeros(1), np.zeros(1), rates, usual, np.array([1.0, 1.0, 0.0]))
    by_text = np.array([row.by_text for row in rows], float)
    by_metadata = model.metadata_features([tuple(row[name] for name in METADATA) for row in rows])
    pool = materialize(_with_features(texts.filter(F.col("doc_id").isNotNull()).withColumn(label, F.lit(-1)), counts, label).drop(label)
                       .join(labels.select("doc_id"), "doc_id", "left_anti"), "unlabelled")
    co_train(model, pool, by_text[~kept], by_metadata[~kept], target[~kept], worth[~kept])
    if kept.any():
        views = _logits(logistic.probability(by_text[kept], model.text), logistic.probability(by_metadata[kept], model.metadata))
        model.views = logistic.fit(views, target[kept], worth[kept])
    return model


def _metadata() -> list:
    return [F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("double")]


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, text_score, metadata_score, score)`` for every row; NULL texts score as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column("text").to_pylist(), _metadata_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)],
                                             ["doc_id", "text_score", "metadata_score", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text", *_metadata()).mapInArrow(
        score, "doc_id long, text_score double, metadata_score double, score double")


def _metadata_of(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(batch.column(name).to_pylist() for name in METADATA)))


def good_documents(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, that score at least ``least``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text").to_pylist(), _metadata_of(batch))[2]
            yield batch.filter(pa.array(score >= least))

    return documents.mapInArrow(choose, documents.schema)
