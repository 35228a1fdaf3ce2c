"""Toxicity scores from a learnt lexicon that also matches misspelled terms.

Terms come from labelled documents: whole words, and stems shared by families of
words, with the words themselves for their misspellings. The lexicon is a trie.
Its intersection with the Levenshtein automata of one edit, two swapped letters
being one, is a single deterministic automaton, which reads every word of a
batch of texts side by side. A match then counts by what stands around it: between
quotation marks it is reported speech and counts apart from abuse, near other
matches it counts for more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm import logistic
from tickvault.llm.sampling import labelled_ids, one_of_near_copies, rows_of_ids
from tickvault.llm.text import code_points, text_slices
from tickvault.session import materialize

#: Labelled documents of each label that the model is fitted on.
PER_LABEL = 3000
#: A term is learnt if a harmless word would be spread as unevenly over the labels less often than this.
CHANCE = 1e-5
#: Letters of a stem.
STEMS = (4, 9)
#: Shorter words have too many neighbours to allow an edit.
FUZZY_LETTERS = 5
#: Characters on either side of a match that are its context.
CONTEXT = 60
BATCH = 2_000_000
QUOTES = "\"“”„«»‹›‘‚"
#: Signs that stand in for letters inside a word.
MASKS = "*@$"


@dataclass(frozen=True)
class Term:
    """A word, or with ``stem`` the beginning of words; ``weight`` is the log-odds that it is sure to add."""

    text: str
    stem: bool
    weight: float

    @property
    def edits(self) -> int:
        return int(not self.stem and len(self.text) >= FUZZY_LETTERS)


def learn_terms(documents: DataFrame, label: str) -> list[Term]:
    """Words and stems that mark the documents with ``label`` 1, from a bounded labelled sample."""
    words = documents.select(label, F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")) \
        .filter(F.length("word") >= 3)
    stems = F.transform(F.sequence(F.lit(STEMS[0]), F.greatest(F.lit(STEMS[0]), F.least(F.lit(STEMS[1]), F.length("word")))),
                        lambda n: F.struct(F.col("word").substr(F.lit(1), n).alias("text"), F.lit(True).alias("stem")))
    forms = F.concat(F.array(F.struct(F.col("word").alias("text"), F.lit(False).alias("stem"))),
                     F.when(F.length("word") >= STEMS[0], stems).otherwise(F.array().cast("array<struct<text:string,stem:boolean>>")))
    sizes = {row[0]: row[1] for row in documents.groupBy(label).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    share = lambda column, size: (column + 0.5) / (size + 1.0)
    surprise = lambda seen, size: F.when(seen > 0, seen * F.log(seen / (F.col("toxic") + F.col("clean")) * (toxic + clean) / size)).otherwise(0.0)
    found = (
        words.groupBy("word").agg(F.sum(F.col(label)).alias("toxic"), F.sum(1 - F.col(label)).alias("clean"))
        .select(F.explode(forms).alias("form"), "toxic", "clean")
        .groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("odds", F.log(share(F.col("toxic"), toxic) / share(F.col("clean"), clean)))
        .withColumn("sure", F.col("odds") - 1.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
        # Chernoff's bound on the chance that so many of a word's documents are toxic.
        .filter((F.col("sure") > 0.7) & (surprise(F.col("toxic"), toxic) + surprise(F.col("clean"), clean) > -math.log(CHANCE)))
        .orderBy(F.desc("toxic"), F.asc("form.stem"), F.desc(F.length("form.text")), "form.text")
        .collect()
    )
    terms: list[Term] = []
    whole: list[Term] = []
    chosen: dict[str, bool] = {}
    beginnings: set[str] = set()
    for row in found:
        text = row.form.text
        own = [text[:n] for n in range(1, len(text) + 1)]
        above = [chosen[part] for part in own if part in chosen]
        if not above and text not in beginnings:
            terms.append(Term(text, row.form.stem, row.sure))
            chosen[text] = row.form.stem
            beginnings.update(own)
        elif (word := Term(text, row.form.stem, row.sure)).edits and any(above):
            # Its stem finds the word as it is written; only the word itself finds its misspellings.
            whole.append(word)
    return terms + whole


@dataclass
class TermAutomaton:
    """The lexicon trie intersected with the Levenshtein automata, as transition tables."""

    terms: list[Term]
    benign: frozenset[str] = frozenset()
    code_of: np.ndarray = field(init=False)
    step: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)
    edits: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        children: list[dict[str, int]] = [{}]
        # Terms that end at a node: a whole word, and a stem.
        ends: list[int] = [-1]
        stems: list[int] = [-1]
        budget: list[int] = [0]
        for number, term in enumerate(self.terms):
            node = 0
            budget[0] = max(budget[0], term.edits)
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(-1)
                    stems.append(-1)
                    budget.append(0)
                node = children[node][letter]
                budget[node] = max(budget[node], term.edits)
            (stems if term.stem else ends)[node] = number
        letters = sorted({letter for node in children for letter in node})
        # Code 0 parts words, 1 is any letter that no term has.
        self.letters = {letter: code for code, letter in enumerate(letters, 2)}

        # A state is a trie node with the letter that is still due there, if two letters are swapped, and the edits so far.
        def settle(states: dict[tuple[int, str], int]) -> frozenset[tuple[int, str, int]]:
            """Least edits by trie node, with letters of the term skipped at an edit each."""
            todo = list(states.items())
            for (node, due), used in todo:
                if not due and used < budget[node]:
                    for child in children[node].values():
                        if used + 1 <= budget[child] and used + 1 < states.get((child, ""), 9):
                            states[child, ""] = used + 1
                            todo.append(((child, ""), used + 1))
            return frozenset((node, due, used) for (node, due), used in states.items())

        def follow(states: frozenset[tuple[int, str, int]], letter: str | None) -> frozenset[tuple[int, str, int]]:
            after: dict[tuple[int, str], int] = {}
            for node, due, used in states:
                if due:
                    reached = [(node, "", used)] if due == letter else []
                else:
                    reached = [(child, "", used + (own != letter)) for own, child in children[node].items()]
                    reached += [(children[child][letter], own, used + 1) for own, child in children[node].items()
                                if own != letter and letter in children[child]]
                    reached.append((node, "", used if stems[node] >= 0 and not used else used + 1))
                for child, left, now in reached:
                    if now <= budget[child] and now < after.get((child, left), 9):
                        after[child, left] = now
            return settle(after)

        begin = settle({(0, ""): 0})
        numbers, order, rows = {frozenset(): 0, begin: 1}, [frozenset(), begin], []
        for states in order:
            other = follow(states, None)
            row = {None: other} | {letter: follow(states, letter) for letter in {x for node, due, _ in states for x in due or children[node]}}
            for after in row.values():
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
            line = np.full(len(letters) + 2, numbers[other], np.int32)
            for letter, after in row.items():
                if letter is not None:
                    line[self.letters[letter]] = numbers[after]
            rows.append(line)
        self.step = np.stack(rows)
        best = [min(((used, end) for node, due, used in states if not due for end in (stems[node], ends[node])
                     if end >= 0 and used <= self.terms[end].edits), default=(0, -1)) for states in order]
        self.edits, self.found = np.array([b[0] for b in best]), np.array([b[1] for b in best])

    def codes(self, points: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Codes of lower-case letters; a sign between two letters stands in for one."""
        code_of, mask = tables
        codes = code_of[points]
        signs = np.flatnonzero(mask[points[1:-1]]) + 1 if len(points) > 2 else np.zeros(0, int)
        signs = signs[(codes[signs - 1] > 0) & (codes[signs + 1] > 0)]
        codes[signs] = 1
        return codes

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        code_of = np.array([chr(point).isalnum() for point in range(0x110000)], np.int32)
        for letter, code in self.letters.items():
            code_of[ord(letter)] = code
        mask = np.zeros(0x110000, bool)
        mask[[ord(sign) for sign in MASKS]] = True
        return code_of, mask

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end, term and edits of every word that the automaton accepts."""
        inside = np.concatenate([[False], codes > 0, [False]])
        begin = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        at, state = begin.copy(), np.ones(len(begin), np.int32)
        padded = np.append(codes, 0)
        done = []
        while len(at):
            code = padded[at]
            over = code == 0
            ended = over & (self.found[state] >= 0)
            done.append((begin[ended], at[ended], state[ended]))
            state = self.step[state, code]
            going = ~over & (state > 0)
            begin, at, state = begin[going], at[going] + 1, state[going]
        first, last, state = (np.concatenate(x) if done else np.zeros(0, int) for x in (zip(*done) if done else [()] * 3))
        order = np.argsort(first)
        return first[order], last[order], self.found[state[order]], self.edits[state[order]]


def context_evidence(text: str, begin: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Evidence of direct abuse and of quoted terms, each match scored within its window."""
    near = np.searchsorted(begin, end + CONTEXT) - np.searchsorted(end, begin - CONTEXT, side="right") - 1
    worth = weight * (1 + 0.5 * np.minimum(near, 4))
    quoted = np.array([any(q in text[max(0, a - CONTEXT):a].rpartition("\n")[2] for q in QUOTES)
                       and any(q in text[b:b + CONTEXT].partition("\n")[0] for q in QUOTES) for a, b in zip(begin, end)], bool)
    return float(worth[~quoted].sum()), float(worth[quoted].sum())


def scan(texts: list[str | None], automaton: TermAutomaton, tables: tuple[np.ndarray, np.ndarray]) -> list[tuple[float, float, list[str]]]:
    """For each text: direct evidence, quoted evidence, and the misspelled terms it holds."""
    weights = np.array([term.weight for term in automaton.terms])
    found: list[tuple[float, float, list[str]]] = []
    for part in text_slices(texts, BATCH):
        lower = [(text or "").lower() for text in texts[part]]
        starts = np.cumsum([0, *(len(text) + 1 for text in lower)])
        first, last, term, edits = automaton.matches(automaton.codes(code_points("\n".join(lower)), tables))
        bounds = np.searchsorted(first, starts)
        for row, text in enumerate(lower):
            own = slice(bounds[row], bounds[row + 1])
            begin, end = first[own] - starts[row], last[own] - starts[row]
            if not len(begin):
                found.append((0.0, 0.0, []))
                continue
            words = [text[a:b] if e else "" for a, b, e in zip(begin, end, edits[own])]
            real = np.array([word not in automaton.benign for word in words])
            # A misspelling is weaker evidence than the term itself.
            worth = weights[term[own]] / (1 + edits[own])
            found.append((*context_evidence(text, begin[real], end[real], worth[real]), [w for w in words if w]))
    return found


def features_of(found: list[tuple[float, float, list[str]]]) -> np.ndarray:
    return np.log1p(np.array([row[:2] for row in found], float).reshape(-1, 2))


@dataclass
class ToxicityModel:
    automaton: TermAutomaton
    weights: np.ndarray


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn lexicon and weights from the documents that ``labels(doc_id, label)`` marks 0 or 1.

    At most ``per_label`` documents of each label are read, and near copies among
    them count once. Misspellings that
    clean documents of the sample use are ordinary words, and are left alone.
    """
    labels = labels.filter(F.col(label).isin(0, 1))
    read = rows_of_ids(documents.select("doc_id", "text").filter(F.col("text").isNotNull()), labelled_ids(labels, label, per_label=per_label))
    sample = materialize(one_of_near_copies(materialize(read, "labelled")), "labelled")
    automaton = TermAutomaton(learn_terms(sample, label))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = automaton.tables()
        for batch in batches:
            found = scan(batch.column("text").to_pylist(), automaton, tables)
            yield pa.RecordBatch.from_arrays(
                [batch.column(label), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([sorted(set(f[2])) for f in found], pa.list_(pa.string()))], [label, "direct", "quoted", "words"])

    def seen(model: TermAutomaton) -> list:
        nonlocal automaton
        automaton = model
        return sample.select(label, "text").mapInArrow(look, f"{label} int, direct double, quoted double, words array<string>").collect()

    usual = {word for row in seen(automaton) if row[label] == 0 for word in row.words}
    rows = seen(TermAutomaton(automaton.terms, frozenset(usual)))
    target = np.array([row[label] for row in rows], float)
    sizes = dict(labels.groupBy(label).count().collect())
    worth = np.array([sizes[row[label]] for row in rows], float) / np.maximum(1, [np.sum(target == row[label]) for row in rows])
    features = features_of([(row.direct, row.quoted, []) for row in rows])
    return ToxicityModel(automaton, logistic.fit(features, target, worth / max(1e-9, worth.mean() if len(worth) else 1)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``keep`` columns of every row with ``score``, the probability that its text is toxic.

    Whole texts are read; a NULL or empty one scores as a text without matches.
    """
    rows = documents.select(*keep, F.col("text").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.automaton.tables()
        for batch in batches:
            found = scan(batch.column("_text").to_pylist(), model.automaton, tables)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(logistic.probability(features_of(found), model.weights))],
                                             [*keep, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.mapInArrow(score, f"{schema}, score double")
