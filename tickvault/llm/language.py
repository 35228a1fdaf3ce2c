"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over a bounded sample of
labelled text. A text is parsed against each automaton into the longest phrases
that occur in the sample. A phrase costs about the logarithm of the sample's
length, so the language whose phrases cost least in all is the most likely one.

The automata are transition tables, and a batch of texts is parsed in blocks that
advance together. Frequent letters have columns of their own there, so a step is one
lookup; all other letters of the samples, as in Chinese, are found by binary search.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.text import code_points, text_slices

UNDETERMINED = "und"
#: Code of everything that is no letter of the sample.
GAP = 0
#: Letters with a column of their own in the transition tables, the most frequent ones of all samples.
COLUMNS = 160
#: Characters that are parsed in one go; a phrase also ends at a block's end.
BLOCK = 1024
#: Characters that a task parses together.
BATCH = 2_000_000


def sample_text(documents: DataFrame, learn: Column, excerpts: int = 60, excerpt_chars: int = 400) -> dict[str, str]:
    """Up to ``excerpts`` excerpts of ``excerpt_chars`` characters for each language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; only rows where
    ``learn`` holds are read. The documents are chosen by hash and the excerpts
    start at a hashed place. The result is bounded by the number of languages.
    """
    chosen = F.xxhash64("doc_id", "text")
    start = F.pmod(chosen, F.greatest(F.lit(1), F.length("text") - excerpt_chars)).cast("int") + 1
    rows = (
        documents.filter(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.pmod(chosen, F.lit(excerpts)).alias("slot"),
                F.struct(chosen.alias("chosen"), F.col("text").substr(start, F.lit(excerpt_chars)).alias("excerpt")).alias("pick"))
        .groupBy("lang", "slot").agg(F.min("pick.chosen").alias("chosen"), F.min("pick").alias("pick"))
        .select("lang", "chosen", "pick.excerpt")
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.chosen)):
        parts.setdefault(row.lang, []).append(row.excerpt)
    return {lang: " ".join(texts) for lang, texts in parts.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``; it starts in state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            known = step[at][code]
            if length[at] + 1 == length[known]:
                link[new] = known
            else:
                copy = len(step)
                step.append(dict(step[known]))
                link.append(link[known])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(code) == known:
                    step[at][code] = copy
                    at = link[at]
                link[known] = link[new] = copy
        last = new
    return step


def _codes(text: str, code_of: np.ndarray) -> np.ndarray:
    """Codes of a text's characters, with every run of gaps as one."""
    codes = code_of[code_points(text)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    return codes[keep]


class CrossParser:
    """Counts the longest-match phrases of texts against a sample of each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        self.code_of = np.zeros(0x110000, np.int32)
        for code, letter in enumerate(sorted(letters, key=lambda x: (-letters[x], x)), 1):
            self.code_of[ord(letter)] = code
        self.letters = len(letters) + 1
        self.width = width = min(len(letters), COLUMNS) + 1
        automata = []
        for _, text in samples:
            codes = _codes(f" {text.lower()} ", self.code_of)
            automata.append((len(codes), suffix_automaton(codes.tolist())))
        bases = np.cumsum([0, *(len(states) for _, states in automata)])
        # A state is known by where its row begins, doubled; bit 0 says that a phrase began with the last character.
        self.table = np.empty((bases[-1], width), np.int32 if bases[-1] * width * 2 < 2**31 else np.int64)
        self.starts = bases[:-1] * width * 2
        self.costs = np.array([np.log2(max(2, size)) for size, _ in automata])
        #: Where a phrase that begins with a letter leads, for each language.
        self.begun = np.repeat(self.starts[:, None] + 1, self.letters, axis=1)
        keys, targets = [], []
        for k, (base, (_, states)) in enumerate(zip(bases.tolist(), automata)):
            for code, after in states[0].items():
                self.begun[k, code] = (after + base) * width * 2 + 1
            for state, step in enumerate(states, base):
                self.table[state] = self.begun[k, :width]
                for code, after in step.items() if state > base else ():
                    if code < width:
                        self.table[state, code] = (after + base) * width * 2
                    else:
                        keys.append(state * self.letters + code)
                        targets.append((after + base) * width * 2)
        self.table = self.table.ravel()
        order = np.argsort(np.array(keys, np.int64))
        self.keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self.targets = np.append(np.array(targets, np.int64)[order], 0)

    def _search(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next states, one row a language, for letters without a column."""
        wanted = (state >> 1) // self.width * self.letters + codes
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.targets[at], self.begun[:, codes])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases, one row a text and one column a language."""
        found = np.zeros((len(texts), len(self.languages)), np.int64)
        parts = [_codes(text.lower(), self.code_of) for text in texts]
        lengths = np.array([len(p) for p in parts])
        if not lengths.sum():
            return found
        codes = np.concatenate([*parts, np.zeros(BLOCK, np.int32)]).astype(np.int64)
        per_text = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), per_text)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = np.repeat(np.cumsum(lengths) - lengths, per_text) + nth * BLOCK
        size = np.minimum(BLOCK, lengths[owner] - nth * BLOCK)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        state = np.repeat(self.starts[:, None], len(owner), axis=1)
        count = np.zeros((len(self.languages), len(owner)), np.int64)
        searched = codes.max() >= self.width
        running = np.searchsorted(-size, -np.arange(size[0]), side="left")
        for at in range(size[0]):
            n = running[at]
            code = codes[begin[:n] + at]
            rare = np.flatnonzero(code >= self.width) if searched else ()
            step = self.table[(state[:, :n] >> 1) + (np.minimum(code, self.width - 1) if len(rare) else code)]
            if len(rare):
                step[:, rare] = self._search(state[:, rare], code[rare])
            count[:, :n] += step & 1
            state[:, :n] = step
        np.add.at(found, owner, count.T)
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and how sure it is, from 0 to 1."""
        named = np.array([text is not None and any(map(str.isalpha, text)) for text in texts], bool)
        languages, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages or not named.any():
            return languages, sure
        rows = np.flatnonzero(named)
        bits = self.phrases([texts[i] for i in rows]) * self.costs
        best = bits.argmin(axis=1)
        share = np.exp2(-(bits - bits.min(axis=1, keepdims=True)) / 8)
        sure[rows] = 1 / share.sum(axis=1)
        for i, k in zip(rows, best):
            languages[i] = self.languages[k]
        return languages, sure


@functools.lru_cache(maxsize=1)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser of these samples; a Python worker builds it once."""
    return CrossParser(samples)


def identify_language(documents: DataFrame, samples: dict[str, str], keep: list[str]) -> DataFrame:
    """``keep`` columns of every row, with ``lang_pred`` and ``score``.

    ``samples`` is labelled text by language, as ``sample_text`` gives it; ties
    go to the language that comes first there. The whole ``text`` is parsed. A
    NULL text, one without a letter, and any text when there are no samples get
    ``und`` with score 0. Other columns, whatever their names, play no part.
    """
    texts = tuple(samples.items())
    rows = documents.select(*keep, F.col("text").alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = cross_parser(texts)
        for batch in batches:
            whole = batch.column("_text").to_pylist()
            found = [parser.predict(whole[part]) for part in text_slices(whole, BATCH)]
            languages = pa.array([lang for names, _ in found for lang in names], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), languages, pa.array(np.concatenate([sure for _, sure in found]))],
                [*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double")
