"""Ranked search, source mixes and conversation prefixes against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickvault.llm import mixing, prefixes, ranking
from tickvault.llm.text import count_words
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, rank string, score string"
#: Made up for the test.
WORDS = ["the", "a", "Of", "größe", "x1", "İstanbul", "data", "tree", "cell", "von", "日本", "rare", "odd", "q", "zebra"]


def ranked(rows, items, k):
    """Scores of all documents for all items, by the formula."""
    terms = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(doc, Counter(terms(text))) for doc, text in rows if doc is not None]
    count, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            length = 100 - 25 + 25 * sum(bag.values()) * count // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * length))
                        for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("seed", range(3))
def test_search_ranks_as_the_formula_does(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    rows = [(i * 7 % 1009, prose(int(rng.lognormvariate(2, 1.2)))) for i in range(700)]
    rows += [(2000 + i, "tree rare") for i in range(60)] + [(5000, None), (5001, ""), (5002, " ,"), (None, "zebra zebra"), (9000, prose(20_000))]
    items = [(1, "the Tree, the tree"), (2, "zebra rare odd q x1 größe " * 3), (3, "unheard"), (4, ""), (5, prose(40)), (6, "rare tree")]
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS).repartition(5)
    benchmark = spark.createDataFrame([*items, items[0], (7, None), (None, "tree")], "item_id long, text string")
    found = ranking.rank_documents(documents, benchmark, k=20)
    assert sorted(tuple(r) for r in found.collect()) == ranked(rows, items, 20)


def test_search_of_nothing(spark):
    none, some = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "tree", "", "")], DOCUMENTS)
    items = spark.createDataFrame([(1, "tree")], "item_id long, text string")
    assert ranking.rank_documents(none, items).count() == 0
    assert ranking.rank_documents(some, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranking.rank_documents(some, items).collect()] == [(1, 1, 1)]


def test_a_treap_opens_few_ranges_when_one_stands_out():
    rng = np.random.default_rng(1)
    rows, columns = np.unique(rng.integers(0, 4096, (40_000, 2)), axis=0).T
    values = rng.integers(1, 1000, len(rows))
    values[rows == 5] += 10**6 * (columns[rows == 5] < 300)
    treap = ranking.K2Treap(rows, columns, values, 4096)
    asked, weights, ids = np.array([5, 9, 4000]), np.array([3, 2, 1]), np.arange(4096)
    sums = np.zeros(4096, np.int64)
    for row, weight in zip(asked, weights):
        np.add.at(sums, columns[rows == row], values[rows == row] * weight)
    best = np.lexsort((ids, -sums))[:10]
    scores, names = treap.top_columns(asked, weights, (ids[:0], ids[:0]), ids, 10)
    keep = sums[best] > 0
    assert names.tolist() == best[keep].tolist() and scores.tolist() == sums[best][keep].tolist()


def shared_out(sizes, weights, most):
    """Targets by sharing what is left again and again."""
    target, left, still = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and still:
        unit = left / sum(weights[s] for s in still)
        full = {s for s in still if target[s] + unit * weights[s] >= most * sizes[s]}
        for s in full or still:
            gain = most * sizes[s] - target[s] if full else unit * weights[s]
            target[s], left = target[s] + gain, left - gain
        still -= full
    return target


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), int(rng.lognormvariate(5, 1))) for i in range(4000)]
    docs += [(5000, "tiny", 4), (5001, "tiny", 3), (5002, "empty", 0), (5003, "a", 0)]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, size long, target_of string")
    weights = {"a": 1, "b": 5, "c": 1, None: 2, "tiny": 5, "empty": 2}
    table = spark.createDataFrame(list(weights.items()), "source string, weight long")
    planned = mixing.plan_copies(rows, table).collect()
    assert len(planned) == len(docs)
    sizes = defaultdict(int)
    for _, source, size in docs:
        sizes[source] += size
    targets, taken = shared_out(sizes, weights, 3), defaultdict(int)
    for r in planned:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)
    assert targets["tiny"] == 21 and taken["tiny"] == 21
    again = mixing.plan_copies(rows.repartition(7), table)
    assert sorted((r.doc_id, r.copies) for r in again.collect()) == sorted((r.doc_id, r.copies) for r in planned)
    copies = mixing.take_copies(again)
    assert copies.count() == sum(r.copies for r in planned) and "target_of" in copies.columns
    assert mixing.plan_copies(rows.limit(0), table).count() == 0


def test_words_are_counted_as_runs(spark):
    texts = [None, "", "  ", "one", " one  two\n", "a b c\x85d", "x\x0by\x0cz\r\tä ", "\x1f \x00"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", count_words(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_prefixes_of_long_branching_conversations(spark):
    rng = random.Random(6)
    # Chat turns made up for the test.
    turn = lambda: (rng.choice(["user", "assistant", ""]), " ".join(rng.choice(WORDS[:3]) for _ in range(rng.randint(0, 3))))
    trunk = [turn() for _ in range(40)]
    told = {}
    for conv in range(1, 150):
        start = trunk[:rng.choice([0, 1, 3, 8, 9, 16, 17, 24, 40])]
        told[conv * 3] = tuple(start + [turn() for _ in range(rng.choice([0, 0, 1, 2, 9]))])
    told |= {n: tuple(trunk[:16]) for n in range(100_000, 100_060)}
    members = defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    expected = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if told[c] == path)
        expected[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
                                           sum(all(q[:-1] != p or not q for q in below) for p in below), saved, hashlib.sha256(ends.encode()).hexdigest())
    rows = [(c, [(r or None, t or None) for r, t in turns] or None, 1) for c, turns in told.items()]
    rows += [rows[5], (None, [("user", "x")], 1)]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, node int")
    found = prefixes.prefix_tree(table).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    assert prefixes.prefix_tree(table.limit(0)).count() == 0
