"""Language identification and toxicity on small texts and on held-out labels."""

import random

import pytest
from pyspark.sql import functions as F

from tickvault.llm import jobs, language, sampling, toxicity

DOCUMENTS = "doc_id long, text string, lang string"


def occurs(text, part):
    return part in text


@pytest.mark.parametrize("text", ["", "a", "abcbc", "aabbaabb", "mississippi"])
def test_suffix_automaton_accepts_exactly_the_substrings(text):
    steps = language.suffix_automaton([ord(c) for c in text])

    def accepts(part):
        state = 0
        for c in part:
            state = steps[state].get(ord(c))
            if state is None:
                return False
        return True

    letters = sorted(set(text)) + ["z"]
    parts = {""} | {text[a:b] for a in range(len(text)) for b in range(a, len(text) + 1)}
    parts |= {p + c for p in list(parts) for c in letters}
    assert all(accepts(p) == occurs(text, p) for p in parts)


def test_phrases_equal_a_greedy_parse():
    sample, text = "the cat sat on the mat", "the mat sat on a cat"
    parser = language.CrossParser((("en", sample),))
    left, count, known = text, 0, f" {sample} "
    while left:
        size = max((n for n in range(1, len(left) + 1) if left[:n] in known), default=1)
        left, count = left[size:], count + 1
    assert parser.phrases([text])[0, 0] == count


def test_every_letter_of_a_large_alphabet_counts():
    rng = random.Random(5)
    # Samples of 3,000 letters each, made up for the test; half of the letters are in both.
    samples = {lang: "".join(chr(0x4E00 + first + rng.randrange(3000)) for _ in range(9000)) for lang, first in (("ja", 0), ("zh", 1500))}
    samples["en"] = "the dog and the cat are not here " * 9
    parser = language.CrossParser(tuple(samples.items()))
    begin = {lang: rng.randrange(len(text) - 60) for lang, text in samples.items()}
    texts = [text[begin[lang]:begin[lang] + 60] for lang, text in samples.items()] + [samples["ja"][5:25] + "the dog" + samples["zh"][50:90]]

    def greedy(text, sample):
        count, at = 0, 0
        while at < len(text):
            size = max((n for n in range(1, len(text) - at + 1) if text[at:at + n] in sample), default=1)
            at, count = at + size, count + 1
        return count

    assert parser.phrases(texts).tolist() == [[greedy(text, f" {sample} ") for sample in samples.values()] for text in texts]
    assert parser.predict(texts[:3])[0] == list(samples)


def test_odd_texts_have_a_defined_language(spark):
    samples = {"de": "der hund und die katze sind nicht hier", "en": "the dog and the cat are not here"}
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "the dog", "x"), (None, "die katze", None), (4, "the dog", "x"),
            (5, "the cat and the dog " * 20_000, "x")]
    found = language.identify_language(spark.createDataFrame(rows, DOCUMENTS), samples, ["doc_id", "lang"]).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found) and found[4].doc_id is None
    assert language.identify_language(spark.createDataFrame([], DOCUMENTS), samples, ["doc_id"]).count() == 0
    assert language.identify_language(spark.createDataFrame(rows, DOCUMENTS), {}, ["doc_id"]).filter("lang_pred != 'und'").count() == 0


def test_held_out_languages_are_found(spark, sf001):
    truth = jobs.read(spark, sf001, "documents").select("doc_id", "lang").filter("lang is not null")
    held = jobs.document_languages(spark, sf001).filter("held_out").join(truth, "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.97


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    # Harmless stand-ins for a lexicon of abuse, made up for the test.
    terms = [toxicity.Term("banana", False, 2.0), toxicity.Term("kiwi", False, 2.0), toxicity.Term("plum", True, 2.0)]
    automaton = toxicity.TermAutomaton(terms)
    words = ["banana", "bananna", "banan", "bxnana", "anana", "bananas", "bnnna", "kiwi", "kiwis", "plum", "plumbing", "plu", "ban*na", "x"]
    found = toxicity.scan(words, automaton, automaton.tables())

    def expected(word):
        return edits(word, "banana") <= 1 or word == "kiwi" or word.startswith("plum")

    assert [f[0] > 0 for f in found] == [expected(w) for w in words]


def test_inflected_forms_do_not_hide_misspellings(spark):
    # Labelled rows made up for the test.
    rows = [(1, f"you idiot number{i}") for i in range(30)] + [(1, f"such idiots number{i}") for i in range(5)]
    rows += [(0, f"you and such number{i}") for i in range(60)]
    automaton = toxicity.TermAutomaton(toxicity.learn_terms(spark.createDataFrame(rows, "toxic int, text string"), "toxic"))
    words = ["idiot", "idiots", "idiotic", "idoit", "idiiot", "idiat", "doti", "number7"]
    found = toxicity.scan(words, automaton, automaton.tables())
    assert [f[0] > 0 for f in found] == [True] * 6 + [False] * 2


def test_a_large_lexicon_is_learnt_whole_and_copies_prove_nothing(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    # Made up for the test: 400 terms in 20 marked documents each, and a marked text that was copied 200 times with small edits.
    terms = [word() for _ in range(400)]
    rows = [(i, 1, " ".join([word(), *rng.sample(terms[i % 20::20], 20), word()])) for i in range(400)]
    rows += [(1000 + i, 0, " ".join(word() for _ in range(20))) for i in range(400)]
    copied = [word() for _ in range(60)]
    rows += [(2000 + i, 1, " ".join([*copied[:i % 60], word(), *copied[i % 60 + 1:]])) for i in range(200)]
    sample = sampling.one_of_near_copies(spark.createDataFrame(rows, "doc_id long, toxic int, text string"))
    learnt = {term.text for term in toxicity.learn_terms(sample, "toxic")}
    assert all(any(word.startswith(text) for text in learnt) for word in terms)
    assert not any(word.startswith(text) for word in copied if word[:4] not in {t[:4] for t in terms} for text in learnt)


def test_quoted_terms_count_apart():
    automaton = toxicity.TermAutomaton([toxicity.Term("banana", False, 2.0)])
    direct, quoted, nothing, null = toxicity.scan(
        ["you banana", 'they wrote "you banana" to me', "", None], automaton, automaton.tables())
    assert direct[0] > 0 and direct[1] == 0
    assert quoted[0] == 0 and quoted[1] > 0
    assert nothing[:2] == null[:2] == (0.0, 0.0)


def test_toxicity_without_labels_and_on_held_out_labels(spark, data_root):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "some text", "en"), (2, None, "en")], DOCUMENTS)
    model = toxicity.fit_toxicity(rows, empty)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(rows, model, ["doc_id"]).collect())
    folder = f"{data_root}/sf0.1"
    labels = jobs.read(spark, folder, "labels").select("doc_id", "toxic")
    held = jobs.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id")
    flagged = {r.toxic: r.share for r in held.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert flagged[1] >= 0.85 and flagged[0] <= 0.01
