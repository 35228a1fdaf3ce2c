"""The quality classifier on held-out labels and on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from tickvault.llm import jobs, quality
from tickvault.llm.sampling import hash_share

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int"


def test_held_out_documents_are_judged_right(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, labels = jobs.read(spark, folder, "documents"), jobs.read(spark, folder, "labels")
    held = hash_share("doc_id", 3) == 1
    model = quality.fit_quality(documents, labels.filter(~held))
    found = quality.score_quality(documents, model).join(labels.filter(held), "doc_id")
    accepted = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert accepted[1] >= 0.97 and accepted[0] <= 0.05


def test_words_and_unlabelled_documents_teach(spark):
    rng = random.Random(6)
    # Made up for the test: the kinds differ by words and by source alone, and few rows have labels.
    kinds = [[f"{start}{a}{b}" for a in "aeiou" for b in "lmnrst"] for start in ("b", "g")]
    text = lambda kind: " ".join(rng.choice(kinds[kind]) for _ in range(30)) + "."
    rows = [(i, text(i % 2), "en", ("spam", "news")[i % 2], 120) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], LABELS)
    documents = spark.createDataFrame([*rows, (900, None, None, None, None), (None, "", "en", "news", 0), rows[0]], DOCUMENTS)
    model = quality.fit_quality(documents, labels)
    found = quality.score_quality(documents, model).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    assert all((r.text_score > 0.5) == (r.score > 0.5) == bool(r.doc_id % 2) for r in found if r.doc_id is not None and r.doc_id < 400)
    assert quality.good_documents(documents.filter("doc_id < 400"), model).count() == 200


@pytest.mark.parametrize("value, kept", [(0, 0), (1, 3)])
def test_labels_of_one_kind_decide_all(spark, value, kept):
    documents = spark.createDataFrame([(1, "a b c", "en", "x", 5), (2, None, None, None, None), (3, "", "en", "x", 0)], DOCUMENTS)
    model = quality.fit_quality(documents, spark.createDataFrame([(1, value)], LABELS))
    assert quality.good_documents(documents, model).count() == kept
    assert quality.good_documents(documents.limit(0), model).count() == 0
