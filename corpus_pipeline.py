"""From raw documents to packed training sequences, one written stage after another.

    python -c "import corpus_pipeline as p; from tickvault.session import build_session; \\
        p.run(build_session(), '<folder of tables>').write.parquet('<output>')"

Every stage reads what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import contamination, lines, packing, quality, simhash
from tickvault.llm.jobs import read
from tickvault.llm.text import bound_batches
from tickvault.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that the quality classifier, trained on the labelled ones here, accepts."""
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without its recurring lines; ``n_chars`` follows the text."""
    cleaned = lines.drop_recurring_lines(docs).drop("lines_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay."""
    bound_batches(spark)
    copies = simhash.near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents without a passage of the benchmark."""
    return contamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its training sequence and offset."""
    bound_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(materialize(packing.token_pieces(docs, path), "pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("lines", remove_boilerplate),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
