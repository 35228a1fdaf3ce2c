"""The text operators over a folder of tables: one ``(spark, folder)`` function a job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault.llm import contamination, extraction, language, licences, lines, mixing, neighbours, packing, quality, ranking, simhash, toxicity
from tickvault.llm.sampling import hash_share
from tickvault.llm.text import bound_batches, count_words
from tickvault.session import materialize


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(hash_share("doc_id", 4) == 2, F.lit(False))
    samples = language.sample_text(documents, ~held_out)
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return language.identify_language(rows, samples, keep=["doc_id", "held_out"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences, with a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read(spark, folder, "documents"), path)
    return packing.pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(read(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and which."""
    return contamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from two thirds of the labelled ones."""
    held_out = F.coalesce(hash_share("doc_id", 3) == 1, F.lit(False))
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.filter(~held_out))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    scored = toxicity.score_toxicity(rows, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, by its text, its metadata and both."""
    documents = read(spark, folder, "documents")
    return quality.score_quality(documents, quality.fit_quality(documents, read(spark, folder, "labels")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return lines.drop_recurring_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are, or on a line carry, a known licence."""
    return licences.find_licences(read(spark, folder, "documents"), licences.known_licences(spark))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources.

    Sources, in the order of their names and the missing one last, weigh 5, 2, 1
    and again from 5. NULL texts have no words.
    """
    documents = read(spark, folder, "documents")
    sizes = materialize(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    # One row for each source.
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = sizes.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (nth % 3 + 1)).alias("weight"))
    planned = mixing.plan_copies(sizes, weights)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents whose words match each benchmark item best."""
    return ranking.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=20)
