"""Licence texts recognised by a digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling. All of that is levelled out before the text is hashed, so one
equality join finds whole texts that are a known licence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.licence_texts import all_wordings
from tickvault.operators.joins import bounded_join

#: What makes no difference between two copies: white space, punctuation and typographic signs.
SIGNS = " \t\n\r\f\v\u00a0!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„‘’‚«»‹›–—‑…•·©®™"
#: Spellings that mean the same in a licence, as lower-case letters without signs: from, to.
EQUIVALENT = (
    ("licence", "license"), ("copyrightowner", "copyrightholder"), ("organisation", "organization"),
    ("authoris", "authoriz"), ("favour", "favor"), ("behaviour", "behavior"), ("honour", "honor"),
    ("merchantibility", "merchantability"), ("whilst", "while"), ("https", "http"),
)
#: Marks of a copyright line. One with a year or an owner is no part of the licence; a sentence about copyright is,
#: and so is the third item of a list.
COPYRIGHT = ("copyright", "(c)", "©", "all rights reserved")
COPYRIGHT_LINE = (r"(?im)^[^\n\p{L}©(]*+(?:copyright[ \t]*+(?:\(c\)|©|\d)|\(c\)(?![ \t]*+(?:an?|any|for|if|in|the|to|under|you)\b)|©|"
                  r"all rights reserved)[^\n]*+$")
#: Characters at the start of a text, and letters of their canonical form, that are compared before whole texts are.
HEAD, HEAD_LETTERS = 64, 12


def without_copyright(text: Column) -> Column:
    """A text without its copyright lines and without signs at its start."""
    lower = F.lower(text)
    marked = reduce(Column.__or__, (F.contains(lower, F.lit(mark)) for mark in COPYRIGHT))
    return F.ltrim(F.when(marked, F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text), F.lit(SIGNS))


def canonical(text: Column) -> Column:
    """A text in lower case and one spelling, letters and digits only."""
    letters = F.translate(F.lower(text), SIGNS, "")
    return reduce(lambda column, pair: F.replace(column, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, letters)


def head(text: Column) -> Column:
    """The first letters of a text's canonical form; equal texts have equal ones."""
    return canonical(text.substr(1, HEAD)).substr(1, HEAD_LETTERS)


def licence_digests(known: DataFrame) -> DataFrame:
    """``(digest, head, licence)`` of ``known(licence, text)``; of licences with one canonical form the first by name."""
    return (known.select("licence", without_copyright(F.col("text")).alias("plain"))
            .select("licence", canonical(F.col("plain")).alias("letters"), head(F.col("plain")).alias("head"))
            .filter("letters != ''").groupBy(F.md5("letters").alias("digest"), "head").agg(F.min("licence").alias("licence")))


def known_licences(spark: SparkSession) -> DataFrame:
    """The library's own ``(licence, text)`` table."""
    return spark.createDataFrame(list(all_wordings()), "licence string, text string")


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, licence, line)`` for documents that are a known licence or have one on a line of its own.

    ``line`` counts from 1 and is 0 where the whole text is the licence. A text
    of a single line is only reported as a whole. NULL and empty texts match
    nothing. A repeated row is reported again.
    """
    lines = F.split("text", "\n")
    entire = F.array(F.struct(F.lit(0).alias("line"), F.col("text").alias("unit")))
    single = F.transform(lines, lambda line, at: F.struct((at + 1).alias("line"), line.alias("unit")))
    units = documents.filter(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.inline(F.concat(entire, F.when(F.size(lines) > 1, single).otherwise(F.slice(entire, 1, 0)))))
    digests = licence_digests(known)
    # Few texts begin as a licence does, and only those are levelled out and hashed as a whole.
    # The digest is never NULL, else Spark would hash every text to drop NULLs before the first join.
    # The digests are counted before they go to every task, so no line of a document is shuffled.
    begun = (units.select("doc_id", "line", without_copyright(F.col("unit")).alias("plain"))
             .withColumn("head", head(F.col("plain"))))
    likely = bounded_join(begun, digests.select("head").distinct(), "head", "left_semi")
    hashed = likely.select("doc_id", "line", F.coalesce(F.md5(canonical(F.col("plain"))), F.lit("")).alias("digest"))
    return bounded_join(hashed, digests, "digest").select("doc_id", "licence", "line")
