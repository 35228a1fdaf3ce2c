"""Small helpers on texts: words, and code points as arrays for work on many characters at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes of rows that a Python worker gets at a time; long texts make for short batches.
BATCH_BYTES = 4 << 20
#: What parts words: ASCII white space.
WORD_BREAKS = " \t\n\v\f\r"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few megabytes at a time, in every plan that the session runs from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def count_words(text: Column) -> Column:
    """How many runs of anything but ASCII white space a text has; 0 for NULL."""
    marks = F.regexp_replace(F.btrim(text, F.lit(WORD_BREAKS)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def text_slices(texts: list[str | None], chars: int) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``chars`` characters each, or with one longer text."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held > chars and i > begin:
            yield slice(begin, i)
            begin, held = i, len(text or "")
    yield slice(begin, len(texts))
