"""A journal of finished runs, one small file each.

A run's entry is written under another name and then renamed, so it is there as a
whole or not at all. That makes it the moment at which a run counts as done, for
readers in other sessions too.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tickvault.session import hadoop_files

#: What an entry may say. ``years`` maps every stored year to the copy of it that counts.
ENTRY = """run STRING, run_date DATE, landed_rows BIGINT, clean_rows BIGINT, inserted_rows BIGINT, updated_rows BIGINT,
  core_rows BIGINT, years MAP<STRING, INT>"""


class Journal:
    """The runs recorded under ``path``, by one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> tuple[int, dict]:
        """The number and the content of the newest entry; 0 and nothing if there is none."""
        files, folder = hadoop_files(self.spark, self.path)
        if not files.exists(folder):
            return 0, {}
        numbers = [int(name[:-5]) for name in (s.getPath().getName() for s in files.listStatus(folder)) if name.endswith(".json") and name[0] != "."]
        if not numbers:
            return 0, {}
        _, newest = hadoop_files(self.spark, f"{self.path}/{max(numbers):08d}.json")
        stream = files.open(newest)
        try:
            return max(numbers), json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, entry: dict) -> None:
        """Record ``entry`` as the one with this number; fails if another writer was faster."""
        files, begun = hadoop_files(self.spark, f"{self.path}/.{number:08d}.json")
        _, done = hadoop_files(self.spark, f"{self.path}/{number:08d}.json")
        out = files.create(begun, True)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        if files.exists(done) or not files.rename(begun, done):
            raise RuntimeError(f"run {number} in {self.path} was recorded by another writer")

    def entries(self) -> DataFrame:
        """All entries, one row each."""
        if not self.last()[0]:
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).json(self.path)
