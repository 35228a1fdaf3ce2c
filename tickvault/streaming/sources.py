"""Stream sources for broker messages and captured trade frames.

In production the quote topic is read with the Kafka source; the same
``key, value, topic, partition, offset, timestamp, timestampType`` columns
come from a folder of landed message files, which is what runs without a
broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.session import hadoop_files
from tickvault.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream table ``<folder>/<name>.parquet``, which may be one file or a folder of part files."""
    path = table_path(folder, name)
    files, table = hadoop_files(spark, path)
    if files.getFileStatus(table).isDirectory():
        return file_stream(spark, path, schema)
    # A file stream takes folders only.
    return file_stream(spark, folder, schema, glob=f"{name}.parquet")


def quote_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker messages landed as Parquet files, read as a stream."""
    return file_stream(spark, folder, schemas.QUOTE_MESSAGES, glob, max_files_per_trigger)


def quote_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the quote topic; on first start, from the latest offset.

    Needs the Kafka connector on the classpath. After a restart the query's
    checkpoint, not ``starting_offsets``, decides where reading resumes.
    ``max_offsets_per_trigger`` caps a micro-batch after a backlog.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*schemas.QUOTE_MESSAGES.fieldNames())


def frame_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured websocket frames landed as Parquet files, read as a stream."""
    return file_stream(spark, folder, schemas.TRADE_FRAMES, glob, max_files_per_trigger)
