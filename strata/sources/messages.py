"""Message topics (trades, postings) as batch or streaming DataFrames.

A topic is read from Kafka when bootstrap servers are given, otherwise from a
folder of Parquet files carrying the same columns a Kafka source yields:
``key, value, topic, partition, offset, timestamp``. Either way the jobs see one
row per message with its source position, which makes every downstream id and
upsert replay-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

MESSAGE_SCHEMA = ("key string, value string, topic string, partition int, "
                  "offset bigint, timestamp timestamp_ntz")
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _from_kafka(frame: DataFrame) -> DataFrame:
    return frame.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def read_messages(spark: SparkSession, path: str | None = None, *,
                  kafka_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if kafka_servers:
        return _from_kafka(spark.read.format("kafka")
                           .option("kafka.bootstrap.servers", kafka_servers)
                           .option("subscribe", topic).load())
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def message_stream(spark: SparkSession, path: str | None = None, *,
                   kafka_servers: str | None = None, topic: str | None = None,
                   file_glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame (Kafka, or Parquet files arriving in a folder)."""
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _from_kafka(reader.load())
    return table_stream(spark, path, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)


def table_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a fixed schema arriving in ``folder``, as a stream.

    ``file_glob`` names the table, or tables, to follow inside a folder shared
    with others. Each may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        # A pattern is expanded for files and folders alike, while a plain path must be a folder.
        folder = f"{folder.rstrip('/')}/{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(folder)
