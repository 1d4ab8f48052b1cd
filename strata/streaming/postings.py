"""The posting topic appended to the postings table, replay-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.postings import POSTING_COLUMNS, decode_postings
from strata.session import fresh_path
from strata.sources.messages import message_stream
from strata.streaming.runtime import read_batches, run_until_done, start, write_batch_once


def append_postings(messages: DataFrame, table: str, rejects: str, checkpoint: str,
                    trigger: str | None = None):
    """Decode each micro-batch and append it to ``table``; bad messages go to ``rejects``.

    Both outputs of batch ``n`` are written once into their own ``batch_id=n``
    folders, so a replayed batch adds nothing and a restart resumes after the
    last committed batch. Row ids come from the
    source position, so they are the same on every rerun.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        postings, bad = decode_postings(batch)
        write_batch_once(postings, table, batch_id)
        write_batch_once(bad, rejects, batch_id)
        batch.unpersist()
    return start(messages, checkpoint, sink=write, trigger=trigger)


def read_postings(spark: SparkSession, table: str) -> DataFrame:
    """Every row of a postings table written by :func:`append_postings`."""
    return read_batches(spark, table).select(*POSTING_COLUMNS)


def posting_stream_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table after streaming the whole posting topic into it."""
    messages = message_stream(spark, base_dir, file_glob="posting_messages.parquet")
    table = fresh_path(spark, "postings")
    run_until_done(append_postings(messages, table, fresh_path(spark, "posting_rejects"),
                                   fresh_path(spark, "postings-checkpoint")))
    return read_postings(spark, table)


def run_posting_stream_append(spark: SparkSession, source: str, out: str,
                              trigger: str | None = "10 seconds", kafka_servers: str | None = None,
                              topic: str | None = None) -> None:
    """Standalone job: ``out/postings``, ``out/rejects`` and ``out/_checkpoint``."""
    messages = message_stream(spark, source, kafka_servers=kafka_servers, topic=topic)
    append_postings(messages, f"{out}/postings", f"{out}/rejects", f"{out}/_checkpoint",
                    trigger).awaitTermination()
