"""Files dropped into a spool folder, streamed into plain-text event files.

The file source remembers which files it has consumed in its checkpoint, and
the text file sink commits each batch in its metadata log, so a restart
neither skips nor repeats a line. Fan-out runs one query per sink, each with
its own checkpoint, so a failing sink cannot lose events for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.streaming.runtime import run_until_done, start


def spool_lines(spark: SparkSession, spool_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files in ``spool_dir``, as a stream (column ``line``)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(spool_dir).withColumnRenamed("value", "line")


def ingest(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Copy every line unchanged into text event files under ``out``."""
    return start(lines.select(F.col("line").alias("value")), checkpoint, fmt="text", path=out, trigger=trigger)


def log_events(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """The log sink: every event as a JSON line with the time it was seen."""
    logged = lines.select(F.current_timestamp().alias("logged_at"), "line")
    return start(logged, checkpoint, fmt="json", path=out, trigger=trigger)


def fan_out(lines: DataFrame, durable: str, log: str, checkpoints: str, trigger: str | None = None):
    """Deliver every event to the durable sink and to the log sink, tracked separately."""
    return [ingest(lines, durable, f"{checkpoints}/durable", trigger),
            log_events(lines, log, f"{checkpoints}/log", trigger)]


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """Lines committed by a text sink (its metadata log lists the committed files)."""
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


def ingest_folder(spark: SparkSession, spool_dir: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume what is in the spool folder now; return every line ingested so far."""
    run_until_done(ingest(spool_lines(spark, spool_dir, max_files_per_trigger), out, checkpoint))
    return read_events(spark, out)


def fan_out_folder(spark: SparkSession, spool_dir: str, durable: str, log: str, checkpoints: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the spool folder into both sinks; return the durable sink's lines."""
    lines = spool_lines(spark, spool_dir, max_files_per_trigger)
    for query in fan_out(lines, durable, log, checkpoints):
        run_until_done(query)
    return read_events(spark, durable)


def run_spool_ingest(spark: SparkSession, spool_dir: str, out: str, trigger: str | None = "10 seconds") -> None:
    """Standalone job: watch ``spool_dir``; events under ``out/events``, progress in ``out/_checkpoint``."""
    ingest(spool_lines(spark, spool_dir), f"{out}/events", f"{out}/_checkpoint", trigger).awaitTermination()
