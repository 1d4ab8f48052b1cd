"""Running counts kept current while prose, weather lines, logs or postings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.plans.postings import decode_postings
from strata.plans.text import tokens
from strata.session import fresh_path
from strata.sources.access_log import parse_access_log
from strata.sources.messages import message_stream, table_stream
from strata.sources.weather import decode_weather
from strata.streaming.runtime import read_latest, run_until_done, running_aggregate

PROSE_SCHEMA = "file_name string, line_no int, line string"
LINE_SCHEMA = "line string"


def word_count_stream(lines: DataFrame, result: str, checkpoint: str, trigger: str | None = None,
                      snapshots: str | None = None, compact_every: int = 0):
    """White-space word counts, kept per word in a result table."""
    return running_aggregate(tokens(lines), ["word"], [F.count(F.lit(1)).alias("n")],
                             result, checkpoint, trigger, snapshots, compact_every)


def yearly_mean_stream(lines: DataFrame, result: str, checkpoint: str, trigger: str | None = None):
    """Per-year reading count and exact temperature sum, merged across batches."""
    readings = decode_weather(lines)[0].where(F.col("year").isNotNull() & F.col("temperature").isNotNull())
    return running_aggregate(readings, ["year"],
                             [F.count(F.lit(1)).alias("n_readings"),
                              F.sum(F.col("temperature").cast("bigint")).alias("sum_temperature")],
                             result, checkpoint, trigger)


def status_count_stream(lines: DataFrame, result: str, checkpoint: str, trigger: str | None = None):
    """Parsed requests per status code."""
    return running_aggregate(parse_access_log(lines)[0], ["status"], [F.count(F.lit(1)).alias("n")],
                             result, checkpoint, trigger)


def category_count_stream(messages: DataFrame, result: str, checkpoint: str, trigger: str | None = None):
    """Decoded postings per category (null is its own category)."""
    return running_aggregate(decode_postings(messages)[0], ["category"], [F.count(F.lit(1)).alias("n")],
                             result, checkpoint, trigger)


def yearly_means_from(spark: SparkSession, result: str) -> DataFrame:
    """Yearly count, exact sum and mean from a running result table."""
    latest = read_latest(spark, result, ["year"])
    return latest.select("year", "n_readings", "sum_temperature",
                         (F.col("sum_temperature") / F.col("n_readings")).cast("double").alias("mean_temperature"))


# ---------------------------------------------------------------- queries

def _drain(spark: SparkSession, label: str, build) -> str:
    result, checkpoint = fresh_path(spark, f"{label}-result"), fresh_path(spark, f"{label}-checkpoint")
    run_until_done(build(result, checkpoint))
    return result


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts kept by a stream over the prose table, read when it has caught up."""
    lines = table_stream(spark, base_dir, PROSE_SCHEMA, "prose_lines.parquet").select("line")
    result = _drain(spark, "stream_word_count", lambda r, c: word_count_stream(lines, r, c))
    return read_latest(spark, result, ["word"])


def stream_yearly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly means kept by a stream over the weather lines, read when it has caught up."""
    lines = table_stream(spark, base_dir, LINE_SCHEMA, "weather_lines.parquet")
    return yearly_means_from(spark, _drain(spark, "stream_yearly_mean",
                                           lambda r, c: yearly_mean_stream(lines, r, c)))


def stream_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status kept by a stream over the access log."""
    lines = table_stream(spark, base_dir, LINE_SCHEMA, "access_log.parquet")
    result = _drain(spark, "stream_status_counts", lambda r, c: status_count_stream(lines, r, c))
    return read_latest(spark, result, ["status"])


def posting_stream_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per category kept by a stream over the posting topic."""
    messages = message_stream(spark, base_dir, file_glob="posting_messages.parquet")
    result = _drain(spark, "posting_stream_category_counts",
                    lambda r, c: category_count_stream(messages, r, c))
    return read_latest(spark, result, ["category"])


# ---------------------------------------------------------------- jobs
# Standalone streams over text files arriving in ``source``: results under
# ``out/result`` (snapshots under ``out/snapshots`` every 30 batches), progress
# under ``out/_checkpoint``; a restart resumes where the stream stopped.

def _text_lines(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.text(source).withColumnRenamed("value", "line")


def run_stream_word_count(spark: SparkSession, source: str, out: str, trigger: str = "10 seconds") -> None:
    """Keep white-space word counts of arriving prose files current."""
    word_count_stream(_text_lines(spark, source), f"{out}/result", f"{out}/_checkpoint", trigger,
                      f"{out}/snapshots", 30).awaitTermination()


def run_stream_yearly_mean(spark: SparkSession, source: str, out: str, trigger: str = "10 seconds") -> None:
    """Keep yearly temperature sums and counts of arriving weather files current."""
    yearly_mean_stream(_text_lines(spark, source), f"{out}/result", f"{out}/_checkpoint", trigger).awaitTermination()


def run_stream_status_counts(spark: SparkSession, source: str, out: str, trigger: str = "10 seconds") -> None:
    """Keep request counts per status of arriving log files current."""
    status_count_stream(_text_lines(spark, source), f"{out}/result", f"{out}/_checkpoint", trigger).awaitTermination()
