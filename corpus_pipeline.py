"""From raw documents to training tokens, in five stages.

Toxic documents go first, then texts in no recognisable language, then all but
one of each group of near-copies, then documents that repeat benchmark passages.
What is left is encoded as tokens. Each stage is written before the next reads it.

Stages decide by a number that the first one gives each row for itself, so rows
without a ``doc_id`` and rows that share one are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, jaccard, language, toxicity
from strata.llm.common import read_vocabulary, saved
from strata.session import read_table


ROW = "row_number__"


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own, in a written table, so that every reading finds the same numbers."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _only(numbered: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    return numbered.join(rows.select(ROW), ROW, "left_semi").select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, accepts, each with a row number."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    accepted = toxicity.score_texts(docs, model, name="score__").where(F.col("score__") < toxicity.TOXIC_FROM)
    return accepted.drop("score__").withColumn(ROW, F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    rows = _numbered(docs)
    return _only(rows, language.identify(rows, ROW, "text", "lang", "source").where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies; one without an id only if none has one."""
    rows = _numbered(docs)
    groups = jaccard.join_similar(rows, ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return _only(rows, first.select(f"first.{ROW}"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = _numbered(docs)
    leaks = decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), ROW)
    return _only(rows, leaks.where("not contaminated"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and ids of each document, and whether its ids decode to its text."""
    tokens = byte_bpe.round_trip(docs, read_vocabulary(byte_bpe.RANKS), keep_ids=True)
    return tokens.select("doc_id", "lang", "source", "n_tokens", "ids",
                         (F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
