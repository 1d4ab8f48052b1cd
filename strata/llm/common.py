"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_path

#: Setting that drops a query's shuffle files when it ends instead of when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: White space as the corpus operators understand it: the blank and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows starts from the written table, so it is neither computed twice
    nor lost with an executor. Nothing needs the shuffle files behind it any more,
    and they are dropped at once, so a job of many steps holds those of one.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words between blanks, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def positions(count: Column) -> Column:
    """The array 0 .. count - 1, empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Left join ``rows`` to ``table``, which has one row per ``key``.

    A key may hold a large share of ``rows``, so its rows are dealt over
    ``salts`` tasks by ``spread_by`` and the table row is repeated for each.
    Rows with a null key keep nulls in the table's columns.
    """
    salt = "salt__"
    dealt = rows.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [key, salt], "left").drop(salt)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file on the machine that starts the job; its folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
