"""Named tables that outlive the session and are replaced as a whole.

A table is a folder ``<root>/<name>`` with one numbered version per load. The first
one is empty and declares the columns. A load writes the next version, and readers
take the newest whose write was committed, so they see the earlier contents until a
load is complete, whichever run makes it, and a load that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.streaming.runtime import BATCH_COLUMN, newest_committed_batch, write_batch_once


def declare_table(spark: SparkSession, root: str, name: str, columns_ddl: str) -> None:
    """Create an empty table with these columns and types; one that exists already must have the same."""
    if newest_committed_batch(spark, f"{root}/{name}") is None:
        write_batch_once(spark.createDataFrame([], columns_ddl), f"{root}/{name}", 0)
    declared = open_table(spark, root, name).dtypes
    if declared != spark.createDataFrame([], columns_ddl).dtypes:
        raise ValueError(f"table {name} exists with other columns: {declared}")


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's present contents, also registered for SQL in this session under its name."""
    newest = newest_committed_batch(spark, f"{root}/{name}")
    if newest is None:
        raise FileNotFoundError(f"no table {name} in {root}")
    rows = spark.read.parquet(f"{root}/{name}/{BATCH_COLUMN}={newest}")
    rows.createOrReplaceTempView(name)
    return rows


def replace_contents(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace all rows of a declared table; columns are matched by name and cast to their declared types."""
    columns = [F.col(field.name).cast(field.dataType).alias(field.name) for field in open_table(spark, root, name).schema]
    write_batch_once(rows.select(*columns), f"{root}/{name}", newest_committed_batch(spark, f"{root}/{name}") + 1)
    return open_table(spark, root, name)
