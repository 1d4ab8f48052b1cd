"""Loads of member files into a lasting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.tables import declare_table, replace_contents
from strata.sources.files import read_delimited

MEMBER_COLUMNS_DDL = "user_id bigint, age int, gender string, occupation string, zip_code string"


def load_members(spark: SparkSession, files: str, tables: str, name: str = "members") -> DataFrame:
    """Replace the contents of the named table under ``tables`` by pipe-separated files; return its rows.

    The first run creates the table, any later one replaces what it holds. Files have
    no header and no quoting: text is kept as it is, an empty field is null, and so
    is a number field that holds no number.
    """
    declare_table(spark, tables, name, MEMBER_COLUMNS_DDL)
    return replace_contents(spark, tables, name, read_delimited(spark, files, MEMBER_COLUMNS_DDL, sep="|"))


def run_member_load(spark: SparkSession, files: str, tables: str, mode: str | None = None) -> None:
    """Load member files into the table ``members`` under ``tables``; a load always replaces the one before."""
    load_members(spark, files, tables)
