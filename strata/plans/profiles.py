"""Profile table: a keyed table with ``personal`` and ``professional`` families.

Cell writes ``(row_key, family, qualifier, value, version)`` are applied as
bulk merges (see :mod:`strata.operators.keyed`); the latest version of a cell
wins and equal versions go to the greater value, so loading is independent of
write order and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.keyed import (
    KeyedTable, keyed_count, keyed_create, keyed_put, keyed_rows, keyed_scan, keyed_view,
)
from strata.session import fresh_path, read_table

FAMILIES = ("personal", "professional")
# Output column -> (family, qualifier) of the scanned cells.
SCANNED_CELLS = {
    "name": ("personal", "name"),
    "city": ("personal", "city"),
    "designation": ("professional", "designation"),
    "salary": ("professional", "salary"),
}
VIEW_TYPES = {"salary": "bigint"}
VIEW_NAME = "profiles"


def load_profiles(spark: SparkSession, writes: DataFrame, path: str) -> KeyedTable:
    """Drop and recreate the table at ``path`` and apply all ``writes``."""
    table = keyed_create(spark, path, FAMILIES)
    keyed_put(spark, table, writes)
    return table


def apply_changes(spark: SparkSession, table: KeyedTable, changes: DataFrame) -> KeyedTable:
    """Apply a change batch: only named cells change, new keys create rows."""
    keyed_put(spark, table, changes)
    return table


def _loaded(spark: SparkSession, base_dir: str) -> KeyedTable:
    return load_profiles(spark, read_table(spark, base_dir, "profile_puts"), fresh_path(spark, "profiles"))


def profile_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table after applying every cell write (latest version wins)."""
    return keyed_rows(spark, _loaded(spark, base_dir))


def profile_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """name, city, designation and salary of every profile holding any of them, by row key."""
    return keyed_scan(spark, _loaded(spark, base_dir), SCANNED_CELLS)


def profile_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of profiles holding at least one of the scanned cells."""
    return keyed_count(spark, _loaded(spark, base_dir), SCANNED_CELLS)


def profile_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile as typed SQL columns, registered as the view ``profiles``."""
    return keyed_view(spark, _loaded(spark, base_dir), SCANNED_CELLS, VIEW_TYPES, VIEW_NAME)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_WINNING_CELLS_SQL = """
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS r
  FROM profile_puts WHERE family IN ('personal', 'professional'))
WHERE r = 1"""
_PROFILE_WIDE_SQL = f"""
SELECT row_key,
       max(value) FILTER (WHERE family = 'personal' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'personal' AND qualifier = 'city') AS city,
       max(value) FILTER (WHERE family = 'professional' AND qualifier = 'designation') AS designation,
       max(value) FILTER (WHERE family = 'professional' AND qualifier = 'salary') AS salary
FROM ({_WINNING_CELLS_SQL}) GROUP BY row_key"""
PROFILE_SCAN_SQL = f"""
SELECT * FROM ({_PROFILE_WIDE_SQL})
WHERE name IS NOT NULL OR city IS NOT NULL OR designation IS NOT NULL OR salary IS NOT NULL"""
PROFILE_COUNT_SQL = f"SELECT count(*) AS n FROM ({PROFILE_SCAN_SQL})"
PROFILE_VIEW_SQL = f"""
SELECT row_key, name, city, designation, TRY_CAST(salary AS BIGINT) AS salary FROM ({_PROFILE_WIDE_SQL})"""
