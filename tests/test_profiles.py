"""Keyed profile table: ordering, ties, idempotence, updates and scans."""

from __future__ import annotations

from strata.operators.keyed import keyed_count, keyed_rows, keyed_scan, keyed_view
from strata.plans import profiles

PUTS = "row_key string, family string, qualifier string, value string, version bigint"

# Made-up cell writes: a same-version conflict, a repeat, an unknown family, a nickname-only row.
WRITES = [
    ("r1", "personal", "name", "Ann", 10), ("r1", "personal", "city", "Oslo", 10),
    ("r1", "professional", "salary", "100", 10), ("r1", "professional", "salary", "200", 20),
    ("r2", "personal", "name", "Bob", 5), ("r2", "personal", "name", "Bea", 5),
    ("r2", "personal", "name", "Bob", 5), ("r3", "personal", "nickname", "C", 1),
    ("r4", "other", "x", "y", 1), ("r5", "professional", "salary", "12x", 3),
]


def test_load_is_order_independent_and_idempotent(spark, tmp_path):
    writes = spark.createDataFrame(WRITES, PUTS)
    a = profiles.load_profiles(spark, writes, str(tmp_path / "a"))
    b = profiles.load_profiles(spark, writes.orderBy("version", ascending=False).repartition(3), str(tmp_path / "b"))
    profiles.apply_changes(spark, b, writes)  # applying the same writes again changes nothing
    rows_a = {r.row_key: (r.personal, r.professional) for r in keyed_rows(spark, a).collect()}
    rows_b = {r.row_key: (r.personal, r.professional) for r in keyed_rows(spark, b).collect()}
    assert rows_a == rows_b
    assert rows_a["r1"] == ({"name": "Ann", "city": "Oslo"}, {"salary": "200"})
    assert rows_a["r2"] == ({"name": "Bob"}, {})  # equal versions: the greater value wins
    assert "r4" not in rows_a


def test_update_changes_only_named_cells(spark, tmp_path):
    table = profiles.load_profiles(spark, spark.createDataFrame(WRITES, PUTS), str(tmp_path / "t"))
    changes = spark.createDataFrame([("r1", "personal", "city", "Rome", 30), ("r1", "personal", "name", "Old", 1),
                                     ("r9", "professional", "designation", "dev", 30)], PUTS)
    profiles.apply_changes(spark, table, changes)
    rows = {r.row_key: (r.personal, r.professional) for r in keyed_rows(spark, table).collect()}
    assert rows["r1"] == ({"name": "Ann", "city": "Rome"}, {"salary": "200"})
    assert rows["r9"] == ({}, {"designation": "dev"})


def test_scan_count_and_view(spark, tmp_path):
    table = profiles.load_profiles(spark, spark.createDataFrame(WRITES, PUTS), str(tmp_path / "t"))
    scan = keyed_scan(spark, table, profiles.SCANNED_CELLS).collect()
    assert [r.row_key for r in scan] == ["r1", "r2", "r5"]  # r3 holds only a nickname
    assert keyed_count(spark, table, profiles.SCANNED_CELLS).collect()[0].n == 3
    view = keyed_view(spark, table, profiles.SCANNED_CELLS, profiles.VIEW_TYPES, "profiles_test")
    got = {r.row_key: r.salary for r in spark.sql("SELECT row_key, salary FROM profiles_test").collect()}
    assert got == {"r1": 200, "r2": None, "r3": None, "r5": None}
    assert view.count() == 4
