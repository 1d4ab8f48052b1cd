"""Operators not covered through a job: Avro pairs, LIKE, keyed updates, grouped top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.keyed import keyed_create, keyed_put, keyed_rows, keyed_update
from strata.operators.relational import (
    filter_like, filter_matches, filter_period, first_per_group, group_argmax, top_k_per_group,
)
from strata.operators.sinks import avro_record_schema, order_by_avro_schema, write_avro_pairs
from strata.sources.files import read_avro


def test_avro_pairs_with_a_record_value(spark, tmp_path):
    df = spark.createDataFrame([(1950, "011990-99999", 22), (1949, "012650-99999", 111)],
                               "year int, station_id string, temperature int")
    write_avro_pairs(df, str(tmp_path / "pairs"), ["year"], ["station_id", "temperature"])
    rows = sorted((r.key, r.value.station_id, r.value.temperature) for r in read_avro(spark, str(tmp_path / "pairs")).collect())
    assert rows == [(1949, "012650-99999", 111), (1950, "011990-99999", 22)]


def test_order_by_avro_schema_honours_field_orders(spark):
    schema = avro_record_schema("R", [("a", "string", "ascending"), ("b", "int", "descending"), ("c", "int", "ignore")])
    df = spark.createDataFrame([("x", 1, 9), ("x", 2, 8), ("a", 0, 7)], "a string, b int, c int")
    assert [(r.a, r.b) for r in order_by_avro_schema(df, schema).collect()] == [("a", 0), ("x", 2), ("x", 1)]


def test_like_matches_and_period(spark):
    import datetime as dt
    df = spark.createDataFrame([("BUY", dt.datetime(2004, 3, 7)), ("buy", dt.datetime(2004, 3, 8)),
                                ("SELL", dt.datetime(2004, 3, 9))], "side string, ts timestamp_ntz")
    assert [r.side for r in filter_like(df, "side", "BUY").collect()] == ["BUY"]
    assert [r.side for r in filter_matches(df, "side", "[A-Z]+").collect()] == ["BUY", "SELL"]
    inside = filter_period(df, "ts", dt.datetime(2004, 3, 7), dt.datetime(2004, 3, 9)).collect()
    assert [r.side for r in inside] == ["buy"]


def test_keyed_update_is_idempotent(spark, tmp_path):
    schema = "row_key string, family string, qualifier string, value string, version bigint"
    table = keyed_create(spark, str(tmp_path / "t"), ["f"])
    keyed_put(spark, table, spark.createDataFrame([("k", "f", "q", "a", 1)], schema))
    change = spark.createDataFrame([("k", "f", "q", "b", 2), ("n", "f", "q", "c", 1)], schema)
    keyed_update(spark, table, change)
    keyed_update(spark, table, change)
    assert sorted((r.row_key, r.f["q"]) for r in keyed_rows(spark, table).collect()) == [("k", "b"), ("n", "c")]


def test_grouped_top_k_and_arg_max(spark):
    df = spark.createDataFrame([("g", "b", 5), ("g", "a", 5), ("g", "c", 1), ("h", "z", None)],
                               "g string, p string, v int")
    best = {r.g: (r.v, r.p) for r in group_argmax(df, ["g"], "v", "p").collect()}
    assert best == {"g": (5, "a")}
    firsts = first_per_group(df, ["g"], F.col("v").desc_nulls_last(), F.col("p")).collect()
    assert sorted((r.g, r.p) for r in firsts) == [("g", "a"), ("h", "z")]
    ties = top_k_per_group(df.where("g = 'g'"), ["g"], 1, F.col("v").desc(), ties=True).collect()
    assert sorted(r.p for r in ties) == ["a", "b"]
