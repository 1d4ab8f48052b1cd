"""Tables stored as folders of part files, interrupted writes, and lines with unusual breaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.text import word_terms
from strata.operators.keyed import keyed_create, keyed_put, read_cells
from strata.plans import payroll, text
from strata.sources.access_log import parse_access_log
from strata.streaming import counts, spool
from tests.conftest import assert_same_rows

CELLS = "row_key string, family string, qualifier string, value string, version bigint"


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/prose_lines.parquet").repartition(3).write.parquet(str(tmp_path / "prose_lines.parquet"))
    streamed = counts.stream_word_count(spark, str(tmp_path)).collect()
    assert_same_rows(streamed, text.word_count(spark, small_dir).collect())


def test_cells_survive_a_write_that_did_not_commit(spark, tmp_path):
    table = keyed_create(spark, str(tmp_path / "table"), ["f"])
    keyed_put(spark, table, spark.createDataFrame([("a", "f", "q", "old", 1)], CELLS))
    (tmp_path / "table" / "snapshot-000002").mkdir()
    assert [r["value"] for r in read_cells(spark, table).collect()] == ["old"]
    keyed_put(spark, table, spark.createDataFrame([("b", "f", "q", "new", 2)], CELLS))
    assert sorted(r["value"] for r in read_cells(spark, table).collect()) == ["new", "old"]


def test_log_lines_with_unusual_breaks_parse(spark):
    # Made-up log lines with line and carriage breaks inside or at the end.
    lines = [f'h{i} - - [08/Mar/2004:10:00:00 -0800] "GET /{x} HTTP/1.1" 200 5{end}'
             for i, (x, end) in enumerate([("a", ""), ("a\u2028b", ""), ("a\u0085b", ""), ("a", "\r")])]
    parsed, rejects = parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r["host"] for r in parsed.collect()) == ["h0", "h1", "h2", "h3"] and rejects.count() == 0


def test_spooled_lines_keep_carriage_returns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log.txt").write_bytes(b"one\ntwo\rthree\n")
    out = spool.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r["line"] for r in out.collect()) == ["one", "two\rthree"]


def test_values_are_rounded_and_folded_last(spark):
    row = spark.createDataFrame([("$17.125", 40, None, "İstanbul Café")], "hourly_rate string, hours int, annual_salary string, t string")
    assert str(payroll.with_pay(row).first()["annualized"]) == "35620.00"
    assert len(row.select(word_terms(F.col("t")).alias("t")).first()["t"]) == 2
