"""The command-line entry runs batch jobs over files and writes their outputs."""

from __future__ import annotations

import pytest

from strata import jobs


def read_lines(folder):
    return sorted(line for p in folder.rglob("part-*") for line in p.read_text(encoding="utf-8").splitlines())


def test_text_and_log_jobs(spark, small_dir, tmp_path):
    prose = f"{small_dir}/prose_lines.parquet"
    jobs.main(["frequent_words", prose, str(tmp_path / "fw")])
    assert len(list((tmp_path / "fw").glob("part-*"))) == 1
    jobs.main(["word_count_single_space", prose, str(tmp_path / "wc")])
    assert all(line.startswith("(") and line.endswith(")") for line in read_lines(tmp_path / "wc"))
    with pytest.raises(Exception):
        jobs.main(["word_count_single_space", prose, str(tmp_path / "wc")])
    jobs.main(["word_count_single_space", prose, str(tmp_path / "wc"), "--replace"])

    log = f"{small_dir}/access_log.parquet"
    jobs.main(["status_count_in_period", log, str(tmp_path / "status")])
    outputs = sorted(p.name for p in (tmp_path / "status").iterdir())
    assert outputs == ["status=200_from=2004-03-07", "status=404_from=2004-03-07"]
    for name in outputs:
        assert read_lines(tmp_path / "status" / name)[0].isdigit()
    jobs.main(["access_log_parse", log, str(tmp_path / "parsed")])
    parsed = spark.read.parquet(str(tmp_path / "parsed" / "parsed")).count()
    rejects = spark.read.text(str(tmp_path / "parsed" / "rejects")).count()
    assert parsed + rejects == spark.read.parquet(log).count()
