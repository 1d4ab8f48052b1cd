"""Access-log parsing and reports on hand-built lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import weblogs
from strata.sources.access_log import is_ipv4, parse_access_log

# Made-up log lines covering the odd cases: bounds, offsets, junk hosts, bad months.
LINES = [
    '10.0.0.1 - - [07/Mar/2004:00:00:00 -0800] "GET / HTTP/1.1" 404 12',
    '10.0.0.1 - - [07/Mar/2004:00:00:01 +0200] "GET /a HTTP/1.1" 404 -',
    'host.example - - [11/Mar/2004:23:59:59 -0800] "-" 404 7',
    'host.example - - [12/Mar/2004:00:00:00 -0800] "GET / HTTP/1.1" 404 7',
    '1a2b3c4 - - [08/Mar/2004:10:00:00 -0800] "GET /q?x=1 HTTP/1.1" 200 5',
    '1.2.3.4 - - [09/Mar/2004:00:00:00 -0800] "GET / HTTP/1.1" 200 5',
    '1.2.3.4 - - [30/Feb/2004:00:00:00 -0800] "GET / HTTP/1.1" 200 5',
    '1.2.3.4 - - [08/Mrz/2004:00:00:00 -0800] "GET / HTTP/1.1" 200 5',
    '1.2.3.4 - - [08/Mar/2004:00:00',
    '',
    '999.1.1.1 - - [08/Mar/2004:01:00:00 -0800] "GET / HTTP/1.1" 200 ',
]


def lines_df(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_parse_and_rejects(spark):
    parsed, rejects = parse_access_log(lines_df(spark))
    rows = parsed.collect()
    assert len(rows) == 6
    assert rows[1].ts == dt.datetime(2004, 3, 7, 0, 0, 1)  # the offset is discarded
    assert rows[4].host == "1a2b3c4" and rows[4].status == 200
    assert sorted(r.line for r in rejects.collect()) == sorted(LINES[6:])


def test_period_ends_are_exclusive(spark):
    parsed = parse_access_log(lines_df(spark))[0]
    got = {r.status: r.n for r in weblogs.status_counts_in_periods(parsed).collect()}
    assert got == {404: 2, 200: 1}


def test_zero_count_setting_still_has_a_row(spark):
    parsed = parse_access_log(lines_df(spark))[0].where(F.lit(False))
    assert sorted((r.status, r.n) for r in weblogs.status_counts_in_periods(parsed).collect()) == [(200, 0), (404, 0)]


def test_ipv4_pattern(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("1a2b3c4",), ("999.1.1.1",), ("1.2.3",), ("1.2.3.4.5",)], "h string")
    assert [r.h for r in df.where(is_ipv4(F.col("h"))).collect()] == ["1.2.3.4", "999.1.1.1"]


def test_daily_counts_use_wall_clock_day(spark):
    parsed = parse_access_log(lines_df(spark))[0]
    got = {(r.day, r.status): (r.n, r.n_hosts) for r in weblogs.daily_counts(parsed).collect()}
    assert got[(dt.date(2004, 3, 7), 404)] == (2, 1)


def test_period_bounds_ignore_session_time_zone(spark):
    parsed = parse_access_log(lines_df(spark))[0]
    before = sorted(tuple(r) for r in weblogs.status_counts_in_periods(parsed).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in weblogs.status_counts_in_periods(parsed).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
    assert before[0][1] == dt.datetime(2004, 3, 7)
