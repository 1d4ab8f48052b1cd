"""Web access-log reports: status counts in a period, frequent clients, daily traffic.

The log is parsed once per job with JVM-side regular expressions; filters on
status and period are applied before any aggregation, and every count is a
two-phase aggregate, so the crawler host that makes a tenth of all requests
is combined inside each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions.fields import wall_clock_literal
from strata.operators.relational import having
from strata.operators.sequences import busiest_spans
from strata.operators.sinks import KEEP, write_text
from strata.operators.sketches import approx_distinct
from strata.session import read_table, spread
from strata.sources.access_log import is_ipv4, parse_access_log
from strata.sources.files import load_lines

# (status, period start, period end); both ends are exclusive.
PERIOD_SETTINGS = [
    (404, dt.datetime(2004, 3, 7), dt.datetime(2004, 3, 12)),
    (200, dt.datetime(2004, 3, 7), dt.datetime(2004, 3, 9)),
]


def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed rows of the access log (lines that do not parse are left out)."""
    return parse_access_log(spread(read_table(spark, base_dir, "access_log")))[0]


def status_counts_in_periods(parsed: DataFrame, settings=PERIOD_SETTINGS) -> DataFrame:
    """One row per (status, start, end) setting with its count, zero included.

    All settings are counted in a single scan with conditional counts, then
    unpivoted to rows.
    """
    counts = [F.count(F.when((F.col("status") == s) & (F.col("ts") > wall_clock_literal(a))
                             & (F.col("ts") < wall_clock_literal(b)), F.lit(1))).alias(f"n{i}")
              for i, (s, a, b) in enumerate(settings)]
    rows = F.array(*[F.struct(F.lit(s).cast("int").alias("status"),
                              wall_clock_literal(a).alias("period_start"),
                              wall_clock_literal(b).alias("period_end"),
                              F.col(f"n{i}").alias("n"))
                     for i, (s, a, b) in enumerate(settings)])
    return parsed.agg(*counts).select(F.inline(rows))


def client_counts(parsed: DataFrame) -> DataFrame:
    """Requests per host."""
    return parsed.groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def daily_counts(parsed: DataFrame) -> DataFrame:
    """Requests and distinct hosts per wall-clock day and status."""
    return (parsed.groupBy(F.to_date("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("host").alias("n_hosts")))


def status_class(status):
    """``2xx``, ``3xx``, ``4xx`` or ``5xx`` for a status code, ``other`` otherwise."""
    hundreds = F.floor(status / 100).cast("int")
    return F.when(hundreds.between(2, 5), F.concat(hundreds.cast("string"), F.lit("xx"))).otherwise(F.lit("other"))


def hourly_profile(parsed: DataFrame) -> DataFrame:
    """Requests per wall-clock hour of day (0-23) and status class, over the whole log."""
    return (parsed.groupBy(F.hour("ts").alias("hour"), status_class(F.col("status")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("n")))


def traffic_by_page(requests: DataFrame) -> DataFrame:
    """Per requested page: requests, distinct hosts, responses that found no page, and bytes sent.

    A request has three parts with single spaces between them, else it names no
    page; the page is the second one up to a question mark. Requests are added up
    per page and host first, so the hosts of a busy page are counted exactly by many
    tasks.
    """
    page = F.substring_index(F.split("request", " ").getItem(1), "?", 1)
    sent = F.when(F.col("size") == "-", F.lit("0")).otherwise(F.col("size")).cast("bigint")
    named = requests.where(F.col("request").rlike(r"^[^ ]+ [^ ]+ [^ ]+\z"))
    per_host = named.groupBy(page.alias("page"), "host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 404).alias("missing"), F.sum(sent).alias("bytes"))
    return per_host.groupBy("page").agg(F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_clients"),
                                        F.sum("missing").alias("n_not_found"), F.sum("bytes").alias("bytes_sent"))


# ---------------------------------------------------------------- queries

def access_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, wall-clock time and status of every parseable log line."""
    return parsed_log(spark, base_dir)


def status_count_in_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """404s from 7 to 12 March and 200s from 7 to 9 March 2004, ends exclusive."""
    return status_counts_in_periods(parsed_log(spark, base_dir))


def frequent_clients(spark: SparkSession, base_dir: str, at_least: int = 20) -> DataFrame:
    """Hosts with at least 20 requests."""
    return having(client_counts(parsed_log(spark, base_dir)), at_least=at_least).select("host")


def frequent_ipv4_clients(spark: SparkSession, base_dir: str, at_least: int = 10) -> DataFrame:
    """Dotted-quad hosts with at least 10 requests."""
    numeric = parsed_log(spark, base_dir).where(is_ipv4(F.col("host")))
    return having(client_counts(numeric), at_least=at_least).select("host")


def daily_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct hosts per day and status."""
    return daily_counts(parsed_log(spark, base_dir))


def hourly_status_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per hour of day and status class."""
    return hourly_profile(parsed_log(spark, base_dir))


def approx_distinct_clients_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hosts per day (HLL sketch, exact for small groups, about 0.8% error)."""
    days = parsed_log(spark, base_dir).withColumn("day", F.to_date("ts"))
    return approx_distinct(days, ["day"], "host", "hosts_estimate")


def page_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, exact distinct clients, missing-page errors and bytes sent per page."""
    lines = spread(read_table(spark, base_dir, "access_log"))
    return traffic_by_page(parse_access_log(lines, requests=True)[0])


def client_peak_load(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """The most requests that each client sent within a minute, and when, to set rate limits by."""
    return busiest_spans(parsed_log(spark, base_dir), ["host"], "ts", seconds).withColumnRenamed("n_events", "n_requests")


# ---------------------------------------------------------------- jobs

def run_access_log_parse(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Parsed rows as Parquet under ``out/parsed``; unparsed lines unchanged under ``out/rejects``."""
    parsed, rejects = parse_access_log(load_lines(spark, source))
    parsed.write.mode(mode).parquet(f"{out}/parsed")
    write_text(rejects, f"{out}/rejects", F.col("line"), mode=mode)


def run_status_count_in_period(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """One single-line text output per setting: ``out/status=<s>_from=<day>``."""
    counts = status_counts_in_periods(parse_access_log(load_lines(spark, source))[0])
    for row in counts.collect():  # one small row per fixed setting
        target = f"{out}/status={row.status}_from={row.period_start:%Y-%m-%d}"
        write_text(spark.range(1), target, F.lit(str(row.n)), single_file=True, mode=mode)


def run_frequent_clients(spark: SparkSession, source: str, out: str, at_least: int = 20,
                         mode: str = KEEP) -> None:
    """Frequent hosts one per line."""
    parsed = parse_access_log(load_lines(spark, source))[0]
    write_text(having(client_counts(parsed), at_least=at_least), out, F.col("host"), mode=mode)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

ACCESS_LOG_PARSE_SQL = r"""
WITH g AS (
  SELECT regexp_extract(line,
    '^([^ \t\n\x0B\f\r]+) .*\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\] ".*" ([0-9]{3}) ([0-9]+|-)$',
    ['host', 'd', 'mon', 'y', 'hh', 'mi', 'ss', 'status', 'size']) AS p
  FROM access_log),
m AS (
  SELECT p.host AS host, p.status AS status_text,
         list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], p.mon) AS mo,
         p.y AS y, p.d AS d, p.hh AS hh, p.mi AS mi, p.ss AS ss
  FROM g WHERE p.host <> '')
SELECT host, ts, CAST(status_text AS INTEGER) AS status FROM (
  SELECT host, status_text,
         try_strptime(y || '-' || lpad(CAST(mo AS VARCHAR), 2, '0') || '-' || d || ' ' || hh || ':' || mi || ':' || ss,
                      '%Y-%m-%d %H:%M:%S') AS ts
  FROM m WHERE mo IS NOT NULL)
WHERE ts IS NOT NULL"""
STATUS_COUNT_IN_PERIOD_SQL = f"""
SELECT 404 AS status, TIMESTAMP '2004-03-07 00:00:00' AS period_start, TIMESTAMP '2004-03-12 00:00:00' AS period_end,
       count(*) FILTER (WHERE status = 404 AND ts > TIMESTAMP '2004-03-07' AND ts < TIMESTAMP '2004-03-12') AS n
FROM ({ACCESS_LOG_PARSE_SQL})
UNION ALL
SELECT 200, TIMESTAMP '2004-03-07 00:00:00', TIMESTAMP '2004-03-09 00:00:00',
       count(*) FILTER (WHERE status = 200 AND ts > TIMESTAMP '2004-03-07' AND ts < TIMESTAMP '2004-03-09')
FROM ({ACCESS_LOG_PARSE_SQL})"""
FREQUENT_CLIENTS_SQL = f"SELECT host FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY host HAVING count(*) >= 20"
FREQUENT_IPV4_CLIENTS_SQL = rf"""
SELECT host FROM ({ACCESS_LOG_PARSE_SQL})
WHERE regexp_full_match(host, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}')
GROUP BY host HAVING count(*) >= 10"""
DAILY_STATUS_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, status, count(*) AS n, count(DISTINCT host) AS n_hosts
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY CAST(ts AS DATE), status"""
STREAM_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY status"
HOURLY_STATUS_PROFILE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN status // 100 BETWEEN 2 AND 5 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
         AS status_class,
       count(*) AS n
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY ALL"""
PAGE_TRAFFIC_SQL = (ACCESS_LOG_PARSE_SQL
    .replace('".*"', '"(.*)"').replace("'ss', 'status'", "'ss', 'request', 'status'")
    .replace("p.status AS status_text,", "p.status AS status_text, p.request AS request, p.size AS size,")
    .replace("SELECT host, status_text,", "SELECT host, status_text, request, size,")
    .replace("SELECT host, ts, CAST(status_text AS INTEGER) AS status FROM", r"""
SELECT string_split(string_split(request, ' ')[2], '?')[1] AS page, count(*) AS n_requests, count(DISTINCT host) AS n_clients,
       count(*) FILTER (WHERE status_text = '404') AS n_not_found,
       CAST(sum(CASE WHEN size = '-' THEN 0 ELSE CAST(size AS BIGINT) END) AS BIGINT) AS bytes_sent FROM""")
    + " AND regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') GROUP BY page")
CLIENT_PEAK_LOAD_SQL = f"""
SELECT host, count(*) AS n_requests, max(n) AS peak, arg_min(ts, (-n, ts)) AS peak_start
FROM (SELECT host, ts, count(*) OVER (PARTITION BY host ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
      FROM ({ACCESS_LOG_PARSE_SQL})) GROUP BY host"""
