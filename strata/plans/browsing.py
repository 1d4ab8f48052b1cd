"""Browsing sessions: when people visit sites, and which sites they visit together.

A visitor's session goes on until half an hour passes without a visit. Shared
machines never rest, so a session may last for weeks and hold thousands of sites;
neither sessions nor pairs of sites are worked out in one task per visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.sequences import split_at_pauses
from strata.operators.sinks import KEEP
from strata.session import fresh_path, materialize, read_table

PAUSE_SECONDS = 30 * 60
# Sites of one session that meet all its others in one task.
PAIRED_SITES = 128


def session_sites(visits: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session and url in it: name, session_start, url, n_visits and last_visit."""
    return split_at_pauses(visits, ["name"], "visited_at", pause).groupBy("name", "session_start", "url").agg(
        F.count(F.lit(1)).alias("n_visits"), F.max("visited_at").alias("last_visit"))


def sessions_of(sites: DataFrame) -> DataFrame:
    """One row per session: name, first and last visit time, number of visits."""
    return sites.groupBy("name", F.col("session_start").alias("first_visit")).agg(
        F.max("last_visit").alias("last_visit"), F.sum("n_visits").alias("n_visits"))


def sessions_per_site(sites: DataFrame) -> DataFrame:
    """Per name and url: the sessions that touch the url, and the visits to it."""
    return sites.groupBy("name", "url").agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("n_visits").alias("n_visits"))


def pairs_of_sites(sites: DataFrame) -> DataFrame:
    """Pairs of urls of the same session, in how many sessions, and how much more often than by chance.

    The sites of a long session are dealt into parts, and each part meets all the
    session's sites in a task of its own.
    """
    held = sites.select(F.struct("name", "session_start").alias("session"), "url")
    sizes = held.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / PAIRED_SITES).cast("int").alias("parts"))
    sized = held.join(sizes, "session")
    left = sized.select("session", F.col("url").alias("url_a"), F.pmod(F.xxhash64("url"), F.col("parts")).cast("int").alias("part"))
    right = sized.select("session", F.col("url").alias("url_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    together = left.join(right, ["session", "part"]).where("url_a < url_b").groupBy("url_a", "url_b").agg(F.count(F.lit(1)).alias("n_sessions"))
    single = held.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        together = together.join(single.select(F.col("url").alias(f"url_{side}"), F.col("n").alias(f"n_{side}")), f"url_{side}")
    lift = F.col("n_sessions").cast("double") * sizes.count() / (F.col("n_a").cast("double") * F.col("n_b"))
    return together.select("url_a", "url_b", "n_sessions", "n_a", "n_b", lift.alias("lift"))


# ---------------------------------------------------------------- queries

def _session_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(session_sites(read_table(spark, base_dir, "page_visits")), "session_sites")


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sessions of all visitors, and return how many of a visitor's sessions touch each url."""
    return run_visit_sessions(spark, base_dir, fresh_path(spark, "visit_sessions"))


def sites_visited_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of urls that visitors open within the same session, with their lift."""
    return pairs_of_sites(_session_sites(spark, base_dir))


# ---------------------------------------------------------------- jobs

def run_visit_sessions(spark: SparkSession, base_dir: str, out: str, mode: str = KEEP) -> DataFrame:
    """Write one row per session as Parquet; return the sessions and visits per name and url."""
    sites = _session_sites(spark, base_dir)
    sessions_of(sites).write.mode(mode).parquet(out)
    return sessions_per_site(sites)


def run_sites_visited_together(spark: SparkSession, base_dir: str, out: str, mode: str = KEEP) -> None:
    """Write the pairs of urls as Parquet."""
    sites_visited_together(spark, base_dir).write.mode(mode).parquet(out)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_SESSIONS_SQL = """
WITH paused AS (
  SELECT *, CASE WHEN visited_at - lag(visited_at) OVER (PARTITION BY name ORDER BY visited_at) < INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM page_visits)
SELECT name, url, visited_at, sum(opens) OVER (PARTITION BY name ORDER BY visited_at) AS session FROM paused"""
VISIT_SESSIONS_SQL = f"""
SELECT name, url, count(DISTINCT session) AS n_sessions, count(*) AS n_visits FROM ({_SESSIONS_SQL}) GROUP BY name, url"""
SITES_VISITED_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT name, session, url FROM ({_SESSIONS_SQL})),
     single AS (SELECT url, count(*) AS n FROM held GROUP BY url),
     pair AS (SELECT a.url AS url_a, b.url AS url_b, count(*) AS n FROM held a
              JOIN held b ON a.name = b.name AND a.session = b.session AND a.url < b.url GROUP BY ALL)
SELECT url_a, url_b, p.n AS n_sessions, a.n AS n_a, b.n AS n_b,
       CAST(p.n AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT name, session FROM held)) / (a.n * b.n) AS lift
FROM pair p JOIN single a ON a.url = url_a JOIN single b ON b.url = url_b"""
