"""Movies that the same people rate alike, to suggest a further title to someone who liked one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.operators.sinks import KEEP
from strata.session import dealt_into, materialize, read_table

#: Movies of one user that meet all the user's others in one task.
PAIRED_MOVIES = 128
#: Meetings of two movies, about two for each pair made, that one task adds up without running out of memory.
MEETINGS_PER_TASK = 4_000_000


def paired_out(entries: DataFrame) -> DataFrame:
    """Pairs of movies with the users who rated both, except users ``on_list`` for both, and the sum of their products.

    The movies of one user are dealt into parts, and each part meets all of them in a task of its own.
    """
    parts = entries.where("NOT on_list").groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_MOVIES).cast("int").alias("parts"))
    sized = entries.join(parts, "user_id")
    left = sized.where("NOT on_list").select("user_id", F.col("movie_id").alias("movie"), "score",
                                             F.pmod(F.xxhash64("movie_id"), F.col("parts")).cast("int").alias("part"))
    right = sized.select("user_id", F.col("movie_id").alias("other"), F.col("score").alias("other_score"), "on_list",
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, ["user_id", "part"]).where("movie < other OR (on_list AND movie > other)").groupBy(
        F.least("movie", "other").alias("movie_a"), F.greatest("movie", "other").alias("movie_b")).agg(
        F.count(F.lit(1)).alias("n_paired"), F.sum(F.col("score") * F.col("other_score")).alias("product"))


def pairing_tasks(entries: DataFrame) -> int:
    """Tasks to pair out ``entries`` in: one for each core at least, and more as their movies meet more often."""
    meetings = entries.where("NOT on_list").agg(F.sum("n_rated")).first()[0] or 0
    return max(entries.sparkSession.sparkContext.defaultParallelism, math.ceil(meetings / MEETINGS_PER_TASK))


def alike(movies: DataFrame, ratings: DataFrame, at_least: int = 10) -> DataFrame:
    """Pairs of movies with ``at_least`` common users, and the cosine of their users' mean ratings.

    Ratings outside 1 to 5, of unknown movies or without a user are left out. Movies
    with fewer users can't reach the number and are never paired.

    Someone who rates very many movies would link nearly all of them, mostly pairs that
    no one else rates. So each movie keeps a short list of its busiest users, half of
    ``at_least``. Users on both movies' lists aren't paired out: the other common users
    must make up the rest of the number, and only pairs where they do compare lists.
    """
    listed = at_least // 2
    valid = ratings.where(F.col("rating").between(1, 5) & F.col("user_id").isNotNull()).join(movies, "movie_id", "left_semi")
    scores = materialize(valid.groupBy("user_id", "movie_id").agg((F.sum("rating") / F.count("rating")).alias("score")), "scores")
    lengths = scores.groupBy("movie_id").agg(F.sum(F.col("score") * F.col("score")).alias("square"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= at_least)
    held = scores.join(lengths, "movie_id", "left_semi")
    rank = F.struct("n_rated", "user_id")
    ranked = materialize(held.join(held.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated")), "user_id").withColumn("rank", rank), "ranked")
    busiest = ranked.withColumn("place", F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("rank")))).where(
        F.col("place") <= listed).groupBy("movie_id").agg(
        F.min("rank").alias("least"), F.map_from_entries(F.collect_list(F.struct("user_id", "score"))).alias("busiest"))
    lists = materialize(lengths.join(busiest, "movie_id", "left"), "busiest_users")
    entries = materialize(ranked.join(lists.select("movie_id", "least"), "movie_id").select(
        "user_id", "movie_id", "score", "n_rated", F.coalesce(F.col("rank") >= F.col("least"), F.lit(False)).alias("on_list")), "entries")
    with dealt_into(entries.sparkSession, pairing_tasks(entries)):
        pairs = materialize(paired_out(entries).where(F.col("n_paired") >= at_least - listed), "pairs")
    known = lists.join(movies.select("movie_id", "title"), "movie_id")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("movie_id").alias(f"movie_{side}"), F.col("title").alias(f"title_{side}"),
                                        F.col("square").alias(f"square_{side}"), F.col("busiest").alias(f"busiest_{side}")), f"movie_{side}")
    both = F.coalesce(F.array_intersect(F.map_keys("busiest_a"), F.map_keys("busiest_b")), F.array().cast("array<bigint>"))
    products = F.aggregate("both", F.lit(0.0), lambda total, user: total + F.col("busiest_a")[user] * F.col("busiest_b")[user])
    return pairs.withColumn("both", both).withColumn("n_common", F.col("n_paired") + F.size("both")).where(F.col("n_common") >= at_least).select(
        "movie_a", "movie_b", "title_a", "title_b", "n_common",
        ((F.col("product") + products) / F.sqrt(F.col("square_a") * F.col("square_b"))).alias("similarity"))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of movies with at least ten common users."""
    return alike(read_table(spark, base_dir, "movies"), read_table(spark, base_dir, "ratings"))


def run_similar_movies(spark: SparkSession, base_dir: str, out: str, mode: str = KEEP) -> None:
    """Write the pairs as Parquet."""
    similar_movies(spark, base_dir).write.mode(mode).parquet(out)


# The same result in SQL (DuckDB).
SIMILAR_MOVIES_SQL = """
WITH score AS (SELECT user_id, movie_id, avg(rating) AS s FROM ratings SEMI JOIN movies USING (movie_id)
               WHERE rating BETWEEN 1 AND 5 AND user_id IS NOT NULL GROUP BY ALL),
     square AS (SELECT movie_id, title, sum(s * s) AS q FROM score JOIN movies USING (movie_id) GROUP BY ALL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, qa.title AS title_a, qb.title AS title_b, count(*) AS n_common,
       sum(a.s * b.s) / sqrt(qa.q * qb.q) AS similarity
FROM score a JOIN score b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
JOIN square qa ON qa.movie_id = a.movie_id JOIN square qb ON qb.movie_id = b.movie_id
GROUP BY a.movie_id, b.movie_id, qa.title, qb.title, qa.q, qb.q HAVING count(*) >= 10"""
