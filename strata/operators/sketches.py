"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles.

Distinct counts and quantiles use Spark's own sketches (the DataSketches HLL
behind ``hll_sketch_agg``, and the Greenwald-Khanna summary behind
``percentile_approx``), which merge partially before the shuffle.
Heavy hitters use mergeable Misra-Gries summaries, one per task, built over
Arrow batches so a task never holds more than ``capacity`` counters plus one
batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

# Tasks get this module's functions by value, so executors need not have the
# package installed to run the per-task summaries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[capacity]
    kept = ordered.iloc[:capacity] - cut
    return kept[kept > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            summary = _prune(summary.add(counts, fill_value=0).astype("int64"), capacity)
        if len(summary):
            yield pd.DataFrame({"item": summary.index.astype(str), "weight": summary.values})
    return summarize


def heavy_hitter_candidates(items: DataFrame, col: str, capacity: int) -> DataFrame:
    """At most ``capacity`` items that include every item above ``T/(capacity+1)``.

    Each task summarises its items with ``capacity`` counters; the summaries
    are summed by item (a small shuffle) and pruned once more by the
    ``capacity+1``-th largest total, found with a bounded top-k. The pruned
    estimate of any item undercounts by at most ``T/(capacity+1)``, so every
    item above that frequency survives.
    """
    local = (items.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
             .mapInPandas(_summaries(capacity), "item string, weight long"))
    merged = local.groupBy("item").agg(F.sum("weight").alias("weight"))
    return merged.orderBy(F.col("weight").desc(), F.col("item")).limit(capacity)


def heavy_hitters(spark: SparkSession, items: DataFrame, col: str, k: int,
                  min_share: float, capacity: int | None = None) -> DataFrame:
    """The ``k`` most frequent items with their counts, in bounded memory.

    Candidates come from :func:`heavy_hitter_candidates`; their counts are
    then taken exactly by a second pass that keeps only candidate items (a
    broadcast set of at most ``capacity`` strings). Items below
    ``min_share`` of all occurrences are dropped. Returns ``item, n``.
    """
    capacity = capacity or max(10 * k, int(1 / min_share) + 1)
    candidates = heavy_hitter_candidates(items, col, capacity).select("item", F.lit(True).alias("_cand"))
    # One more pass counts the candidates exactly and, in the same aggregate,
    # everything else under a null key, which yields the total T as well.
    tallied = (items.where(F.col(col).isNotNull()).select(F.col(col).alias("item"))
               .join(F.broadcast(candidates), "item", "left")
               .groupBy(F.when(F.col("_cand"), F.col("item")).alias("item"))
               .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())  # over at most capacity + 1 rows
    return (tallied.withColumn("_total", total)
            .where(F.col("item").isNotNull() & (F.col("n") >= F.col("_total") * F.lit(min_share)))
            .orderBy(F.col("n").desc(), F.col("item")).limit(k)
            .select("item", "n"))


def approx_distinct(df: DataFrame, keys: list[str], col: str, alias: str, lg_k: int = 14) -> DataFrame:
    """Distinct count of ``col`` per group from an HLL sketch of ``2**lg_k`` buckets.

    The DataSketches HLL keeps exact hash coupons while a group is small, so
    small groups come out (almost always) exact, and its relative standard
    error is about ``1.04 / 2**(lg_k/2)`` (0.8% for ``lg_k=14``) once they grow.
    Each group holds at most one sketch of a few kilobytes, merged partially
    before the shuffle.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias(alias))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, quantiles: dict[str, float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group, values at the given quantiles, rank error at most ``1/accuracy``."""
    probs = list(quantiles.values())
    q = F.percentile_approx(col, probs, accuracy).alias("_q")
    return (df.where(F.col(col).isNotNull()).groupBy(*keys).agg(q)
            .select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]))
