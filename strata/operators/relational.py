"""Filters, grouped aggregates and top-k operators expressed for Catalyst.

Every operator here is declarative, so filters reach the scan, aggregates run
in two phases (partial before the shuffle, final after it), and ranking
windows get a partial ``WindowGroupLimit`` before their exchange. That keeps a
hot key, which may hold a third of the rows, from funnelling its raw rows
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.fields import wall_clock_literal

# Small sides are broadcast only after their row count is checked against this.
BROADCAST_ROW_LIMIT = 1_000_000


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunction of exact, case-sensitive equalities; nulls never match."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range; null never matches."""
    return df.where(F.col(col).between(lo, hi))


def filter_prefix(df: DataFrame, col: str, prefixes: list[str]) -> DataFrame:
    """Rows whose text starts with any of the prefixes (case-sensitive)."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | F.col(col).startswith(prefix)
    return df.where(cond)


def filter_matches(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose whole text matches ``regex``."""
    return df.where(F.col(col).rlike(f"^(?:{regex})$"))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``LIKE``; without wildcards it is an exact match."""
    return df.where(F.col(col).like(pattern))


def filter_period(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows strictly inside ``(start, end)``: both ends exclusive.

    Python datetimes are taken as wall-clock times (``timestamp_ntz``), so the
    bounds do not move with the session time zone.
    """
    return df.where((F.col(col) > wall_clock_literal(start)) & (F.col(col) < wall_clock_literal(end)))


def having(counts: DataFrame, col: str = "n", at_least=None, below=None) -> DataFrame:
    """Threshold applied after an aggregation."""
    if at_least is not None:
        counts = counts.where(F.col(col) >= at_least)
    if below is not None:
        counts = counts.where(F.col(col) < below)
    return counts


def flatten_tags(df: DataFrame, col: str, sep: str, alias: str) -> DataFrame:
    """One row per non-empty piece of a separated field; other columns carried."""
    import re
    pieces = F.array_remove(F.split(F.col(col), re.escape(sep)), "")
    return df.withColumn(alias, F.explode(pieces))


def group_count(df: DataFrame, keys: list[str], alias: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def global_count(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row holding the number of rows; 0 for no rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def group_argmax(df: DataFrame, keys: list[str], value: str, payload: str,
                 value_alias: str | None = None) -> DataFrame:
    """Per group, the largest non-null ``value`` and the smallest ``payload`` holding it.

    ``min(struct(-value, payload))`` is a plain aggregate, so it combines
    partially before the shuffle, and it breaks ties deterministically where
    ``max_by`` would not.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(payload).alias("p")))
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, (-F.col("_best.neg")).alias(value_alias or value),
                    F.col("_best.p").alias(payload)))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: list[str], k: int, *order: Column,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    With ``ties`` every row tying the k-th is kept (``rank``), otherwise
    ``order`` should end in a unique tie-break (``row_number``).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """The first row of each group in ``order``."""
    return top_k_per_group(df, keys, 1, *order).drop("rank")


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``small`` has at most ``limit`` rows (counted with a cap of ``limit + 1``)."""
    return small.limit(limit + 1).count() <= limit


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only if it really has at most ``limit`` rows.

    The rows are counted with ``limit + 1`` as a cap, so an oversized side is
    detected without reading all of it; it is then left to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    return F.broadcast(small) if fits_broadcast(small, limit) else small


def merge_partial_means(partials: DataFrame, keys: list[str], sum_col: str = "sum",
                        count_col: str = "count", alias: str = "mean") -> DataFrame:
    """Combine partial ``(sum, count)`` rows into exact means per key.

    Partials may come from tasks, files or micro-batches; the merge is
    associative, so any grouping of the partials gives the same mean.
    """
    return (partials.groupBy(*keys)
            .agg(F.sum(sum_col).alias(sum_col), F.sum(count_col).alias(count_col))
            .withColumn(alias, (F.col(sum_col) / F.col(count_col)).cast("double")))


def mean_of_means(*means: Column) -> Column:
    """Unweighted mean of the non-null means; null when all are null."""
    total = F.lit(0).cast("double")
    count = F.lit(0)
    for m in means:
        total = total + F.coalesce(m.cast("double"), F.lit(0.0))
        count = count + F.when(m.isNotNull(), 1).otherwise(0)
    return F.when(count > 0, total / count)


def running_max_before(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                       alias: str, chunk: int = 100_000) -> DataFrame:
    """Per row, the maximum of ``value_col`` over strictly earlier rows of its group.

    A parallel prefix scan: rows are cut into chunks of ``chunk`` consecutive
    ``order_col`` values; each chunk's maximum is taken, the chunk maxima are
    scanned (few rows), and each chunk is scanned on its own. No window
    partition ever holds more than one chunk of a group, however long the
    group's history is. ``order_col`` must be unique within a group.
    """
    chunked = df.withColumn("_rm_chunk", F.floor(F.col(order_col) / chunk))
    chunk_max = chunked.groupBy(*keys, "_rm_chunk").agg(F.max(value_col).alias("_rm_cmax"))
    earlier_chunks = Window.partitionBy(*keys).orderBy("_rm_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(*keys, "_rm_chunk", F.max("_rm_cmax").over(earlier_chunks).alias("_rm_prior"))
    inside = Window.partitionBy(*keys, "_rm_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_rm_inside", F.max(value_col).over(inside))
    return (scanned.join(prior, [*keys, "_rm_chunk"])
            .withColumn(alias, F.greatest("_rm_prior", "_rm_inside"))
            .drop("_rm_chunk", "_rm_prior", "_rm_inside"))
