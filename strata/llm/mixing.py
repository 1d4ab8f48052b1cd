"""Mixes sources to target weights by balanced sampling with the cube method.

A source's target divided by its size says how many copies of each of its documents
to take. Whole copies are certain; the rest is each document's chance of one more.
The cube method turns chances into choices. It moves the chances of three documents
at a time along the direction that changes neither the expected number of documents
nor that of words, until one of them is 0 or 1. At most two documents of a group
stay open. Those of all groups form new groups, and so on, until each source has one
group, where the last two are rounded. If they were long, and words are missing or too
many now, as few other documents as possible make up for it.
"""

from __future__ import annotations

import itertools
import random
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import look_up, saved, words_of
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weights of the sources in their order, repeating, and how often a document is taken at most.
WEIGHTS, MOST_COPIES = (5, 2, 1), 3
#: Documents that are settled together, on average.
GROUP = 1024
#: Chances this near to 0 or 1 count as that.
NEAR = 1e-9


def settle(chances: list[float], sizes: list[int], draw: Callable[[], float]) -> list[int]:
    """Moves chances to 0 or 1, in place, keeping their sum and that of chance times size; the places of those left open, two at most."""
    held: list[int] = []
    for i in range(len(chances)):
        held.append(i)
        while len(held) == 3:
            a, b, c = held
            way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(way):
                way = (1, -1, 0)
            steps = [(k, w) for k, w in zip(held, way) if w]
            up = min((1 - chances[k]) / w if w > 0 else chances[k] / -w for k, w in steps)
            down = min(chances[k] / w if w > 0 else (1 - chances[k]) / -w for k, w in steps)
            move = up if draw() * (up + down) < down else -down
            for k, w in steps:
                moved = chances[k] + move * w
                chances[k] = 0.0 if moved < NEAR else 1.0 if moved > 1 - NEAR else moved
            held = [k for k in held if 0 < chances[k] < 1]
    return held


def land(chances: list[float], sizes: list[int], left: list[int]) -> None:
    """Rounds what is left, then changes choices, the longest first, as long as each brings the words nearer to what was expected."""
    missing = sum(chances[k] * sizes[k] for k in left)
    for k in left:
        chances[k] = float(2 * missing > sizes[k])
        missing -= chances[k] * sizes[k]
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if chances[k] == (missing < 0) and 0 < sizes[k] < 2 * abs(missing):
            chances[k] = 1 - chances[k]
            missing += sizes[k] if missing < 0 else -sizes[k]


def _settle_group(key: tuple, group: pa.Table) -> pa.Table:
    """Settles a group, large documents first; the last group of a source whole, others but for two at most."""
    number, part, groups = (k.as_py() for k in key)
    sizes, draws, ids = (group[c].to_pylist() for c in ("size", "draw", "id"))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], draws[i], ids[i] is None, ids[i]))
    chances, sizes = group["chance"].take(order).to_pylist(), [sizes[i] for i in order]
    left = settle(chances, sizes, random.Random(f"{number} {part} {groups}").random)
    if groups == 1:
        land(chances, sizes, left)
    return group.take(order).set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def _numbered(sources: DataFrame) -> DataFrame:
    """The sources with their numbers by code point, null last, from 0; no task holds them all."""
    ordered = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id())
    ordered = saved(ordered.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))), "sources")
    sizes = sorted((r["part"], r["count"]) for r in ordered.groupBy("part").count().collect())
    ahead = itertools.accumulate((n for _, n in sizes), initial=0)
    starts = ordered.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, ahead)], "part int, start bigint")
    return ordered.join(starts, "part").select("source", "source_size", "rows", (F.col("start") + F.col("place") - 1).alias("number"))


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``number`` and ``target`` to the sources (``source``, ``source_size``, ``rows``).

    The targets share the sum of all sizes by weight, and stop at ``most`` times
    their source's size; what is above is shared again until none is above.
    """
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = saved(_numbered(sources).withColumn("weight", weight), "weighted-sources")
    full, share, before = F.lit(False), 0.0, None
    while True:
        total, taken, free, stopped = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, most * F.col("source_size")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))),
            F.sum(full.cast("int"))).first()
        if stopped == before or not free:
            break
        before, share = stopped, (total - taken) / free
        full = most * F.col("source_size") < share * F.col("weight")
    return weighted.withColumn("target", F.when(full, (most * F.col("source_size")).cast("double")).otherwise(share * F.col("weight")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each row's key, ``size`` in words, ``source_size``, its source's ``target`` and the words ``taken`` from it, repeats counted.

    Null and empty texts have no words, and none are taken from them. Rows without
    a source form one of their own. Rows that repeat, or have no key, are chosen one
    by one. The same rows give the same mix, in whatever order or partitions they
    come; other columns, whatever their names, are ignored.
    """
    rows = saved(docs.select(F.col(key).alias("id"), F.struct(F.col(source).alias("source")).alias("of"), F.xxhash64(key, text).alias("draw"),
                             F.size(words_of(F.col(text))).cast("long").alias("size")), "sizes")
    sources = saved(targets(rows.groupBy("of.source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))).withColumn(
        "of", F.struct("source")).drop("source", "weight"), "targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = look_up(rows, sources, "of", "draw").drop("of").withColumn("whole", F.floor(copies + NEAR)).withColumn(
        "chance", F.greatest(copies - F.col("whole"), F.lit(0.0)))
    settled, largest = [], sources.agg(F.max("rows")).first()[0] or 0
    while True:
        # Two rows of a group stay open at most, which bounds the next groups without counting.
        groups = F.ceil(F.col("rows") / GROUP)
        grouped = open_rows.withColumn("groups", groups).withColumn("part", F.pmod(F.xxhash64("draw", "groups"), F.col("groups")))
        done = saved(grouped.groupBy("number", "part", "groups").applyInArrow(_settle_group, grouped.schema), "settled")
        last = largest <= GROUP
        settled.append(done if last else done.where("chance IN (0, 1)"))
        if last:
            break
        open_rows = done.where("chance NOT IN (0, 1)").withColumn("rows", 2 * F.col("groups")).drop("groups", "part")
        largest = 2 * -(-largest // GROUP)
    whole = settled[0]
    for more in settled[1:]:
        whole = whole.unionByName(more)
    return whole.select(F.col("id").alias(key), "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("chance")).cast("long")).alias("taken"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of its sources by weight takes."""
    return mix(read_table(spark, base_dir, "documents"))
