"""Shard assignment by a weighted hash tree of regions, racks and shards.

Each row descends from the root: at every level the children draw lots for it,
a heavier child drawing better ones, and the best lot wins. A lot depends only
on the row's key and the child, so when a weight changes, rows move only into
or out of the subtree it belongs to. A shard opened in a region of its own
takes rows from everywhere, and only into itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.common import saved
from strata.session import read_table

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16
#: Rows numbered together by one task.
ROWS_PER_CHUNK = 50_000


@dataclass(frozen=True)
class Leaf:
    """One shard and where it stands."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks: int = 2) -> list[Leaf]:
    """Shards of equal weight, filling racks and regions in order."""
    return [Leaf(s // (per_rack * racks), s // per_rack, s) for s in range(shards)]


def _lot(key: Column, level: str, child: int, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in proportion to the weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def shard_of(docs: DataFrame, key: str, tree: list[Leaf], name: str) -> DataFrame:
    """Add column ``name``: the shard that a row's key descends to. A null key is a key like any other."""
    parents: dict[str, dict[int, int]] = {"region": {x.region: 0 for x in tree},
                                          "rack": {x.rack: x.region for x in tree},
                                          "shard": {x.shard: x.rack for x in tree}}
    out, above = docs.withColumn("root__", F.lit(0)), "root__"
    for level, children in parents.items():
        weight = {c: sum(x.weight for x in tree if getattr(x, level) == c) for c in children}
        lots = [F.when(F.col(above) == parent, F.struct(_lot(F.col(key), level, c, weight[c]).alias("lot"),
                                                        F.lit(c).alias("child")))
                for c, parent in children.items() if weight[c] > 0]
        out = out.withColumn(f"{level}__", F.array_min(F.array(*lots))["child"])
        above = f"{level}__"
    return out.withColumn(name, F.col("shard__")).drop("root__", *[f"{x}__" for x in parents])


def number_rows(rows: DataFrame, group: str, order: list[str], name: str,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Number each group's rows from 0 without gaps.

    A group is cut into chunks by a hash of the row; the chunks' sizes give each
    its first number, so no task numbers more than about ``rows_per_chunk`` rows.
    """
    chunks = max(1, math.ceil(rows.count() / rows_per_chunk))
    cut = rows.withColumn("chunk__", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(group).orderBy("chunk__").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "chunk__").count().select(
        group, "chunk__", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start__"))
    within = Window.partitionBy(group, "chunk__").orderBy(*order)
    return (cut.withColumn("within__", F.row_number().over(within) - 1)
            .join(starts, [group, "chunk__"])
            .withColumn(name, (F.col("start__") + F.col("within__")).cast("long"))
            .drop("chunk__", "start__", "within__"))


def place(docs: DataFrame, tree: list[Leaf], grown: list[Leaf], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot within the shard, size and checksum of every row.

    ``grown_shard`` is where the row stands once ``grown`` replaces ``tree``.
    A null text counts as empty. Rows with equal keys share a shard and get
    slots of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
                       F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
    placed = saved(shard_of(shard_of(rows, key, tree, "shard"), key, grown, "grown_shard"), "shards")
    return number_rows(placed, "shard", [key, "text_crc32", "size"], "slot").select(
        key, "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 40 shards, and its shard once a 41st has opened."""
    return place(read_table(spark, base_dir, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
