"""Similarity join of texts by the Jaccard index of their word shingles.

Shingles are ordered from rare to common. Two similar sets must then agree on
some of their first shingles, so only those are filed. Small sets are filed
under every pair of their first shingles, which few others share; for large sets
the pairs would be too many, and they are filed under single shingles, whose
lists are scanned. The boundary is where the expected cost is least.

An entry also says how many shingles a set has left from there on. Two similar sets
must both have enough left at the first entry that they share, which rules out most
pairs without looking at them, and most loosely related members of long lists.

Sets that share an entry are candidates, and candidates are compared in full. A
list may hold thousands of copies, so not all its pairs are compared: its members
are first compared with the one that has least of its own, then with a few others,
and later only across the groups that are not linked yet. No link that would join
two groups is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import hashing
from strata.llm.common import look_up, saved
from strata.llm.components import components
from strata.llm.memory import give_back
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(hashing)

SHINGLE = 5
#: Similarity in percent.
SIMILAR = 75
#: Cells that count shingles, by hash, to tell common ones; and parts they travel in.
CELLS, PARTS = 1 << 20, 64
#: Largest set that may be filed by pairs, and the cost of scanning a list entry against that of writing one.
LARGEST_SMALL, SCAN_COST = 48, 3.0
#: Rounds of comparing lists with a few members, at most, and pairs per list entry that are few enough to compare them all.
ROUNDS, FEW_PAIRS = 5, 4
#: Size of the bitmap that tells texts without candidates.
FILTER_BITS = 1 << 22
#: Bytes of the bitmap of each set's hashes, which rules out most dissimilar pairs before whole sets are moved.
OUTLINE = 256
#: Bytes of text whose sets are made at once; the work takes some fifty times as much memory.
GROUP_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    raw = [(t or "").encode() for t in texts]
    data = _LOWER[np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)]
    turns = np.flatnonzero(np.diff(_BLANK[data])) + 1
    starts, ends = turns[::2], turns[1::2]
    words = hashing.piece_hashes(data, starts, ends)
    whole = hashing.sequence_hashes(words, SHINGLE)
    cuts = np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raw)]))
    out = []
    for first, last in zip(cuts, cuts[1:]):
        if last - first >= SHINGLE:
            out.append(np.unique(whole[first:last - SHINGLE + 1]))
        else:
            out.append(hashing.sequence_hashes(words[first:last], last - first) if last > first else words[:0])
    return out


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and shingle sets, for a few megabytes of text at a time."""
    for batch in batches:
        give_back()
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        start = held = 0
        for i, size in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist(), 1):
            held += size
            if held > GROUP_BYTES or i == len(keys):
                yield keys[start:i], shingle_sets(texts.slice(start, i - start).to_pylist())
                start, held = i, 0


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A size and two fingerprints of each set; at the end, in parts, how often the task met the shingles of each cell."""
    columns, counts = ["id", "n", "print1", "print2", "part", "counts"], np.zeros(CELLS, np.int64)
    for keys, sets in _sets_of(batches):
        counts += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        sums = [(len(s), int(np.bitwise_xor.reduce(s)), int(hashing.mix(s).sum())) if len(s) else (0, 0, 0) for s in sets]
        n, one, two = (np.array(x, np.uint64).view(np.int64) for x in zip(*sums))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n), pa.array(one), pa.array(two),
                                          pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())], columns)
    parts = [p.astype(np.int64).tobytes() for p in np.split(counts, PARTS)]
    yield pa.RecordBatch.from_arrays([*[pa.nulls(PARTS, pa.int64())] * 4, pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], columns)


def _add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
    return pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})


def shingle_levels(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, from 0 for rare, given the counts (``part``, ``counts``) of all tasks."""
    parts = counted.withColumn("salt", F.spark_partition_id() % 32)
    for by in (["part", "salt"], ["part"]):
        summed = parts.groupBy(*by).applyInPandas(_add_up, "part int, counts binary")
        parts = summed.withColumn("salt", F.lit(0))
    rows = sorted(parts.select("part", "counts").collect())
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]) if rows else np.zeros(CELLS)
    return np.minimum(np.log2(1 + counts / (1 + counts.mean())) * 2, 63).astype(np.uint64)


def _first(n: int, shared: int) -> int:
    """How many first shingles of a set of ``n`` hold the ``shared`` first ones it has in common with a similar set."""
    return min(n, n - -(-SIMILAR * n // 100) + shared)


def boundary(sizes: dict[int, int]) -> int:
    """The largest set to file by pairs, given how many sets there are of each size up to LARGEST_SMALL."""
    def cost(limit: int) -> float:
        pairs = sum(c * _first(n, 2) * (_first(n, 2) - 1) / 2 for n, c in sizes.items() if n <= limit)
        return pairs + SCAN_COST * sum(c * _first(n, 1) for n, c in sizes.items() if 100 * n > SIMILAR * limit)
    return min(range(1, LARGEST_SMALL + 1), key=cost)


def entries(shingles: np.ndarray, levels: np.ndarray, small: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is filed under: pairs if it has at most ``small`` shingles, single ones if a similar set may be larger.

    With each entry comes the number of shingles that the set can share with one
    whose first common entry it is.
    """
    n = len(shingles)
    ordered = np.sort((levels[(shingles % np.uint64(CELLS)).astype(np.int64)] << np.uint64(58)) | (shingles >> np.uint64(6)))
    filed, left = [ordered[:0]], [np.zeros(0, np.int64)]
    if 1 < n <= small:
        a, b = np.triu_indices(_first(n, 2), 1)
        filed.append(hashing.mix(ordered[a] + hashing.mix(ordered[b])))
        left.append(n - b + 1)
    if 100 * n > SIMILAR * small:
        filed.append(ordered[:_first(n, 1)])
        left.append(n - np.arange(_first(n, 1)))
    return np.concatenate(filed), np.concatenate(left)


def file_sets(texts: DataFrame, levels: np.ndarray, small: int) -> DataFrame:
    """One row (``entry``, ``id``, ``n``, ``left``) for everything that a set is filed under."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets_of(batches):
            filed, left = zip(*[entries(s, shared.value, small) for s in sets])
            counts = [len(f) for f in filed]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(filed).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), counts)),
                pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), counts)), pa.array(np.concatenate(left).astype(np.int32))],
                ["entry", "id", "n", "left"])

    return texts.mapInArrow(run, "entry bigint, id bigint, n int, left int")


def pack_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The sets (``id``, ``n``, ``outline``, ``packed``) of the texts in ``members``: five bytes of each hash, enough to compare two sets.

    A bitmap of the members' hashes, of a fixed size, spares most other texts
    the work and the way to the join.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int")
    words = members.select(place.alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, place & 31))").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[[r["word"] for r in words]] = [r["bits"] for r in words]
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = batch.column(2).to_numpy()
                yield batch.filter(pa.array((shared.value[places >> 5] >> (places & 31).astype(np.uint32)) & 1 == 1))

        for keys, sets in _sets_of(wanted()):
            packed = [np.sort(s >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_outline(s) for s in sets], pa.binary()), pa.array(packed, pa.binary())], ["id", "n", "outline", "packed"])

    return texts.select("id", "text", place.alias("place")).mapInArrow(
        run, "id bigint, n bigint, outline binary, packed binary").join(members, "id", "left_semi")


def _outline(shingles: np.ndarray) -> bytes:
    held = np.zeros(8 * OUTLINE, bool)
    held[(shingles % np.uint64(8 * OUTLINE)).astype(np.int64)] = True
    return np.packbits(held).tobytes()


def _may_be_similar(left: pd.Series, left_n: pd.Series, right: pd.Series, right_n: pd.Series) -> pd.Series:
    """False only where an outline proves that too much of one set is missing from the other."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, OUTLINE) for x in (left, right))
    missing = [np.bitwise_count(x & ~y).sum(1, dtype=np.int64) for x, y in ((a, b), (b, a))]
    return pd.Series((100 * missing[0] <= (100 - SIMILAR) * left_n.to_numpy()) & (100 * missing[1] <= (100 - SIMILAR) * right_n.to_numpy()))


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view(np.uint64)[:, 0]


def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    def same(a: bytes, b: bytes) -> bool:
        a, b = _unpack(a), _unpack(b)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= SIMILAR * (len(a) + len(b) - both)
    return pd.Series([same(a, b) for a, b in zip(left, right)], dtype=bool)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar."""
    def beside(rows: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            rows = rows.join(sets.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return rows

    likely = beside(pairs, "outline", "n").where(
        F.pandas_udf(_may_be_similar, "boolean")("outline_a", "n_a", "outline_b", "n_b")).select("a", "b")
    return beside(likely, "packed").where(F.pandas_udf(_similar, "boolean")("packed_a", "packed_b")).select("a", "b")


def _enough(left: Column, n: Column, other_n: Column) -> Column:
    """Whether ``left`` common shingles can make sets of these sizes similar."""
    return (100 + SIMILAR) * left.cast("long") >= SIMILAR * (n.cast("long") + other_n)


def _meet() -> Column:
    """Whether two members of a list, (id, n, left) and (other, other_n, other_left), may be similar with this as their first common entry."""
    return (F.col("id") != F.col("other")) & _enough(F.least("left", "other_left"), F.col("n"), F.col("other_n"))


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _with_some_members(lists: DataFrame, turn: int) -> DataFrame:
    """Every member of a list beside the one with fewest rare shingles of its own, later beside two that change with ``turn``."""
    own = (F.col("n") - F.col("left")) / F.col("n") if not turn else F.lit(0.0)
    draw = F.struct(own.alias("own"), F.xxhash64("id", F.lit(turn)).alias("draw"), F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("left").alias("other_left"))
    ends = lists.groupBy("entry").agg(F.min(draw).alias("low"), F.max(draw).alias("high"))
    sides = ends.select("entry", F.explode(F.array("low", "high") if turn else F.array("low")).alias("one")).select("entry", "one.other", "one.other_n", "one.other_left")
    return lists.join(sides, "entry").where(_meet())


def link(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) of the similar members of all lists (``entry``, ``id``, ``n``, ``left``)."""
    size, open_lists, found = lists.count(), lists, None
    for turn in range(ROUNDS + 1):
        if turn:
            # What is left: lists whose members are not all linked, where the members outside the largest group matter.
            named = open_lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
                "component", F.coalesce("component", "id"))
            held = named.groupBy("entry", "component").count()
            most = held.groupBy("entry").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                             F.sum("count").alias("members"), F.count("*").alias("groups"))
            named = saved(named.join(most.where("groups > 1"), "entry"), "open-lists")
            outside = named.where("component <> largest")
            left = outside.agg(F.sum("members")).first()[0] or 0
            if not left:
                break
            if left <= FEW_PAIRS * size or turn == ROUNDS:
                others = named.select("entry", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("left").alias("other_left"),
                                      F.col("component").alias("other_component"))
                rest = outside.join(others, "entry").where((F.col("component") != F.col("other_component")) & _meet())
                return components(found.unionByName(saved(compare(_pairs(rest), sets), "links")))
            open_lists = named.select("entry", "id", "n", "left")
        new = saved(compare(_pairs(_with_some_members(open_lists, turn)), sets), "links")
        found = new if found is None else found.unionByName(new)
        groups = components(found)
    return groups


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_shingles`` and ``component_id``, the least key that it is linked to, directly or not.

    Texts without words are linked with nothing. Keys are integers; rows that
    share a key count as one document, and a row without a key stays alone,
    with a null component.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    survey = saved(texts.mapInArrow(_survey, "id bigint, n bigint, print1 bigint, print2 bigint, part int, counts binary"), "sets")
    summary = survey.where("part is null").select("id", "n", "print1", "print2")
    filled = summary.where("n > 0 and id is not null").withColumn("set", F.struct("n", "print1", "print2"))
    firsts = filled.groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same = saved(look_up(filled.select("id", "set"), firsts.drop("copies"), "set", "id").where("first < id").select("id", "first"), "copies")
    sizes = {r["n"]: r["count"] for r in filled.where(F.col("n") <= 2 * LARGEST_SMALL).groupBy("n").count().collect()}
    keyed = texts.where(F.col("id").isNotNull())
    filed = saved(file_sets(keyed, shingle_levels(survey.where("part is not null").select("part", "counts")), boundary(sizes)), "filed-sets")
    met = saved(filed.groupBy("entry").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("n").alias("least")).where(
        "low < high").select("entry", "least"), "shared-entries")
    lists = filed.join(met, "entry").where(_enough(F.col("left"), F.col("n"), F.col("least")))
    lists = lists.join(same, "id", "left").where("first is null").groupBy("entry", "id", "n").agg(F.max("left").alias("left"))
    lists = saved(lists, "lists")
    several = lists.groupBy("entry").count().where("count > 1").select("entry")
    lists = saved(lists.join(several, "entry"), "lists")
    members = lists.select("id").distinct()
    sets = saved(pack_sets(keyed, members), "packed-sets")
    groups = saved(link(lists, sets), "groups")
    by_first = same.select("id", F.col("first").alias("node")).unionByName(groups.select(F.col("node").alias("id"), "node"))
    named = by_first.join(groups, "node", "left").select("id", F.coalesce("component", "node").alias("component"))
    return summary.join(named.groupBy("id").agg(F.min("component").alias("component")), "id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return join_similar(read_table(spark, base_dir, "documents"))
