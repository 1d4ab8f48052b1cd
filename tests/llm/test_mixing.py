"""The mix of sources: targets, bounds, balance and reruns."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes):
    """Targets of sources by sharing the total by weight, then sharing what exceeds three times a source again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, total, stopped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, sum(sizes.values()), set()
    while True:
        free = sum(weight[s] for s in names if s not in stopped)
        share = (total - sum(3 * sizes[s] for s in stopped)) / free if free else 0
        above = {s for s in names if s not in stopped and share * weight[s] > 3 * sizes[s]}
        if not above:
            return {s: 3.0 * sizes[s] if s in stopped else share * weight[s] for s in names}
        stopped |= above


def check(rows, found):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(size[i] for i in source if source[i] == s) for s in set(source.values())}
    targets = plain_targets(sizes)
    assert sorted(r.doc_id for r in found) == sorted(source)
    for r in found:
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0
    for s, target in targets.items():
        own = [r for r in found if source[r.doc_id] == s]
        usual = sorted(r["size"] for r in own)[len(own) * 9 // 10]
        assert abs(sum(r.taken for r in own) - target) <= (usual / 2 + 1 if len(own) >= 100 else max(r["size"] for r in own) / 2)


def made_up(count=6000):
    draw = random.Random(8)
    texts = ["w " * draw.choice([1, 3, 10, 50, 300]) for _ in range(count)]
    return [(i, t, draw.choice(["a"] * 6 + ["b", "c", "é", "B", None])) for i, t in enumerate(texts)] + [
        (count, None, "a"), (count + 1, "", "b"), (count + 2, "one", "tiny"), (count + 3, None, "silent"), (count + 4, "w\t" * 90_000, "c")]


def test_sources_come_near_their_targets(spark):
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(df).collect()
    check(rows, found)
    again = mixing.mix(df.repartition(7).orderBy("text")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_settling_keeps_documents_and_words():
    draw = random.Random(4)
    sizes = [draw.choice([0, 1, 2, 2, 9, 100]) for _ in range(500)]
    chances = [0.37] * len(sizes)
    left = mixing.settle(chances, sizes, draw.random)
    assert len(left) <= 2 and all(c in (0, 1) for i, c in enumerate(chances) if i not in left)
    assert sum(chances) == pytest.approx(0.37 * len(sizes)) and sum(c * s for c, s in zip(chances, sizes)) == pytest.approx(0.37 * sum(sizes))


def test_settling_favours_no_document():
    total = [0.0] * 9
    for seed in range(4000):
        chances = [1 / 3] * 9
        mixing.settle(chances, [1, 2, 3, 4, 5, 6, 7, 8, 90], random.Random(seed).random)
        total = [t + c for t, c in zip(total, chances)]
    assert all(t / 4000 == pytest.approx(1 / 3, abs=0.03) for t in total)


def test_odd_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        check(rows, mixing.document_mix(spark, folder).collect())


def test_empty_table_and_other_columns(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = spark.createDataFrame([(1, "a b", "s", 1, 2), (None, "a b", "s", 1, 2), (1, "a b", "s", 1, 2)], SCHEMA + ", size int, number int")
    assert [r.taken for r in mixing.mix(odd).collect()] == [2, 2, 2]
