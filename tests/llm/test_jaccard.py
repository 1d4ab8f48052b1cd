"""Groups of near-copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from strata.llm import jaccard


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows):
    """{id: (set size, smallest linked id)} by comparing every pair of texts that share a shingle."""
    sets, holders, above = {i: shingles(t) for i, t in rows}, defaultdict(list), {i: i for i, _ in rows}

    def top(i):
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for i in sorted(sets):
        shared = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, both in shared.items():
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                above[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def found_groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_copies_with_many_edits(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=40)
    rows = []
    for size in (5, 7, 12, 30, 60, 150, 400):
        base = draw.choices(words, k=size)
        for _ in range(70):  # near the boundary, so that some copies are linked by others only
            copy = list(base)
            for _ in range(draw.randint(0, max(1, size // 25))):
                copy[draw.randrange(size)] = draw.choice(words)
            rows.append(" ".join(copy[:draw.choice([size, size, size - size // 6])]))
        rows += [" ".join(draw.choices(words, k=size) + passage) for _ in range(30)]  # a shared passage doesn't link
    draw.shuffle(rows)
    rows = [*enumerate(rows), (9000, None), (9001, ""), (9002, " \t"), (9003, "one"), (9004, "ONE"), (9005, "x " * 50_000)]
    assert found_groups(jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))) == plain_groups(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_documents(spark, data_root, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    assert found_groups(jaccard.document_groups(spark, f"{data_root}/{folder}")) == plain_groups(rows)


def test_empty_table(spark):
    assert found_groups(jaccard.join_similar(spark.createDataFrame([], "doc_id long, text string"))) == {}
