"""Vector codes against a comparison of every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, width):
    """{vec_id: (code, error, label_error, digest)} by plain comparison in Python integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v))
    size = width // 16
    parts = lambda v: [v[p * size:(p + 1) * size] for p in range(16)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[parts(v)[p] for _, v, _ in kept[:64]] for p in range(16)]
    near = lambda part, book: min((gap(part, e), k) for k, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for _, v, _ in kept:
                held[near(parts(v)[p], book)[1]].append(parts(v)[p])
            books[p] = [[sum(x) // len(held[k]) for x in zip(*held[k])] if k in held else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: ([near(x, b) for x, b in zip(parts(v), books)], label) for i, v, label in kept}
    by_label = defaultdict(int)
    for pairs, label in found.values():
        by_label[label] += sum(d for d, _ in pairs)
    return {i: ("".join(f"{k:02x}" for _, k in pairs), sum(d for d, _ in pairs), by_label[label], digest) for i, (pairs, label) in found.items()}


def coded(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in codes.compress(df).collect()}


def test_search_finds_the_first_nearest_entry():
    draw = np.random.default_rng(1)
    for size, spread in ((1, 5), (4, 3), (4, 1000), (12, 40)):
        book = draw.integers(-spread, spread, (64, size))
        book[40:50] = book[:10]  # equal entries
        parts = np.concatenate([draw.integers(-spread, spread, (500, size)), book])
        distances = ((parts[:, None] - book[None]) ** 2).sum(2)
        entry, distance = codes.nearest(parts, book)
        assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_codes_match_plain_comparison(spark):
    draw = np.random.default_rng(2)
    rows = [(i * 3, draw.normal(0, 0.2, 32).round(2).tolist(), None if i % 5 == 0 else i % 3) for i in range(150)]
    rows += [(900 + i, rows[7][1], 1) for i in range(20)]  # copies
    rows += [(-5, None, 1), (-4, [], 1), (-3, [float("nan")] * 32, 1), (-2, [float("inf")] + [0.0] * 31, 1), (2000, [None] + [0.0] * 31, 1), (2001, [0.5] * 16, 1)]
    assert coded(spark.createDataFrame(rows, SCHEMA).repartition(5)) == plain_codes(rows, 32)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.1] * 16, None), (2, [3e38] * 16, 4)]
    found = coded(spark.createDataFrame(rows, SCHEMA))
    assert [found[i][:3] for i in (1, 2)] == [("00" * 16, 0, 0), ("01" * 16, 0, 0)]
    assert coded(spark.createDataFrame([(1, None, 1)], SCHEMA)) == coded(spark.createDataFrame([], SCHEMA)) == {}


def test_other_columns_are_ignored(spark):
    rows = spark.createDataFrame([(1, [0.5] * 16, 2, "a", "b")], SCHEMA + ", code string, of string")
    assert list(coded(rows)) == [1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_embeddings(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in codes.embedding_codes(spark, f"{data_root}/{folder}").collect()}
    assert found == plain_codes(rows, 64)
