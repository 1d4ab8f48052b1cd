"""The ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def plain_ranking(docs, items, best=10):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    held = [(d, plain_terms(t)) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    spread = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            length = 25 + (75 * counts.total() * n_docs) // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                        for t, n in plain_terms(text).items() if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


def ranked(spark, docs, items, **options):
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=repr)


def test_every_score_and_tie(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["the"] * 30 + ["Été", "NAÏVE", "日本"]
    # Made-up texts of any length, with copies, so that scores tie.
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 400])))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(60)] + [(None, docs[0][1]), (5, docs[5][1]), (900, None), (901, ""), (902, "?! ..."), (903, "the " * 60_000)]
    items = [(f"q{i}", " ".join(draw.choices(words, k=12))) for i in range(8)]
    items += [("none", None), ("blank", " "), ("unknown", "nowhere else"), ("repeated", "w1 w1 W1 the"), (None, "w2-w3")]
    assert ranked(spark, docs, items) == plain_ranking(docs, items)
    assert ranked(spark, docs, items, best=1) == plain_ranking(docs, items, 1)


def test_bundles_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BUNDLE_QUERIES", 3)
    monkeypatch.setattr(search, "BLOCK_DOCS", 2)
    docs = [(i, f"a{i % 7} b{i % 5} common") for i in range(200)]
    items = [(str(i), f"a{i} b{i} common") for i in range(7)]
    assert ranked(spark, docs, items) == plain_ranking(docs, items)


@pytest.mark.parametrize("docs,items", [([], []), ([(1, "a")], []), ([], [("i", "a")]), ([(1, None)], [("i", "a")])])
def test_empty_tables(spark, docs, items):
    assert ranked(spark, docs, items) == []


def test_other_columns_are_ignored(spark):
    docs = spark.createDataFrame([(1, "red fox", "x", 5, 6)], "doc_id long, text string, terms string, n int, block int")
    items = spark.createDataFrame([("i", "fox", 3, 4)], "item_id string, text string, query int, rank int")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.search(docs, items).collect()] == [("i", 1, 1)]


def test_odd_tables(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    assert sorted(map(tuple, search.document_ranking(spark, odd_dir).collect()), key=repr) == plain_ranking(docs, items)
