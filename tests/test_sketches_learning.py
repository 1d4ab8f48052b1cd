"""Approximate jobs stay inside their error bounds; learned models beat trivial baselines."""

from __future__ import annotations

import math

from strata.plans import  text


def test_approx_top_words_bounds(spark, small_dir):
    exact = {r.word: r.n for r in text.word_count(spark, small_dir).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in text.approx_top_words(spark, small_dir).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total and exact[w] >= 0.001 * total
    assert all(w in got for w, n in exact.items() if n > 0.01 * total)


def _rank_ok(values, v, q):
    ordered = sorted(values)
    n = len(ordered)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return any(lo <= r <= hi for r in ranks)
