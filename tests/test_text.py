"""Tokenizers and the word, keyword and character counts on hand-built lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.text import characters, tokens_delimiters, tokens_space, tokens_whitespace
from strata.operators.sinks import REPLACE
from strata.plans import text

# Made-up lines covering blanks, tabs, doubled spaces, punctuation, other scripts and an emoji.
LINES = [
    "",
    "   ",
    "  Java java, Java hadoop HADOOP (hadoop) Hadoop. ",
    "tab\tinside  doubled   spaces ",
    'quote"d, comma(paren)*star x',
    "été café 日本語 \U0001f600",
    "a a a b b c",
]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def collect_tokens(spark, tokenizer):
    return Counter(r.word for r in text.tokens(lines_df(spark), tokenizer).collect())


def test_whitespace_tokens_drop_empties_and_keep_case(spark):
    expected = Counter(w for line in LINES for w in line.split())  # str.split splits at ASCII/Unicode space
    got = collect_tokens(spark, tokens_whitespace)
    assert got == expected
    assert "" not in got and got["Java"] == 2 and got["java,"] == 1


def test_single_space_tokens_keep_tabs(spark):
    expected = Counter(w for line in LINES for w in line.split(" ") if w)
    got = collect_tokens(spark, tokens_space)
    assert got == expected
    assert got["tab\tinside"] == 1


def test_delimiter_tokens(spark):
    import re
    expected = Counter(w for line in LINES for w in re.split(r'[ ",()*]', line) if w)
    assert collect_tokens(spark, tokens_delimiters) == expected


def test_keyword_count_exact_and_any_case(spark):
    rows = {r.term: r.n for r in text.keyword_counts(lines_df(spark)).collect()}
    assert rows == {"Java": 2, "Hadoop": 2}  # "(hadoop)" and "Hadoop." carry punctuation


def test_keyword_absent_term_gives_no_row(spark):
    assert text.keyword_counts(lines_df(spark, ["nothing here"])).count() == 0


def test_characters_are_code_points(spark):
    df = spark.createDataFrame([("a\U0001f600b",), ("",)], "s string")
    got = [r.c for r in df.select(characters(F.col("s")).alias("c")).collect()]
    assert got == [["a", "\U0001f600", "b"], []]


def test_thresholds_include_the_boundary(spark):
    lines = lines_df(spark, ["w " * 60, "v " * 59, "u " * 25])
    words = {r.word for r in text.frequent_word_list(lines, 60).collect()}
    assert words == {"w"}
    at_least = {r.word: r.n for r in text.word_counts(lines).where("n >= 25").collect()}
    assert at_least == {"w": 60, "v": 59, "u": 25}


def test_frequent_word_chars_counts_each_word_once(spark):
    lines = lines_df(spark, ["Aa " * 70 + "bB " * 65])
    chars = {r.ch: r.n for r in text.char_counts(text.frequent_word_list(lines, 60)).collect()}
    assert chars == {"a": 2, "b": 2}


def test_rare_word_letters_weighted(spark):
    lines = lines_df(spark, ["Ab1 Ab1 zé common common common"])
    got = {r.letter: r.n for r in text.rare_letter_counts(lines, 3).collect()}
    assert got == {"A": 2, "b": 2, "z": 1}


def test_heavy_hitters_against_exact_counts(spark):
    # Zipf-like made-up tokens: word i repeated 2000 // i times.
    words = [f"w{i}" for i in range(1, 400) for _ in range(2000 // i)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    total = len(words)
    exact = Counter(words)
    found = {r.item: r.n for r in __import__("strata.operators.sketches", fromlist=["x"])
             .heavy_hitters(spark, df, "word", 100, 0.001).collect()}
    assert len(found) <= 100
    for w, n in found.items():
        assert abs(n - exact[w]) <= 0.001 * total
        assert exact[w] >= 0.001 * total
    for w, n in exact.items():
        if n > 0.01 * total:
            assert w in found


def test_two_shards_are_disjoint_and_sorted(spark, tmp_path):
    out = str(tmp_path / "shards")
    result = text.word_count_sharded_files(spark, lines_df(spark), out, shards=2)
    rows = result.collect()
    assert {r.shard for r in rows} <= {0, 1}
    assert len({r.word for r in rows}) == len(rows)
    files = sorted(p for p in (tmp_path / "shards").iterdir() if p.name.startswith("part-"))
    assert len(files) == 2
    for f in files:
        words = [ln.rsplit("\t", 1)[0] for ln in f.read_text(encoding="utf-8").splitlines()]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_word_count_job_writes_tab_lines(spark, tmp_path):
    source, out = str(tmp_path / "in.txt"), str(tmp_path / "out")
    (tmp_path / "in.txt").write_text("b a\na\n", encoding="utf-8")
    text.run_word_count(spark, source, out)
    with pytest.raises(Exception):
        text.run_word_count(spark, source, out)  # an existing output is kept by default
    text.run_word_count(spark, source, out, mode=REPLACE)  # and replaced on request
    lines = sorted(ln for p in (tmp_path / "out").glob("part-*") for ln in p.read_text().splitlines())
    assert lines == ["a\t2", "b\t1"]
