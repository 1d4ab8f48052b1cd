"""Word, keyword and character frequencies over lines of prose.

Three tokenizers are offered: runs of ASCII white space, each single space,
and the scripting tool's six-character delimiter set. Counting is
``explode`` + ``groupBy().count()``, which aggregates partially in every task
before the shuffle, so a very common word costs one counter per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.functions.text import (
    canonical_term, characters, tokens_delimiters, tokens_space, tokens_whitespace,
)
from strata.operators.relational import having
from strata.operators.sinks import (
    KEEP, avro_record_schema, shard_of_file, split_last, write_avro_records, write_delimited,
    write_hash_sharded, write_text, write_tuples,
)
from strata.operators.sketches import heavy_hitters
from strata.session import fresh_path, read_table
from strata.sources.files import load_lines, read_avro

Tokenizer = Callable[[Column], Column]
TOKENIZERS: dict[str, Tokenizer] = {
    "whitespace": tokens_whitespace,
    "space": tokens_space,
    "delimiters": tokens_delimiters,
}

# Terms counted by the keyword job: exact spelling, and any letter case.
EXACT_TERMS = ["Java"]
ANY_CASE_TERMS = ["Hadoop"]


def prose(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line column of the prose table (tokenizing is too cheap to be worth a shuffle)."""
    return read_table(spark, base_dir, "prose_lines").select("line")


def tokens(lines: DataFrame, tokenizer: Tokenizer = tokens_whitespace,
           line_col: str = "line") -> DataFrame:
    """One row per token, column ``word``."""
    return lines.select(F.explode(tokenizer(F.col(line_col))).alias("word"))


def word_counts(lines: DataFrame, tokenizer: Tokenizer = tokens_whitespace,
                line_col: str = "line") -> DataFrame:
    """``(word, n)`` for every distinct token; case and punctuation are kept."""
    return tokens(lines, tokenizer, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keyword_counts(lines: DataFrame, exact: list[str] = EXACT_TERMS,
                   any_case: list[str] = ANY_CASE_TERMS, line_col: str = "line") -> DataFrame:
    """``(term, n)`` for listed terms that occur as whole white-space tokens."""
    line = F.col(line_col)
    hint = F.lit(False)
    for term in exact:
        hint = hint | line.contains(term)
    for term in any_case:
        hint = hint | F.lower(line).contains(term.lower())
    term = canonical_term(F.col("word"), exact, any_case)
    return (tokens(lines.where(hint), tokens_whitespace, line_col)
            .select(term.alias("term")).where(F.col("term").isNotNull())
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def frequent_word_list(lines: DataFrame, at_least: int = 60) -> DataFrame:
    """Single-space tokens counted at least ``at_least`` times, word only."""
    return having(word_counts(lines, tokens_space), at_least=at_least).select("word")


def char_counts(words: DataFrame, fold: bool = True) -> DataFrame:
    """``(ch, n)``: code points over each listed word once, lower-cased if ``fold``."""
    ch = F.explode(characters(F.col("word"))).alias("ch")
    chars = words.select(ch)
    if fold:
        chars = chars.select(F.lower("ch").alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def rare_letter_counts(lines: DataFrame, below: int = 3) -> DataFrame:
    """ASCII letters of words seen fewer than ``below`` times, weighted by count."""
    rare = having(word_counts(lines, tokens_space), below=below)
    letters = rare.select(F.explode(F.regexp_extract_all("word", F.lit("[A-Za-z]"), 0)).alias("letter"),
                          "n")
    return letters.groupBy("letter").agg(F.sum("n").alias("n"))


def search_index(lines: DataFrame) -> DataFrame:
    """The terms of every file: how often each occurs there, in how many files, and how strongly it marks the file.

    A term is a longest run of letters, combining marks and decimal digits of any
    script, in lower case. Its weight in a file is its count there times the
    logarithm of one plus all files over those that hold it.
    """
    terms = F.regexp_extract_all("line", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    postings = lines.select("file_name", F.explode(terms).alias("term")).groupBy(F.lower("term").alias("term"), "file_name").agg(
        F.count(F.lit(1)).alias("n"))
    files = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_files"))
    n_all = lines.select("file_name").distinct().count()
    return postings.join(files, "term").select(
        "term", "file_name", "n", "n_files", (F.col("n") * F.log(1 + F.lit(float(n_all)) / F.col("n_files"))).alias("weight"))


def find_files(index: DataFrame, terms: list[str]) -> DataFrame:
    """The files that hold any of the terms, with the sum of their weights, the best match first."""
    wanted = [t.lower() for t in terms]
    return index.where(F.col("term").isin(wanted)).groupBy("file_name").agg(
        F.sum("weight").alias("score")).orderBy(F.col("score").desc(), "file_name")


# ---------------------------------------------------------------- queries

def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space word count of the prose."""
    return word_counts(prose(spark, base_dir))


def word_count_tokenized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count with the six-character delimiter tokenizer."""
    return word_counts(prose(spark, base_dir), tokens_delimiters)


def word_count_single_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count splitting at each single space."""
    return word_counts(prose(spark, base_dir), tokens_space)


def keyword_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of Java (exact) and Hadoop (any case)."""
    return keyword_counts(prose(spark, base_dir))


def word_count_at_least(spark: SparkSession, base_dir: str, threshold: int = 25) -> DataFrame:
    """White-space word counts of at least ``threshold``."""
    return having(word_count(spark, base_dir), at_least=threshold)


def frequent_words(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    """Single-space words seen at least ``threshold`` times."""
    return frequent_word_list(prose(spark, base_dir), threshold)


def frequent_word_chars(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    """Lower-cased character counts over the distinct frequent words."""
    return char_counts(frequent_words(spark, base_dir, threshold), fold=True)


def rare_word_letters(spark: SparkSession, base_dir: str, below: int = 3) -> DataFrame:
    """Case-sensitive letter counts over rare words, weighted by word count."""
    return rare_letter_counts(prose(spark, base_dir), below)


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100,
                     min_share: float = 0.001) -> DataFrame:
    """The ``k`` most frequent white-space tokens, found in bounded memory."""
    found = heavy_hitters(spark, tokens(prose(spark, base_dir)), "word", k, min_share)
    return found.select(F.col("item").alias("word"), F.col("n").alias("n_estimate"))


WORD_COUNT_AVRO_SCHEMA = avro_record_schema(
    "WordCount", [("key", "string", "ascending"), ("value", "int", "ascending")])


def word_count_avro_files(spark: SparkSession, lines: DataFrame, out: str, mode: str = KEEP) -> DataFrame:
    """Write the word count as Avro ``{key, value}`` records and read them back."""
    pairs = word_counts(lines).select(F.col("word").alias("key"), F.col("n").cast("int").alias("value"))
    write_avro_records(pairs, out, WORD_COUNT_AVRO_SCHEMA, mode=mode)
    return read_avro(spark, out)


def word_count_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space word count round-tripped through Avro files."""
    return word_count_avro_files(spark, prose(spark, base_dir), fresh_path(spark, "word_count_avro"))


def word_count_sharded_files(spark: SparkSession, lines: DataFrame, out: str,
                             shards: int = 2, mode: str = KEEP) -> DataFrame:
    """Write the word count as key-disjoint sorted shards; read back with shard numbers."""
    write_hash_sharded(word_counts(lines), ["word"], out, shards, mode=mode)
    word, n = split_last(F.col("value"))
    return spark.read.text(out).select(word.alias("word"), n.cast("bigint").alias("n"),
                                       shard_of_file(F.input_file_name()).alias("shard"))


def word_count_two_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space word count written as two key-disjoint shards."""
    return word_count_sharded_files(spark, prose(spark, base_dir),
                                    fresh_path(spark, "word_count_two_shards"))


def prose_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """A weighted search index over the prose files."""
    return search_index(read_table(spark, base_dir, "prose_lines"))


# ---------------------------------------------------------------- jobs
# Each job writes to ``out``; pass ``mode=REPLACE`` to let a rerun replace it.

def run_word_count(spark: SparkSession, source: str, out: str, tokenizer: str = "whitespace",
                   mode: str = KEEP) -> None:
    """word TAB count lines, no header."""
    write_delimited(word_counts(load_lines(spark, source), TOKENIZERS[tokenizer]), out, mode=mode)


def run_word_count_single_space(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """``(word,n)`` lines in one text file."""
    write_tuples(word_counts(load_lines(spark, source), tokens_space), out, single_file=True, mode=mode)


def run_frequent_words(spark: SparkSession, source: str, out: str, threshold: int = 60,
                       mode: str = KEEP) -> None:
    """Frequent words one per line in one text file."""
    write_text(frequent_word_list(load_lines(spark, source), threshold), out, F.col("word"),
               single_file=True, mode=mode)


def run_frequent_word_chars(spark: SparkSession, source: str, out: str, threshold: int = 60,
                            mode: str = KEEP) -> None:
    """``(ch,n)`` lines in one text file."""
    write_tuples(char_counts(frequent_word_list(load_lines(spark, source), threshold)), out,
                 single_file=True, mode=mode)


def run_word_count_avro(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Write the word count as Avro key/value records."""
    word_count_avro_files(spark, load_lines(spark, source), out, mode)


def run_word_count_two_shards(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Write the word count as two key-disjoint files sorted by word."""
    word_count_sharded_files(spark, load_lines(spark, source), out, mode=mode)


def run_prose_search_index(spark: SparkSession, base_dir: str, out: str, mode: str = KEEP) -> None:
    """Write the index as Parquet, sorted by term, so that a search for a few terms reads little of it."""
    prose_search_index(spark, base_dir).repartitionByRange("term").sortWithinPartitions("term").write.mode(mode).parquet(out)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# Each constant states a job's result over the tables registered as views.

_WHITESPACE_TOKENS_SQL = r"""
SELECT unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM prose_lines"""
_SPACE_COUNTS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM prose_lines)
GROUP BY word"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WHITESPACE_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_TOKENIZED_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ ",()*]'), lambda x: x <> '')) AS word
  FROM prose_lines)
GROUP BY word"""
WORD_COUNT_SINGLE_SPACE_SQL = _SPACE_COUNTS_SQL
KEYWORD_COUNT_SQL = f"""
SELECT term, count(*) AS n FROM (
  SELECT CASE WHEN word = 'Java' THEN 'Java' WHEN lower(word) = 'hadoop' THEN 'Hadoop' END AS term
  FROM ({_WHITESPACE_TOKENS_SQL}))
WHERE term IS NOT NULL GROUP BY term"""
WORD_COUNT_AT_LEAST_SQL = f"SELECT word, n FROM ({WORD_COUNT_SQL}) WHERE n >= 25"
FREQUENT_WORDS_SQL = f"SELECT word FROM ({_SPACE_COUNTS_SQL}) WHERE n >= 60"
FREQUENT_WORD_CHARS_SQL = f"""
SELECT lower(ch) AS ch, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM ({FREQUENT_WORDS_SQL}))
GROUP BY lower(ch)"""
RARE_WORD_LETTERS_SQL = f"""
SELECT letter, sum(n) AS n FROM (
  SELECT unnest(regexp_extract_all(word, '[A-Za-z]')) AS letter, n
  FROM ({_SPACE_COUNTS_SQL}) WHERE n < 3)
GROUP BY letter"""
WORD_COUNT_AVRO_SQL = f"SELECT word AS key, CAST(n AS INTEGER) AS value FROM ({WORD_COUNT_SQL})"
PROSE_SEARCH_INDEX_SQL = r"""
WITH t AS (SELECT file_name, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM prose_lines),
     p AS (SELECT term, file_name, count(*) AS n FROM t GROUP BY ALL)
SELECT term, file_name, n, count(*) OVER (PARTITION BY term) AS n_files,
       n * ln(1 + (SELECT count(DISTINCT file_name) FROM prose_lines) / count(*) OVER (PARTITION BY term)) AS weight
FROM p"""
