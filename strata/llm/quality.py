"""Document quality rules, with a verdict on whole hosts.

A document fails by itself when it is too short or repeats itself. A host whose
documents fail far too often is untrustworthy as a whole, so its remaining
documents go too. A host with few documents says little about itself, so its
failure rate is shrunk towards that of all hosts by a beta prior fitted to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import look_up, positions, saved, words_of
from strata.session import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.6
WINDOW = 5
#: Per-document rules whose failures are counted by host.
RULES = ("too_short", "repetitive")


def _covered_words(by_hash: str, size: int) -> Column:
    """Words inside windows that stand more than once; ``by_hash`` holds (hash, position) in order."""
    same = [lambda x, i, k=k: F.coalesce(x["h"] == F.get(by_hash, i + k)["h"], F.lit(False)) for k in (-1, 1)]
    repeated = F.filter(F.col(by_hash), lambda x, i: same[0](x, i) | same[1](x, i))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + size - F.greatest(a["end"], p)).alias("n"), (p + size).alias("end")),
        lambda a: a["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and rule failures of each text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows found twice or more),
    ``too_short`` and ``repetitive``. A null or empty text has no words and is
    too short.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"words__": words_of(F.col(text)), "lines__": lines})
    out = out.withColumns({
        "n_words": F.size("words__").cast("long"),
        "word_chars": F.length(F.array_join("words__", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("lines__") - F.size(F.array_distinct("lines__"))).cast("long"),
        "hashes__": F.transform("words__", lambda w: F.xxhash64(w)),
    })
    at = [lambda i, k=k: F.get("hashes__", i + k) for k in range(WINDOW)]
    out = out.withColumn("windows__", F.transform(
        positions(F.size("hashes__") - (WINDOW - 1)), lambda i: F.xxhash64(*[f(i) for f in at])))
    repeats = F.size(F.array_distinct("windows__")) < F.size("windows__")
    out = out.withColumn("by_hash__", F.when(repeats, F.sort_array(
        F.transform("windows__", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("n_repeat_words", F.coalesce(_covered_words("by_hash__", WINDOW), F.lit(0)).cast("long"))
    return out.withColumns({
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
    }).drop("words__", "lines__", "hashes__", "windows__", "by_hash__")


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: shrunk failure rate per rule, and ``host_failed``.

    The beta prior has the mean failure rate of all documents and the spread of
    the hosts' own rates (method of moments), worth between 1 and 1000 documents.
    """
    counts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES])
    prior = counts.agg(
        *[(F.sum(r) / F.sum("n")).alias(f"{r}_mean") for r in RULES],
        *[F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in RULES]).first()
    rates = {}
    for r in RULES:
        mean, var = prior[f"{r}_mean"] or 0.0, prior[f"{r}_var"] or 0.0
        weight = min(1000.0, max(1.0, mean * (1 - mean) / var - 1)) if var else 1000.0
        rates[f"{r}_rate"] = (F.col(r) + mean * weight) / (F.col("n") + weight)
    return counts.select(host, *[c.alias(name) for name, c in rates.items()]).withColumn(
        "host_failed", F.greatest(*rates) > max_rate)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
          max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measures and verdict of every row: ``base_failed`` and ``kept``.

    A row without a host is judged by its own text alone. Repeated rows and keys
    are each judged; an empty table gives an empty result.
    """
    measured = saved(measure(docs.select(F.col(key), F.col(host).alias("host"), F.col(text).alias("text")), "text")
                     .drop("text"), "quality")
    judged = look_up(measured, host_verdicts(measured, "host", max_rate), "host", key)
    failed = F.col("too_short") | F.col("repetitive")
    return judged.withColumns({
        "base_failed": failed,
        "kept": ~failed & ~F.coalesce("host_failed", F.lit(False)),
    }).select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
              F.col("host").alias(host), *[f"{r}_rate" for r in RULES])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and keep-or-drop verdict of every document."""
    return judge(read_table(spark, base_dir, "documents"))
