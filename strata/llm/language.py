"""Language identification by Bayesian fusion of several kinds of evidence.

A text's byte trigrams give likelihoods for every language. To these come the
language that the markup declares, the suffix of the address, and what else the
host publishes. How far each can be trusted is learned from the whole table by
grouped counts of what the texts alone say. A host's own counts are smoothed
towards those of its domain, and these towards all documents.

Every declared language is learned, however few its texts are. A trigram that a
language's texts don't show has the share that it has in all languages together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import look_up, positions, saved
from strata.llm.memory import give_back
from strata.llm.urls import host_of
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Declared texts per language that the trigram tables are learned from, about; and tasks that count those of one language.
SAMPLE_TEXTS, SALTS = 1000, 16
#: Pieces taken from all over a longer text to learn from, and characters in each; a few thousand show a language's trigrams.
PIECES, PIECE_LETTERS = 8, 500
ROWS = 1 << 16
#: How much all languages' trigrams together count in each language's table, the same for rare and common languages.
COMMON = 0.1
#: Trigrams that a language must show for its own counts to weigh half, so that one mislabelled text doesn't outdo its real language.
SCARCE = ROWS / 16
#: Neighbouring trigrams share letters, so each counts as a third of an observation.
TEXT_WEIGHT = 1 / 3
#: Observations that a host's domain, and all documents, count for in a host's prior.
PRIOR_WEIGHT = 20.0
MIN_CONFIDENCE = 0.5
#: Log-odds against a text being in no language at all, so that a word or two don't settle it.
DOUBT = 10.0
GROUP_BYTES = 1 << 20


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all trigrams of texts laid end to end, and the end of each text's."""
    raw = [b"  " + " ".join((t or "").lower().split()).encode() for t in texts]
    data = np.frombuffer(b"".join([*raw, b"  "]), np.uint8).astype(np.uint32)
    codes = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    return ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), np.cumsum([len(r) for r in raw])


def count_trigrams(texts: list[str | None]) -> np.ndarray:
    """How often each table row occurs in all texts together."""
    return np.bincount(_trigrams(texts)[0], minlength=ROWS)


def learn(counts: list[np.ndarray]) -> np.ndarray:
    """Log-likelihoods [language, trigram row] from each language's counts; the last row is that of text in no language."""
    whole = sum(counts, np.full(ROWS, 0.1))
    whole *= COMMON / whole.sum()
    table = np.full((len(counts) + 1, ROWS), math.log(1 / ROWS), np.float32)
    for k, own in enumerate(counts):
        table[k] = np.log((1 - COMMON) * own / (own.sum() + SCARCE) + whole)
    return table


def text_evidence(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    """Log-likelihoods [text, language or none]; zeros for texts without visible characters."""
    rows, ends = _trigrams(texts)
    rows, starts = rows[:ends[-1]], np.append(0, ends[:-1])
    # One language at a time, so that memory doesn't grow with their number.
    out = np.stack([np.add.reduceat(of_language[rows], starts, dtype=np.float64) for of_language in table], 1) * TEXT_WEIGHT
    out[:, -1] -= DOUBT
    out[[not (t or "").strip() for t in texts]] = 0
    return out


def _pieces(text: str) -> Column:
    """The text, or evenly spaced pieces of it if it is longer than those together."""
    step = (F.length(text) - PIECE_LETTERS) / (PIECES - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(F.col(text), (i * step).cast("int") + 1, F.lit(PIECE_LETTERS)))
    return F.when(F.length(text) > PIECES * PIECE_LETTERS, F.array_join(parts, " ")).otherwise(F.col(text))


def _declared_languages(docs: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """All declared languages and the trigram counts of a sample of each one's texts."""
    named = docs.where("trim(declared) <> ''")
    share = F.lit(float(SAMPLE_TEXTS)) / F.col("texts")
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) / 1e6
    sample = named.join(F.broadcast(named.groupBy("declared").agg(F.count("*").alias("texts"))), "declared").where(
        draw < share).select("declared", F.pmod(F.xxhash64("text"), F.lit(SALTS)).alias("salt"), _pieces("text").alias("text"))

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"declared": [key[0]], "counts": [count_trigrams(rows["text"].tolist()).astype(np.int64).tobytes()]})

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"declared": [key[0]], "counts": [total.astype(np.int32).tobytes()]})

    schema = "declared string, counts binary"
    found = sorted(sample.groupBy("declared", "salt").applyInPandas(count, schema).groupBy("declared").applyInPandas(add_up, schema).collect())
    return [r["declared"] for r in found], [np.frombuffer(r["counts"], np.int32) for r in found]


def _domain_of(host: str) -> Column:
    """The last two labels."""
    return F.substring_index(host, ".", -2)


def _counts_by(scored: DataFrame, evidence: str) -> DataFrame:
    """Per value of ``evidence``, how many texts speak for each language, and for any."""
    each = scored.where(F.col(evidence).isNotNull() & F.col("spoken").isNotNull()).groupBy(evidence, "spoken").agg(
        F.count("*").cast("double").alias("texts"))
    return each.groupBy(evidence).agg(F.struct(
        F.map_from_entries(F.collect_list(F.struct("spoken", "texts"))).alias("each"), F.sum("texts").alias("all")).alias(f"by_{evidence}"))


def _count(evidence: str, k: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col(f"by_{evidence}.each"), k), F.lit(0.0))


def _for_language(evidence: str, k: Column, total: Column, everything: float) -> Column:
    """Log of how much likelier this value of ``evidence`` is in language ``k`` than in any; 0 without evidence."""
    in_any = (F.col(f"by_{evidence}.all") + 0.5) / (everything + 1.0)
    return F.coalesce(F.log((_count(evidence, k) + 0.5) / (total + 1.0) / in_any), F.lit(0.0))


def _host_share(k: Column, of_all: Column) -> Column:
    """Share of language ``k`` on the host, smoothed towards its domain's, and that towards all documents'; null without a host."""
    share = of_all
    for evidence in ("domain", "host"):
        share = (_count(evidence, k) + PRIOR_WEIGHT * share) / (F.col(f"by_{evidence}.all") + PRIOR_WEIGHT)
    return share


def identify(docs: DataFrame, key: str, text: str, declared: str | None = None, host: str | None = None) -> DataFrame:
    """Language, confidence and verdict of every row.

    ``declared`` is the column with the language that the markup states, ``host``
    that of the host name, whose last label is the address suffix. Returns the
    key, ``declared``, ``language``, ``confidence`` and ``kept``. A null in either
    column is no evidence. A text without visible characters, or that fits no
    language even with what else speaks for one, has a null language and isn't
    kept. Without any declared language to learn from, no row has a language.
    Time and the size of the tables grow with the number of declared languages.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        (F.col(declared) if declared else F.lit(None).cast("string")).alias("declared"),
                        (F.lower(host) if host else F.lit(None).cast("string")).alias("host"))
    names, counts = _declared_languages(plain)
    shared = docs.sparkSession.sparkContext.broadcast(learn(counts))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            give_back()
            out, part, held = [], [], 0
            for i, value in enumerate(batch, 1):
                part.append(value)
                held += len(value or "")
                if held > GROUP_BYTES or i == len(batch):
                    out += list(text_evidence(part, shared.value))
                    part, held = [], 0
            yield pd.Series(out, dtype=object)

    scored = plain.withColumn("by_text", F.pandas_udf(run, "array<double>")("text")).drop("text")
    best = F.array_position("by_text", F.array_max("by_text")).cast("int") - 1
    scored = saved(scored.withColumns({
        "spoken": F.when((F.array_min("by_text") < 0) & (best < len(names)), best),
        "domain": _domain_of("host"),
        "suffix": F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)),
    }), "language-evidence")
    found = {r["spoken"]: r["count"] for r in scored.where("spoken is not null").groupBy("spoken").count().collect()}
    everything = float(sum(found.values()))
    totals = F.array(*[F.lit(float(found.get(k, 0))) for k in range(len(names))]).cast("array<double>")
    hosts = _counts_by(scored, "host").withColumn("domain", _domain_of("host")).join(_counts_by(scored, "domain"), "domain").drop("domain")
    fused = look_up(scored, _counts_by(scored, "declared"), "declared", "key")
    fused = look_up(fused, _counts_by(scored, "suffix"), "suffix", "key")
    fused = look_up(fused, hosts, "host", "key")

    def weigh(k: Column) -> Column:
        """Weight of language ``k``, and the same to hold against no language, where evidence beside the text can only help."""
        total = F.get(totals, k)
        of_all = (total + 1.0) / (everything + len(names))
        share = _host_share(k, of_all)
        stated = _for_language("declared", k, total, everything) + _for_language("suffix", k, total, everything)
        text = F.get("by_text", k)
        return F.struct((text + stated + F.coalesce(F.log(share), F.lit(0.0))).alias("weight"),
                        (text + F.greatest(stated + F.coalesce(F.log(share / of_all), F.lit(0.0)), F.lit(0.0))).alias("at_best"))

    fused = fused.withColumn("weighed", F.transform(positions(F.lit(len(names))), weigh))
    fused = fused.withColumn("fused", F.col("weighed.weight"))
    top = F.array_max("fused")
    fits = (F.array_min("by_text") < 0) & (F.array_max("weighed.at_best") >= F.element_at("by_text", -1))
    spread = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    confidence = F.when(fits, 1 / spread)
    language = F.get(F.array(*[F.lit(n) for n in names]).cast("array<string>"), (F.array_position("fused", top) - 1).cast("int"))
    return fused.select(
        F.col("key").alias(key), "declared", F.when(fits, language).alias("language"),
        confidence.alias("confidence"), F.coalesce(confidence >= MIN_CONFIDENCE, F.lit(False)).alias("kept"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    return identify(read_table(spark, base_dir, "documents"), "doc_id", "text", "lang", "source")


def identify_pages(pages: DataFrame) -> DataFrame:
    """Language of web pages (``page_id``, ``url``, ``html``), from their visible text, html tag and address."""
    parts = pages.select(
        "page_id", F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*\slang\s*=\s*[\"']?([\w-]+)", 1), F.lit("")).alias("lang"),
        F.nullif(F.regexp_replace(host_of(F.col("url")), r":\d*$", ""), F.lit("")).alias("host"))
    return identify(parts, "page_id", "text", "lang", "host")
