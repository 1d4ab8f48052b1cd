"""Ranked lexical search: the documents that answer each of many queries best.

Terms are partitioned over owners, rare terms first. Documents lie in blocks, and
for every block a bundle of queries passes through the owners one after another.
A bundle carries, for each of its queries, the scores that documents have gathered
so far; each owner adds the contributions of its terms and sends the bundle on.
What can no longer come among the best of its block, even with every term that is
still to come, is left behind, so a bundle stays small and the ranking exact.
All scores are whole numbers, so their order doesn't depend on that of the sums.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import saved
from strata.operators.relational import top_k_per_group
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = 10
#: A term belongs to the first owner whose bound its weight reaches, else to the last one.
OWNER_BOUNDS = (4000, 2000, 1000)
#: Documents in a block on average, least number of blocks, and queries in a bundle on average.
BLOCK_DOCS, LEAST_BLOCKS, BUNDLE_QUERIES = 4096, 64, 512
#: Size of the bitmap that tells terms which no query holds.
FILTER_BITS = 1 << 22
#: No term adds more than its weight times this.
MOST = 1_000_000
_LONGS = pa.list_(pa.int64())

#: ASCII letters in lower case and digits stay, other ASCII characters part terms, and all bytes of other characters stay.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Counter:
    """Every term of a text in UTF-8 and how often it occurs."""
    return Counter((text or b"").translate(_FOLD).split())


def term_number(term: bytes) -> int:
    """A term's 64-bit hash as a signed number; two terms that share one are not to be expected."""
    number = xxhash.xxh3_64_intdigest(term)
    return number - (1 << 64) if number >> 63 else number


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(query, term_number(t), n) for query, text in zip(batch.column(0).to_pylist(), _texts(batch, 1)) for t, n in terms_of(text).items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[], [], []])], ["query", "term", "count"])


def _term_filter(query_terms: DataFrame) -> np.ndarray:
    """A bitmap of a fixed size with a bit for each term of the queries."""
    place = F.col("term").bitwiseAND(FILTER_BITS - 1)
    words = query_terms.select(place.alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 31 AS int)))").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[[r["word"] for r in words]] = [r["bits"] for r in words]
    return bits


def file_terms(texts: DataFrame, query_terms: DataFrame) -> DataFrame:
    """For each text (``doc_id``, ``text``), ``n`` terms with repeats, and number and count of those that a query may hold."""
    shared = texts.sparkSession.sparkContext.broadcast(_term_filter(query_terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        @lru_cache(1 << 17)
        def wanted(term: bytes) -> int | None:
            number = term_number(term)
            place = number & (FILTER_BITS - 1)
            return number if int(bits[place >> 5]) >> (place & 31) & 1 else None

        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in _texts(batch, 1):
                found = terms_of(text)
                sizes.append(found.total())
                filed = [(number, n) for t, n in found.items() if (number := wanted(t)) is not None]
                terms.append([number for number, _ in filed])
                counts.append([n for _, n in filed])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, _LONGS),
                                              pa.array(counts, _LONGS)], ["doc_id", "n", "terms", "counts"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, terms array<bigint>, counts array<bigint>")


def _owned(filed: DataFrame, common: dict[int, int], owner: int) -> DataFrame:
    """The filed documents with the terms of one owner only; terms missing in ``common`` belong to the first owner."""
    known = np.array(sorted(common), np.int64)
    shared = filed.sparkSession.sparkContext.broadcast((known, np.array([common[t] for t in known.tolist()], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, owners = shared.value
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            own = np.zeros(len(terms), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                own = np.where(known[at] == terms, owners[at], 0)
            own = own == owner
            ends = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[own], minlength=len(sizes)).cumsum()
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            lists = {"terms": terms, "counts": counts}
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(lists[c][own])) if c in lists else batch.column(c)
                                              for c in batch.schema.names], batch.schema.names)

    return filed.mapInArrow(run, filed.schema)


def best_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores above 0, highest first; equal ones in the order of their places."""
    found = np.flatnonzero(scores)
    if len(found) > count:
        found = found[scores[found] >= np.partition(scores[found], -count)[-count]]
    return found[np.argsort(-scores[found], kind="stable")][:count]


def _arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as slices of one array."""
    whole = lists.combine_chunks()
    return np.split(whole.flatten().to_numpy(), whole.value_lengths().to_numpy().cumsum()[:-1]) if len(whole) else []


def _pass_by(owner: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's work on a bundle that passes by: add the contributions of its terms, leave behind what can't win any more."""
    def run(bundle: pa.Table, documents: pa.Table) -> pa.Table:
        # A block's documents meet its bundles at every owner, so a place in this order always names the same one.
        ids = documents["doc_id"].to_numpy()
        order = np.lexsort([documents["doc"].to_numpy(), ids])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        terms, counts = (documents[c].combine_chunks() for c in ("terms", "counts"))
        sizes = terms.value_lengths().to_numpy()
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        terms, counts, places, lengths = terms[by_term], counts[by_term], np.repeat(place, sizes)[by_term], np.repeat(documents["length"].to_numpy(), sizes)[by_term]
        shares = 1000 * MOST * counts // (1000 * counts + 8 * lengths)
        found, left = [], []
        lists = zip(*(_arrays(bundle[c]) for c in ("owners", "terms", "weights", "places", "scores")))
        for owners, asked, weights, known, gathered in lists:
            scores = np.zeros(len(order), np.int64)
            scores[known] = gathered
            mine = owners == owner
            starts, ends = (np.searchsorted(terms, asked[mine], side) for side in ("left", "right"))
            for start, end, weight in zip(starts, ends, weights[mine]):
                scores[places[start:end]] += weight * shares[start:end]
            first = best_places(scores, best)
            found.append(first)
            to_come = MOST * weights[owners > owner].sum()
            kept = np.flatnonzero(scores >= max(1, scores[first[-1]] - to_come if len(first) == best else 1))
            left.append((kept, scores[kept], scores[first]))
        if owner == len(OWNER_BOUNDS):
            return pa.table({"query": np.repeat(bundle["query"].to_numpy(), [len(f) for f in found]),
                             "doc_id": ids[order[np.concatenate([order[:0], *found])]],
                             "score": np.concatenate([ids[:0], *(x[2] for x in left)])})
        for c, values in (("places", [x[0].astype(np.int32) for x in left]), ("scores", [x[1] for x in left])):
            bundle = bundle.set_column(bundle.schema.get_field_index(c), c, pa.array(values, bundle.schema.field(c).type))
        return bundle
    return run


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """Rows (``query_key``, ``rank``, ``doc_id``, ``score``): the ``best`` documents of each query with a score above 0.

    Each row of ``queries`` is a query, also where rows repeat. Equal scores rank
    by ascending id. Null and empty texts hold no terms; rows without an id count
    in the statistics but can't be named, so they are not ranked; of rows that share
    an id each is ranked. Other columns, whatever their names, are ignored.
    """
    asked = saved(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_key).alias("name"), F.col(query_text).alias("text")), "queries")
    held = saved(asked.select("query", "text").mapInArrow(_query_terms, "query bigint, term bigint, count bigint"), "query-terms")
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    filed = saved(file_terms(texts, held).withColumn("doc", F.monotonically_increasing_id()), "filed-terms")
    n_queries = asked.count()
    n_docs, n_terms = filed.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()

    spread = filed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("docs") + 1)))
    owner = sum((F.when(weight < bound, 1).otherwise(0) for bound in OWNER_BOUNDS), F.lit(0))
    weights = saved(spread.join(held.select("term").distinct(), "term").select("term", weight.alias("weight"), owner.alias("owner")), "term-weights")
    # Each of these terms is in over a fiftieth of the documents, so there are at most fifty times as many as a document holds on average.
    common = {r["term"]: r["owner"] for r in weights.where("owner > 0").select("term", "owner").collect()}

    n_blocks, n_bundles = max(LEAST_BLOCKS, -(-n_docs // BLOCK_DOCS)), max(1, -(-n_queries // BUNDLE_QUERIES))
    documents = filed.where("doc_id is not null and size(terms) > 0").select(
        "doc_id", "doc", F.expr(f"25 + (75 * cast(n AS decimal(20, 0)) * {n_docs}) div {n_terms}").alias("length"), "terms", "counts",
        F.pmod(F.xxhash64("doc"), F.lit(n_blocks)).cast("int").alias("block"))
    listed = F.sort_array(F.collect_list(F.struct("term", "owner", (F.col("weight") * F.col("count")).alias("weight"))))
    carried = held.join(weights, "term").groupBy("query").agg(listed.alias("t")).select(
        F.pmod(F.xxhash64("query"), F.lit(n_bundles)).cast("int").alias("bundle"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        "query", F.col("t.owner").alias("owners"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
        F.array().cast("array<int>").alias("places"), F.array().cast("array<bigint>").alias("scores"))
    for number in range(len(OWNER_BOUNDS) + 1):
        owned = _owned(documents, common, number).withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))))
        result = "query bigint, doc_id bigint, score bigint" if number == len(OWNER_BOUNDS) else carried.schema
        carried = saved(carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(_pass_by(number, best), result), "bundles")
    ranked = top_k_per_group(carried, ["query"], best, F.col("score").desc(), F.col("doc_id"))
    return ranked.join(asked.select("query", "name"), "query").select(F.col("name").alias(query_key), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def document_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
