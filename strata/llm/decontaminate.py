"""Finding benchmark passages in training documents by winnowing.

Ten consecutive words of a benchmark item anywhere in a document are a leak.
Every such window is represented by the smallest of its four-word hashes, in the
item and in the document alike, so equal windows always meet under the same
fingerprint; a meeting is then extended to the windows' words, which must be
equal. An item shorter than a window is a window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import positions
from strata.session import read_table

SPAN = 10
GRAM = 4
#: 64-bit cells of the bitmap that tells most foreign fingerprints apart before the join.
BITMAP_CELLS = 4096
#: Everything that is no letter or digit in ASCII; all other characters belong to words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for the key of items without one; no key holds this character.
NAMELESS = "\0"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _grams(hashes: str, size: int) -> Column:
    """Hash of every ``size`` consecutive entries of an array column."""
    return F.transform(positions(F.size(hashes) - (size - 1)),
                       lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))


def _with_grams(rows: DataFrame, spans: list[int]) -> DataFrame:
    """Add ``hashes__`` and, for each gram size that the spans need, its gram hashes."""
    out = rows.withColumn("hashes__", F.transform("words", lambda w: F.xxhash64(w)))
    return out.withColumns({f"grams_{k}": _grams("hashes__", k) for k in {min(GRAM, s) for s in spans}})


def _span_text(start: Column, span: int) -> Column:
    return F.array_join(F.slice("words", start + 1, span), " ")


def item_windows(items: DataFrame, key: str, text: str, spans: list[int]) -> DataFrame:
    """One row per span and fingerprint: the windows it stands for, each with the items that hold it."""
    words = _with_grams(items.select(F.coalesce(F.col(key).cast("string"), F.lit(NAMELESS)).alias("item"), _words(F.col(text)).alias("words"))
                        .where(F.size("words") > 0), spans)
    found = None
    for span in spans:
        grams, width = f"grams_{min(GRAM, span)}", span - min(GRAM, span) + 1
        own = F.size("words") >= SPAN if span == SPAN else F.size("words") == span
        windows = F.transform(positions(F.size("words") - (span - 1)), lambda i: F.struct(
            F.array_min(F.slice(grams, i + 1, width)).alias("print"), _span_text(i, span).alias("window")))
        rows = words.where(own).select("item", F.lit(span).alias("span"), F.inline(windows))
        found = rows if found is None else found.unionByName(rows)
    return (found.groupBy("span", "print", "window").agg(F.collect_set("item").alias("items"))
            .groupBy("span", "print").agg(F.collect_list(F.struct("window", "items")).alias("known")))


def _bitmap(windows: DataFrame, span: int) -> Column:
    """A constant array of bits, set where a fingerprint of this span falls."""
    cell, bit = F.shiftrightunsigned("print", 6).bitwiseAND(BITMAP_CELLS - 1), F.col("print").bitwiseAND(63)
    cells = {r["cell"]: r["bits"] for r in windows.where(F.col("span") == span).groupBy(cell.alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(print & 63 as int)))").alias("bits")).collect()}
    return F.split(F.lit(",".join(str(cells.get(i, 0)) for i in range(BITMAP_CELLS))), ",").cast("array<bigint>")


def _fingerprints(bitmap: Column, span: int) -> Column:
    """The document's fingerprints that may be known, each with the windows it stands for."""
    grams, width = f"grams_{min(GRAM, span)}", span - min(GRAM, span) + 1
    count = F.size(grams)

    def maybe(i: Column) -> Column:
        g = F.get(grams, i)
        cell = F.get(bitmap, F.shiftrightunsigned(g, 6).bitwiseAND(BITMAP_CELLS - 1).cast("int"))
        return F.getbit(cell, g.bitwiseAND(63).cast("int")) == 1

    def least_in(i: Column) -> Column:
        """Starts of the windows in which gram ``i`` is the first of the smallest."""
        first, last = F.greatest(i - (width - 1), F.lit(0)), F.least(i, count - width)
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.filter(starts, lambda s: F.array_position(
            F.slice(grams, s + 1, width), F.array_min(F.slice(grams, s + 1, width))) == i - s + 1)

    found = F.transform(F.filter(positions(count), maybe), lambda i: F.struct(
        F.lit(span).alias("span"), F.get(grams, i).alias("print"),
        F.transform(least_in(i), lambda s: F.struct(s.alias("start"), _span_text(s, span).alias("window"))).alias("windows")))
    return F.filter(found, lambda x: F.size(x["windows"]) > 0)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words, hit words and hit items of every row of ``docs``.

    Returns the key, ``n_words``, ``n_hit`` (words inside a window of an item),
    ``n_items``, ``items_sha256`` (over the sorted item keys, comma-joined) and
    ``contaminated``. Null and empty texts have no words; items without words
    are found nowhere, those without a key count as one, which has no name in the
    digest; repeated rows are each reported; with no items nothing is contaminated.
    """
    lengths = items.select(F.size(_words(F.col(item_text))).alias("n")).where(F.col("n").between(1, SPAN - 1))
    spans = [SPAN, *sorted(r["n"] for r in lengths.distinct().collect())]
    known = item_windows(items, item_key, item_text, spans)
    words = _with_grams(docs.select(F.col(key), F.monotonically_increasing_id().alias("row__"),
                                    _words(F.col(text)).alias("words")), spans)
    nothing = F.array(F.struct(F.lit(None).cast("int").alias("span"), F.lit(None).cast("bigint").alias("print"),
                               F.lit(None).cast("array<struct<start:int,window:string>>").alias("windows")))
    prints = words.select(key, "row__", F.size("words").cast("long").alias("n_words"), F.explode(
        F.concat(nothing, *[_fingerprints(_bitmap(known, s), s) for s in spans])).alias("p")
    ).select(key, "row__", "n_words", "p.*")
    # Extend each meeting to the windows whose words are equal.
    met = prints.join(known, ["span", "print"], "left").select(
        key, "row__", "n_words", "span",
        F.filter(F.transform("windows", lambda w: F.struct(
            w["start"].alias("start"),
            F.flatten(F.transform(F.filter("known", lambda k: k["window"] == w["window"]), lambda k: k["items"])).alias("items"))),
            lambda h: F.size(h["items"]) > 0).alias("hits"))
    spots = F.transform("hits", lambda h: F.struct(h["start"].alias("start"), (h["start"] + F.col("span")).alias("end")))
    rows = met.groupBy(key, "row__", "n_words").agg(
        F.flatten(F.collect_list(spots)).alias("spots"),
        F.array_distinct(F.flatten(F.collect_set(
            F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))))).alias("items"))
    n_hit = F.aggregate(
        F.sort_array("spots"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"]).cast("long")
    return rows.select(
        key, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.array_remove("items", NAMELESS)), ","), 256).alias("items_sha256"),
        (F.size("spots") > 0).alias("contaminated"))


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark items."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
