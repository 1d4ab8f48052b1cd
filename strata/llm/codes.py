"""Compresses vectors to one byte for each of sixteen parts.

Each part has a codebook of 64 entries, trained on all vectors. The nearest entry
is found by orchard search: every entry keeps the list of all entries by their
distance from it. A part reads the list of the nearest entry so far; as soon as it
meets a nearer one, it goes on with that one's list, and it skips what it has met
before. An entry beyond twice the present distance can't be nearer, nor can any
after it, and the search ends there. It finds the same entry as comparing all.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import look_up, saved
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are scaled by this and rounded down. Larger ones than LARGEST, either way, count as that, so that sums of squares fit 64 bits.
SCALE, LARGEST = 256, 1 << 24
#: Vectors that are searched at once.
BATCH = 8192


def _neighbour_lists(book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry all entries, the nearest first, and their squared distances from it."""
    distances = ((book[:, None] - book[None]) ** 2).sum(2)
    order = np.argsort(distances, axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, 1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of several, and the squared distance to it."""
    lists, far = _neighbour_lists(book)
    entry = np.zeros(len(parts), np.int64)
    distance = ((parts - book[0]) ** 2).sum(1)
    met = np.zeros((len(parts), len(book)), bool)
    met[:, 0] = True
    searching, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
    while len(searching):
        at = entry[searching]
        near = far[at, place] <= 4 * distance[searching]
        searching, place, at = searching[near], place[near], at[near]
        candidate = lists[at, place]
        place += 1
        new = np.flatnonzero(~met[searching, candidate])
        rows, candidate = searching[new], candidate[new]
        met[rows, candidate] = True
        found = ((parts[rows] - book[candidate]) ** 2).sum(1)
        better = (found < distance[rows]) | (found == distance[rows]) & (candidate < entry[rows])
        entry[rows[better]], distance[rows[better]] = candidate[better], found[better]
        place[new[better]] = 0
        more = place < len(book)
        searching, place = searching[more], place[more]
    return entry, distance


def _whole_parts(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors as whole numbers (vector, part, position), some thousands at a time."""
    values = vectors.flatten().to_numpy().reshape(-1, PARTS, width // PARTS)
    for start in range(0, len(values), BATCH):
        scaled = np.floor(values[start:start + BATCH].astype(np.float64) * SCALE)
        yield np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def _sums(books: np.ndarray):
    """For mapInArrow: a task's sums and counts of the parts next to each entry, each cell of these with its number."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for vectors in _whole_parts(batch.column(0), parts * size):
                for p in range(parts):
                    entry, _ = nearest(vectors[:, p], books[p])
                    np.add.at(total[p], entry, np.pad(vectors[:, p], ((0, 0), (0, 1)), constant_values=1))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    return run


def _codes(books: np.ndarray):
    """For mapInArrow: vectors to codes and their errors."""
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for vectors in _whole_parts(batch.column("vector"), parts * size):
                found = [nearest(vectors[:, p], books[p]) for p in range(parts)]
                codes += [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], 1).astype(np.uint8)]
                errors.append(np.sum([distance for _, distance in found], 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))], ["id", "label", "code", "error"])

    return run


def train(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (part, entry, position) of vectors (``id``, ``vector``) of one width, from those with the smallest ids."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    seeds = pa.array([r["vector"] for r in first], pa.list_(pa.float64()))
    books = np.concatenate(list(_whole_parts(seeds, width))).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        # At most as many cells as the codebooks have numbers, whatever the number of vectors.
        cells = vectors.select("vector").mapInArrow(_sums(books), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        total.ravel()[[r["cell"] for r in cells]] = [r["total"] for r in cells]
        sums, counts = total[..., :-1], total[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Key, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of each usable vector.

    A vector is usable if neither it nor a component is null, all components are
    finite, and it is as long as the one with the smallest key whose length can be
    cut into sixteen equal parts; the others are left out. ``label_error`` adds up
    the errors of equal labels; null labels are equal. Rows that share a key are
    coded one by one, other columns are ignored, and a table without usable vectors
    gives no rows.
    """
    plain = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = plain.where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    width = first[0] if first else PARTS
    usable = usable.where(F.size("vector") == width)
    books = train(usable, width) if first else np.zeros((PARTS, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    kinds = usable.schema
    coded = saved(usable.mapInArrow(_codes(books), f"id {kinds['id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, "
                                    "code string, error bigint"), "codes").withColumn("of", F.struct("label"))
    errors = coded.groupBy("of").agg(F.sum("error").alias("label_error"))
    return look_up(coded, errors, "of", "id").select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every usable embedding, and what the compression loses."""
    return compress(read_table(spark, base_dir, "embeddings"))
