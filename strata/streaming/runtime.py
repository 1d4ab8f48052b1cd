"""Starting streams, replay-safe batch tables and reading their current state.

A *batch table* is a folder with one sub-folder per micro-batch,
``batch_id=<n>``. A batch folder is written once: a replay of batch ``n``
after a restart finds its committed folder (the ``_SUCCESS`` marker) and
writes nothing, while a folder left without the marker by an attempt that
died mid-write is written again. Readers either take every batch (append
tables) or, per key, the row from the newest batch (running results and
upserts).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import path_exists

BATCH_COLUMN = "batch_id"


def write_batch_once(frame: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's folder unless that batch was already committed."""
    folder = f"{path}/{BATCH_COLUMN}={batch_id}"
    spark = frame.sparkSession
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    # Only an uncommitted attempt of this same batch can be in the way.
    frame.write.mode("overwrite" if path_exists(spark, folder) else "errorifexists").format(fmt).save(folder)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch into its own folder, once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, path, batch_id, fmt)
    return write


def start(stream: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
          fmt: str | None = None, path: str | None = None, output_mode: str = "append",
          trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint; ``trigger`` is a processing-time interval.

    Without a ``trigger`` the query consumes everything available now and
    stops, which is how bounded reruns and catch-up runs are made.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format(fmt).start(path)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the ``batch_id=<n>`` folders in ``path`` whose write committed (``_SUCCESS``)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder)
                  if s.getPath().getName().startswith(f"{BATCH_COLUMN}=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))


def newest_committed_batch(spark: SparkSession, path: str, upto: int | None = None) -> int | None:
    """Id of the newest committed ``batch_id=<n>`` folder in ``path`` (at most ``upto``), or None."""
    done = [d for d in committed_batches(spark, path) if upto is None or d <= upto]
    return max(done) if done else None


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row of every committed batch of a batch table (append semantics).

    Only folders whose write committed are read, so the files of an attempt
    that died mid-commit are never seen; its replay rewrites the folder.
    """
    folders = [f"{path}/{BATCH_COLUMN}={b}" for b in committed_batches(spark, path)]
    if not folders:
        raise FileNotFoundError(f"no committed batch in {path}")
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.parquet(*folders)


def _newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the greatest batch id (batch id kept).

    Taking ``max(struct(batch_id, row))`` per key is a plain aggregate, so it
    combines partially before the shuffle.
    """
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max(F.struct(F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN), *[F.col(c) for c in values]))
    return (rows.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values], F.col(f"_b.{BATCH_COLUMN}").alias(BATCH_COLUMN)))


def _rows_since_snapshot(spark: SparkSession, path: str, snapshots: str | None, upto: int | None = None,
                         schema: str | None = None) -> DataFrame:
    """The newest snapshot (at most ``upto``) plus the batches after it, up to ``upto``."""
    rows = read_batches(spark, path, schema)
    rows = rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
    if upto is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= upto)
    through = newest_committed_batch(spark, snapshots, upto) if snapshots else None
    if through is None:
        return rows
    base = spark.read.parquet(f"{snapshots}/{BATCH_COLUMN}={through}")
    return base.unionByName(rows.where(F.col(BATCH_COLUMN) > through))


def compact_latest(spark: SparkSession, path: str, keys: list[str], snapshots: str, through: int) -> None:
    """Snapshot the newest row per key up to batch ``through`` (written once)."""
    write_batch_once(_newest_rows(_rows_since_snapshot(spark, path, snapshots, through), keys), snapshots, through)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
                snapshots: str | None = None) -> DataFrame:
    """Per key, the row from the newest batch (running results, upserts).

    With ``snapshots``, only the newest snapshot and the batches after it are read.
    """
    latest = _newest_rows(_rows_since_snapshot(spark, path, snapshots, schema=schema), keys)
    return latest.drop(BATCH_COLUMN)


def running_aggregate(stream: DataFrame, keys: list[str], aggs: list, result_path: str,
                      checkpoint: str, trigger: str | None = None, snapshots: str | None = None,
                      compact_every: int = 0) -> StreamingQuery:
    """Keep ``aggs`` per key current in a result table while the stream runs.

    The running values live in Spark's checkpointed state store; each
    micro-batch emits only the keys it changed (update mode), written as one
    replay-safe batch folder. With ``snapshots``, every ``compact_every``-th
    batch also writes the newest row per key as a snapshot, so readers skip
    the older batch folders.
    """
    counts = stream.groupBy(*keys).agg(*aggs)
    write = batch_writer(result_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if snapshots and compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest(batch.sparkSession, result_path, keys, snapshots, batch_id)
    return start(counts, checkpoint, sink=sink, output_mode="update", trigger=trigger)
