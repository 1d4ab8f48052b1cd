"""Trade topic streams: keyed upsert, append-only history, new-trade filter, running volume.

The keyed trade table is log-structured: each micro-batch's decoded trades
are written once to their own batch folder, every N batches the log is
compacted into a snapshot of each trade id's latest occurrence, and the table
is the newest snapshot merged with the batches after it (see
:func:`strata.plans.trades.latest_trades`). The volume stream keeps, in
Spark's checkpointed state, each trade id's latest occurrence and emits
signed corrections when a trade changes, so a changed trade moves its volume
instead of adding it twice. The new-trade filter keeps per-batch high-water
marks so a replayed batch is judged against earlier batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.relational import running_max_before
from strata.plans.trades import (
    DECODED_COLUMNS, TRADE_FIELDS, VOLUME, decode_trades, first_in_message, latest_occurrences, latest_trades, level, revisions_of,
)
from strata.session import fresh_path
from strata.sources.messages import message_stream
from strata.streaming.runtime import (
    BATCH_COLUMN, newest_committed_batch, read_batches, read_latest, run_until_done, start, write_batch_once,
)

LOG_COLUMNS = DECODED_COLUMNS + ["timestamp"]


def log_trades(messages: DataFrame, log: str, rejects: str, checkpoint: str,
               trigger: str | None = None, snapshots: str | None = None, compact_every: int = 0):
    """Append every decoded trade occurrence (and every reject) per micro-batch.

    With ``snapshots`` and ``compact_every``, every ``compact_every``-th batch
    also folds the newest snapshot and the batches after it into a new
    snapshot holding one row per trade id, so reading the keyed table never
    has to resolve the whole history. Snapshots are written once, so a
    replayed batch leaves them as they are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        trades, bad = decode_trades(batch, carry=["timestamp"])
        write_batch_once(trades, log, batch_id)
        write_batch_once(bad, rejects, batch_id)
        batch.unpersist()
        if snapshots and compact_every and (batch_id + 1) % compact_every == 0:
            compact_trade_table(batch.sparkSession, log, snapshots, batch_id)
    return start(messages, checkpoint, sink=write, trigger=trigger)


def read_trade_log(spark: SparkSession, log: str) -> DataFrame:
    """Every logged trade occurrence with its message timestamp."""
    return read_batches(spark, log).select(*LOG_COLUMNS)


def _newest_snapshot(spark: SparkSession, snapshots: str | None, upto: int | None = None) -> int | None:
    return newest_committed_batch(spark, snapshots, upto) if snapshots else None


def _occurrences(spark: SparkSession, log: str, snapshots: str | None, upto: int | None = None) -> DataFrame:
    """The newest snapshot's rows plus every logged occurrence after it (up to batch ``upto``)."""
    through = _newest_snapshot(spark, snapshots, upto)
    rows = read_batches(spark, log)
    if upto is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= upto)
    if through is None:
        return rows.select(*LOG_COLUMNS)
    base = spark.read.parquet(f"{snapshots}/{BATCH_COLUMN}={through}").select(*LOG_COLUMNS)
    return base.unionByName(rows.where(F.col(BATCH_COLUMN) > through).select(*LOG_COLUMNS))


def compact_trade_table(spark: SparkSession, log: str, snapshots: str, through: int) -> None:
    """Write the latest occurrence of every trade id up to batch ``through`` as a snapshot."""
    latest = latest_occurrences(_occurrences(spark, log, snapshots, upto=through))
    write_batch_once(latest.select(*LOG_COLUMNS), snapshots, through)


def read_trade_table(spark: SparkSession, log: str, snapshots: str | None = None) -> DataFrame:
    """The keyed trade table: latest values of every trade id (snapshot plus newer batches)."""
    return latest_trades(_occurrences(spark, log, snapshots))


# ------------------------------------------------------------ revisions

def track_revisions(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Keep each trade's current values, and the history of their changes, while messages stream in.

    Under ``out``, each micro-batch logs its ``occurrences`` and ``rejects``, then
    works out anew the ``revisions`` and the ``current`` values of the trades that it
    names, from all their occurrences so far. So a message that arrives late changes
    the history where it belongs. Trades of a batch have neighbouring ids, and the
    log is sorted by id within files, so only recent files are read for them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, f"{out}/occurrences"
        batch.persist()
        trades, bad = decode_trades(batch, carry=["timestamp"])
        write_batch_once(first_in_message(trades).sortWithinPartitions("id"), log, batch_id)
        write_batch_once(bad, f"{out}/rejects", batch_id)
        batch.unpersist()
        seen = spark.read.parquet(f"{log}/{BATCH_COLUMN}={batch_id}").select("id").distinct()
        low, high = seen.agg(F.coalesce(F.min("id"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first()
        known = read_batches(spark, log).where((F.col(BATCH_COLUMN) <= batch_id) & F.col("id").between(low, high))
        write_batch_once(revisions_of(known.join(seen, "id", "left_semi")), f"{out}/revisions", batch_id)
        current = spark.read.parquet(f"{out}/revisions/{BATCH_COLUMN}={batch_id}").where("is_current")
        write_batch_once(current.select(*TRADE_FIELDS), f"{out}/current", batch_id)
    return start(messages, checkpoint, sink=write, trigger=trigger)


def read_revisions(spark: SparkSession, out: str) -> DataFrame:
    """All revisions of every trade, as the newest batch that names the trade left them."""
    rows = read_batches(spark, f"{out}/revisions")
    newest = rows.groupBy("id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(newest, ["id", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def read_current_trades(spark: SparkSession, out: str) -> DataFrame:
    """The table keyed by trade id: the current values of every trade."""
    return read_latest(spark, f"{out}/current", ["id"]).select(*TRADE_FIELDS)


# ------------------------------------------------------------ new trades only

NEW_TRADE_COLUMNS = ["partition", "offset", "position", "id", "order_type", "price", "quantity"]
_MARK_KEYS = ["partition", "order_type"]


def new_trades_stream(messages: DataFrame, out: str, marks: str, checkpoint: str, trigger: str | None = None):
    """Keep trades newer than their side's high-water mark, batch by batch.

    ``marks`` holds, per committed batch, the greatest id seen so far per
    (partition, side); a batch reads the marks of the batch before it, so the
    marks always come from earlier messages and a replayed batch is judged
    exactly as the first time. Inside a batch, earlier messages raise the mark
    through a chunked running maximum over the offsets.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trades = decode_trades(batch)[0].select(*NEW_TRADE_COLUMNS).persist()
        per_message = trades.groupBy("partition", "offset", "order_type").agg(F.max("id").alias("_msg_max"))
        inside = running_max_before(per_message, _MARK_KEYS, "offset", "_msg_max", "_in_batch")
        previous = newest_committed_batch(spark, marks, batch_id - 1)
        if previous is None:
            earlier = spark.createDataFrame([], "partition int, order_type string, mark bigint")
        else:
            earlier = spark.read.parquet(f"{marks}/{BATCH_COLUMN}={previous}")
        # One row per (partition, side): a tiny, bounded side.
        message_marks = (inside.join(F.broadcast(earlier), _MARK_KEYS, "left")
                         .select("partition", "offset", "order_type",
                                 F.greatest("_in_batch", "mark").alias("_mark")))
        kept = (trades.join(message_marks, ["partition", "offset", "order_type"])
                .where(F.col("_mark").isNull() | (F.col("id") > F.col("_mark"))).select(*NEW_TRADE_COLUMNS))
        write_batch_once(kept, out, batch_id)
        updated = (earlier.unionByName(per_message.select(*_MARK_KEYS, F.col("_msg_max").alias("mark")))
                   .groupBy(*_MARK_KEYS).agg(F.max("mark").alias("mark")))
        write_batch_once(updated, marks, batch_id)
        trades.unpersist()
    return start(messages, checkpoint, sink=write, trigger=trigger)


# ------------------------------------------------------------ running volume

_LAST_VALUES = ["offset", "neg_pos", "timestamp", "order_type", "price", "quantity"]


def volume_stream(messages: DataFrame, deltas: str, checkpoint: str, trigger: str | None = None):
    """Running volume per side and price level, counting each trade id once.

    Spark's checkpointed state holds the latest occurrence of each trade id per
    partition. Each batch logs those that it touched, and adds one correction per side
    and level: what its trades count for now, less what they counted for before.
    """
    trades = decode_trades(messages, carry=["timestamp"])[0]
    last = F.struct("offset", (-F.col("position")).alias("neg_pos"), "timestamp", "order_type", level(F.col("price")).alias("price"), "quantity")
    latest = trades.groupBy("id", "partition").agg(F.max(last).alias("last"))
    return start(latest, checkpoint, sink=_correction_writer(deltas), output_mode="update", trigger=trigger)


def _correction_writer(path: str):
    log = f"{path}/latest"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(batch.select("id", "partition", "last.*").sortWithinPartitions("id"), log, batch_id)
        seen = spark.read.parquet(f"{log}/{BATCH_COLUMN}={batch_id}").select("id").distinct()
        known = read_batches(spark, log).where(F.col(BATCH_COLUMN) <= batch_id)
        if newest_committed_batch(spark, log, batch_id - 1) is not None:
            # The log is sorted by id within files, so files without ids of this range are skipped.
            low, high = seen.agg(F.coalesce(F.min("id"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first()
            known = known.where(F.col("id").between(low, high)).join(seen, "id", "left_semi")
        write_batch_once(_corrections(known, batch_id), path, batch_id)
    return write


def _corrections(known: DataFrame, batch_id: int) -> DataFrame:
    """Per side and level, the change in volume and trades that batch ``batch_id`` brings to the trades in ``known``."""
    values, earlier = F.struct(*_LAST_VALUES), F.col(BATCH_COLUMN) < batch_id
    per_partition = known.groupBy("id", "partition").agg(F.max(values).alias("after"), F.max(F.when(earlier, values)).alias("before"))

    def counted(side: str, sign: int):
        last = F.max(F.when(F.col(side).isNotNull(), F.struct(f"{side}.timestamp", "partition", side)))[side]
        return F.struct(last["order_type"].alias("order_type"), last["price"].alias("price"),
                        (last["quantity"] * sign).cast(VOLUME).alias("volume"),
                        F.when(last.isNotNull(), F.lit(sign)).alias("n_trades"))
    changes = per_partition.groupBy("id").agg(F.array(counted("before", -1), counted("after", 1)).alias("changes"))
    return changes.select(F.inline("changes")).where("n_trades IS NOT NULL").groupBy("order_type", "price").agg(
        F.sum("volume").cast(VOLUME).alias("volume"), F.sum("n_trades").alias("n_trades"))


def read_volume(spark: SparkSession, deltas: str) -> DataFrame:
    """Current volume and trade count per side and level: the sum of all corrections."""
    rows = read_batches(spark, deltas)
    totals = rows.groupBy("order_type", F.col("price").cast("decimal(28,5)").alias("price")).agg(
        F.sum(F.col("volume").cast(VOLUME)).cast(VOLUME).alias("volume"),
        F.sum("n_trades").cast("bigint").alias("n_trades"))
    return totals.where(F.col("n_trades") > 0)


# ---------------------------------------------------------------- queries

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_stream(spark, base_dir, file_glob="trade_messages.parquet")


def _logged(spark: SparkSession, base_dir: str) -> str:
    log = fresh_path(spark, "trade_log")
    run_until_done(log_trades(_messages(spark, base_dir), log, fresh_path(spark, "trade_rejects"),
                              fresh_path(spark, "trade_log-checkpoint")))
    return log


def trade_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed trade table after streaming the whole trade topic into it."""
    return read_trade_table(spark, _logged(spark, base_dir))


def trade_warehouse_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade history table after streaming the whole trade topic into it."""
    return read_trade_log(spark, _logged(spark, base_dir)).select(*DECODED_COLUMNS)


def trade_stream_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume per side and price level kept by a stream, each trade id counted once."""
    deltas = fresh_path(spark, "trade_volume")
    run_until_done(volume_stream(_messages(spark, base_dir), deltas, fresh_path(spark, "trade_volume-checkpoint")))
    return read_volume(spark, deltas)


def trade_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a trade's values between polls, after streaming the polls of all partitions."""
    out = fresh_path(spark, "trade_revisions")
    polls = message_stream(spark, base_dir, file_glob="trade_polls.parquet")
    run_until_done(track_revisions(polls, out, fresh_path(spark, "trade_revisions-checkpoint")))
    return read_revisions(spark, out)


def run_trade_revisions(spark: SparkSession, source: str, out: str, trigger: str | None = "10 seconds",
                        kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Standalone job: revisions, current trades, occurrences and rejects under ``out``; 10 s batches."""
    messages = message_stream(spark, source, kafka_servers=kafka_servers, topic=topic)
    track_revisions(messages, out, f"{out}/_checkpoint", trigger).awaitTermination()


def run_trade_stream_upsert(spark: SparkSession, source: str, out: str, trigger: str | None = "10 seconds",
                            kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Standalone job: trade log under ``out/trades``, snapshots, rejects, checkpoint; 10 s batches.

    Every 30 batches (about five minutes) the keyed table is compacted into a
    snapshot; read it with ``read_trade_table(spark, out + "/trades", out + "/snapshots")``.
    """
    messages = message_stream(spark, source, kafka_servers=kafka_servers, topic=topic)
    log_trades(messages, f"{out}/trades", f"{out}/rejects", f"{out}/_checkpoint", trigger,
               snapshots=f"{out}/snapshots", compact_every=30).awaitTermination()
