"""Streams equal their batch results across batch boundaries, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from strata.plans import text, weblogs
from strata.sources.messages import MESSAGE_SCHEMA, message_stream, table_stream
from strata.streaming import counts, postings as posting_stream, spool, trades as trade_stream
from strata.streaming.runtime import batch_writer, read_batches, read_latest, run_until_done
from tests.conftest import assert_same_rows


def split_table(source: str, folder: str, parts: int, order: str) -> list[str]:
    """Write a Parquet table as ``parts`` files ordered by ``order``; returns the file paths."""
    table = pq.read_table(source).sort_by(order)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(paths, inbox, names):
    for p in paths:
        if os.path.basename(p) in names:
            os.link(p, os.path.join(inbox, os.path.basename(p)))


def test_word_count_stream_survives_restart(spark, small_dir, tmp_path):
    staged, inbox = tmp_path / "staged", tmp_path / "inbox"
    staged.mkdir(), inbox.mkdir()
    paths = split_table(f"{small_dir}/prose_lines.parquet", str(staged), 4, "file_name")
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    for wave in (["part-000.parquet", "part-001.parquet"], ["part-002.parquet", "part-003.parquet"]):
        stage(paths, str(inbox), wave)
        lines = table_stream(spark, str(inbox), counts.PROSE_SCHEMA, max_files_per_trigger=1).select("line")
        run_until_done(counts.word_count_stream(lines, result, ckpt))
    batch = text.word_count(spark, small_dir)
    assert_same_rows(read_latest(spark, result, ["word"]).collect(), batch.collect())


def test_status_counts_stream_in_one_file_per_batch(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    split_table(f"{small_dir}/access_log.parquet", str(inbox), 3, "line")
    lines = table_stream(spark, str(inbox), counts.LINE_SCHEMA, max_files_per_trigger=1)
    result = str(tmp_path / "result")
    run_until_done(counts.status_count_stream(lines, result, str(tmp_path / "ckpt")))
    expected = weblogs.parsed_log(spark, small_dir).groupBy("status").count()
    assert_same_rows(read_latest(spark, result, ["status"]).collect(), expected.collect())


def test_batch_writer_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(5)
    write = batch_writer(path)
    write(rows, 3)
    write(rows, 3)  # a replayed micro-batch finds its folder committed and adds nothing
    write(rows, 4)
    assert read_batches(spark, path).count() == 10


def test_changed_trades_move_their_volume(spark, tmp_path):
    def poll(partition, offset, second, *trades):  # made up for this test
        result = [{"Id": i, "TimeStamp": "2018-01-01T00:00:00", "Quantity": q, "Price": p, "Total": 1.5, "FillType": "FILL", "OrderType": "BUY"}
                  for i, q, p in trades]
        return "k", json.dumps({"result": result}), "t", partition, offset, dt.datetime(2018, 1, 1, 0, 0, second)
    inbox, volume = str(tmp_path / "inbox"), str(tmp_path / "volume")
    waves = [[poll(0, 0, 1, (1, 2.5, 0.1), (2, 1.5, 0.1), (3, 4.5, 0.1))],
             [poll(0, 1, 5, (2, 1.5, 0.2)), poll(1, 0, 3, (2, 9.5, 0.3), (3, 5.5, 0.1))],
             [poll(1, 1, 4, (2, 8.5, 0.3))]]  # older than what partition 0 said
    for wave in waves:
        spark.createDataFrame(wave, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        run_until_done(trade_stream.volume_stream(message_stream(spark, inbox), volume, str(tmp_path / "ckpt")))
    found = {float(r.price): (float(r.volume), r.n_trades) for r in trade_stream.read_volume(spark, volume).collect()}
    assert found == {0.1: (8.0, 2), 0.2: (1.5, 1)}
    first = read_batches(spark, volume).where("batch_id = 0").collect()  # one correction for the level, not one per trade
    assert [(float(r.volume), r.n_trades) for r in first] == [(8.5, 3)]


def test_posting_append_and_spool_restart(spark, small_dir, tmp_path):
    staged, inbox = tmp_path / "staged", tmp_path / "inbox"
    staged.mkdir(), inbox.mkdir()
    paths = split_table(f"{small_dir}/posting_messages.parquet", str(staged), 2, "offset")
    table = str(tmp_path / "postings")
    for wave in (["part-000.parquet"], ["part-001.parquet"]):
        stage(paths, str(inbox), wave)
        messages = message_stream(spark, str(inbox))
        run_until_done(posting_stream.append_postings(messages, table, str(tmp_path / "rej"), str(tmp_path / "ckpt")))
    got = posting_stream.read_postings(spark, table)
    from strata.plans.postings import postings_table
    assert_same_rows(got.collect(), postings_table(spark, small_dir).collect())

    spool_in, events = tmp_path / "spool", str(tmp_path / "events")
    spool_in.mkdir()
    lines = [r.line for r in spark.read.parquet(f"{small_dir}/access_log.parquet").collect()]
    half = len(lines) // 2
    for i, chunk in enumerate((lines[:half], lines[half:])):
        (spool_in / f"log-{i}.txt").write_text("".join(x + "\n" for x in chunk), encoding="utf-8")
        spool.ingest_folder(spark, str(spool_in), events, str(tmp_path / "spool_ckpt"))
    assert sorted(r.line for r in spool.read_events(spark, events).collect()) == sorted(lines)


def test_running_counts_with_snapshots(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    split_table(f"{small_dir}/prose_lines.parquet", str(inbox), 5, "file_name")
    result, snaps = str(tmp_path / "result"), str(tmp_path / "snaps")
    lines = table_stream(spark, str(inbox), counts.PROSE_SCHEMA, max_files_per_trigger=1).select("line")
    run_until_done(counts.word_count_stream(lines, result, str(tmp_path / "ckpt"), snapshots=snaps, compact_every=2))
    assert sorted(p.name for p in (tmp_path / "snaps").iterdir()) == ["batch_id=1", "batch_id=3"]
    expected = text.word_count(spark, small_dir).collect()
    assert_same_rows(read_latest(spark, result, ["word"], snapshots=snaps).collect(), expected)
    assert_same_rows(read_latest(spark, result, ["word"]).collect(), expected)


def test_uncommitted_batch_folders_are_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    batch_writer(path)(spark.range(3), 0)
    # A folder without a commit marker, as an attempt that died mid-commit leaves it.
    spark.range(100).write.parquet(f"{path}/batch_id=1/attempt")
    assert read_batches(spark, path).count() == 3
    batch_writer(path)(spark.range(2), 1)  # the replay replaces the uncommitted folder
    assert read_batches(spark, path).count() == 5
