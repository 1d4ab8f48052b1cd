"""Sessions, pairs, revisions and lasting tables on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from itertools import combinations

import pytest

from strata.operators.sequences import busiest_spans
from strata.operators.tables import declare_table, open_table, replace_contents
from strata.plans import browsing, members, similarity, text
from strata.session import dealt_into
from strata.streaming.runtime import run_until_done
from strata.streaming.trades import read_current_trades, read_revisions, track_revisions

START = dt.datetime(2011, 3, 5, 23, 0)
VISITS = "name string, url string, visited_at timestamp_ntz"


def visits(spark, rows):
    return spark.createDataFrame([(n, u, START + dt.timedelta(seconds=s)) for n, u, s in rows], VISITS)


def test_sessions_split_at_thirty_minutes(spark):
    # A pause just under, at and just over half an hour, across midnight and over days without a pause.
    times = [0, 0, 1799, 1799 + 1800, 1799 + 1800 + 1799] + [100_000 + 1700 * i for i in range(200)]
    rows = [("a", f"u{i % 3}", s) for i, s in enumerate(times)] + [("b", "u0", 5000), ("A", "u0", 5000), (None, "u0", 7), (None, "u0", 8)]
    sites = browsing.session_sites(visits(spark, rows))
    found = sorted((r.name or "", (r.first_visit - START).total_seconds(), (r.last_visit - START).total_seconds(), r.n_visits)
                   for r in browsing.sessions_of(sites).collect())
    assert found == [("", 7, 8, 2), ("A", 5000, 5000, 1), ("a", 0, 1799, 3), ("a", 3599, 5398, 2), ("a", 100_000, 100_000 + 1700 * 199, 200), ("b", 5000, 5000, 1)]


def test_pairs_of_a_long_session(spark, monkeypatch):
    monkeypatch.setattr(browsing, "PAIRED_SITES", 7)
    rows = [("kiosk", f"u{i:03}", 60 * i) for i in range(60)] + [("a", "u001", 0), ("a", "u002", 9), ("a", "u002", 10), ("b", "u001", 0)]
    found = {(r.url_a, r.url_b): (r.n_sessions, r.n_a, r.n_b, r.lift) for r in browsing.pairs_of_sites(browsing.session_sites(visits(spark, rows))).collect()}
    assert set(found) == set(combinations([f"u{i:03}" for i in range(60)], 2))
    assert found["u001", "u002"] == (2, 3, 2, pytest.approx(2 * 3 / (3 * 2))) and found["u005", "u009"] == (1, 1, 1, 3.0)


def message(partition, offset, minute, *trades):
    """A made-up poll that returns (id, quantity) pairs."""
    result = [{"Id": i, "TimeStamp": "2018-04-01T00:00:00", "Quantity": q, "Price": 2, "Total": 2 * q, "FillType": "FILL", "OrderType": "BUY"} for i, q in trades]
    return (None, json.dumps({"success": True, "result": result}), "polls", partition, offset, START + dt.timedelta(minutes=minute))


def test_revisions_with_late_and_repeated_messages(spark, tmp_path):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    early = [message(0, 0, 0, (1, 5), (2, 1)), message(1, 0, 2000, (1, 5), (1, 9)), message(0, 1, 4000, (1, 7), (3, 1))]
    late = [message(2, 0, 1000, (1, 6)), message(3, 5, 4000, (3, 1)), (None, "{broken", "polls", 0, 9, START)]
    source, out = tmp_path / "topic", str(tmp_path / "out")
    for rows in (early, late, early):  # the third delivery sends the first messages again
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(schema).parquet(str(source))
        run_until_done(track_revisions(stream, out, str(tmp_path / "checkpoint")))
        if rows is early and not os.path.exists(f"{out}/revisions/batch_id=1"):
            assert sorted((r.id, r.revision, int(r.quantity)) for r in read_revisions(spark, out).collect()) == [(1, 1, 5), (1, 2, 7), (2, 1, 1), (3, 1, 1)]
            continue
        found = sorted((r.id, r.revision, int(r.quantity), int((r.first_seen - START).total_seconds() / 60), int((r.last_seen - START).total_seconds() / 60), r.is_current)
                       for r in read_revisions(spark, out).collect())
        assert found == [(1, 1, 5, 0, 0, False), (1, 2, 6, 1000, 1000, False), (1, 3, 5, 2000, 2000, False), (1, 4, 7, 4000, 4000, True),
                         (2, 1, 1, 0, 0, True), (3, 1, 1, 4000, 4000, True)]
        assert sorted((r.id, int(r.quantity)) for r in read_current_trades(spark, out).collect()) == [(1, 7), (2, 1), (3, 1)]
    assert [r.payload for r in spark.read.parquet(f"{out}/rejects").collect()] == ["{broken"]


def test_a_later_run_replaces_a_named_table(spark, tmp_path):
    (tmp_path / "first").mkdir()
    (tmp_path / "second").mkdir()
    (tmp_path / "first" / "part").write_text("1|30|F|writer|01234\n2||M||\n")
    (tmp_path / "second" / "part").write_text('3|x|F| "odd\\ |00\n1|31|F|writer|01234\n', encoding="utf-8")
    tables = str(tmp_path / "tables")
    # The first load is made by a process of its own.
    subprocess.run([sys.executable, "-m", "strata.jobs", "member_load", str(tmp_path / "first"), tables, "--master", "local[1]"],
                   check=True, env=os.environ | {"PYTHONPATH": os.getcwd()}, capture_output=True, timeout=300)
    assert sorted(map(tuple, open_table(spark, tables, "members").collect())) == [(1, 30, "F", "writer", "01234"), (2, None, "M", None, None)]
    for _ in range(2):
        members.load_members(spark, str(tmp_path / "second"), tables)
        assert sorted(map(tuple, spark.table("members").collect())) == [(1, 31, "F", "writer", "01234"), (3, None, "F", ' "odd\\ ', "00")]


def test_failed_and_mismatched_loads_change_nothing(spark, tmp_path):
    declare_table(spark, str(tmp_path), "t", "a int")
    assert open_table(spark, str(tmp_path), "t").columns == ["a"]
    replace_contents(spark, str(tmp_path), "t", spark.sql("SELECT 1 AS a"))
    with pytest.raises(Exception):
        replace_contents(spark, str(tmp_path), "t", spark.sql("SELECT raise_error('no') AS a"))
    with pytest.raises(ValueError):
        declare_table(spark, str(tmp_path), "t", "a int, b int")
    assert [r.a for r in open_table(spark, str(tmp_path), "t").collect()] == [1]


def test_search_in_the_index(spark):
    lines = spark.createDataFrame([("x", "Spark, SPARK! river"), ("y", "river"), ("z", ""), ("y", "Éire été 42")], "file_name string, line string")
    index = text.search_index(lines)
    assert {r.term for r in index.collect()} == {"spark", "river", "éire", "été", "42"}
    assert [r.file_name for r in text.find_files(index, ["Spark", "river"]).collect()] == ["x", "y"]


def test_busiest_spans_cross_stretches(spark):
    # Sixty spans make an hour; requests gather around its end, some in the same second, some a whole span later.
    times = [3590, 3599, 3599, 3649, 3650, 7199, 7200, 7258, 7259, 90_000]
    rows = visits(spark, [("a", "u", s) for s in times] + [("b", "u", 5), (None, "u", 5), (None, "u", 64)])
    found = {r.name: (r.n_events, r.peak, (r.peak_start - START).total_seconds()) for r in busiest_spans(rows, ["name"], "visited_at", 60).collect()}
    assert found == {"a": (10, 4, 3590), "b": (1, 1, 5), None: (2, 2, 5)}
    late = visits(spark, [("a", "u", s) for s in (0, 60, 120, 179)])  # a span ends before its sixtieth second
    assert [(r.peak, r.peak_start) for r in busiest_spans(late, ["name"], "visited_at", 60).collect()] == [(2, START + dt.timedelta(seconds=120))]


def test_busiest_spans_send_few_columns_to_the_stretches(spark):
    events = spark.createDataFrame([("a", START)] * 3 + [("a", None), ("b", None), (None, START)], "name string, at timestamp_ntz")
    found = busiest_spans(events, ["name"], "at", 60)
    assert sorted(found.collect(), key=str) == sorted([("a", 3, 3, START), (None, 1, 1, START)], key=str)
    assert busiest_spans(events.where("false"), ["name"], "at", 60).count() == 0
    node = busiest_spans(events, ["name"], "at", 60)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().apply(0)
    assert [node.output().apply(i).name() for i in range(node.output().size())] == ["name", "at", "_n", "_stretch"]


def test_users_with_many_ratings_pair_all_their_movies(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRED_MOVIES", 3)
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(12)], "movie_id bigint, title string")
    rated = [(u, m, 1 + (u + m) % 5) for u in (1, 2) for m in range(11)] + [(1, 0, 5), (1, 99, 3), (3, 0, None), (3, 1, 9), (None, 0, 5)]
    found = similarity.alike(movies, spark.createDataFrame(rated, "user_id bigint, movie_id bigint, rating int"), at_least=2).collect()
    assert {(r.movie_a, r.movie_b) for r in found} == set(combinations(range(11), 2)) and {r.n_common for r in found} == {2}
    score = {(u, m): float(1 + (u + m) % 5) for u in (1, 2) for m in range(11)} | {(1, 0): (2 + 5) / 2}
    for r in found:
        a, b = ([score[u, m] for u in (1, 2)] for m in (r.movie_a, r.movie_b))
        assert r.similarity == pytest.approx(sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5)


def test_busiest_users_count_without_pairing_all_their_movies(spark):
    # Users 1 to 3 rated everything; 4 and 5 share only movies 0 and 1.
    rated = [(u, m, 1 + (u * m) % 5) for u in (1, 2, 3) for m in range(30)] + [(u, m, 4) for u in (4, 5) for m in (0, 1)]
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(30)], "movie_id bigint, title string")
    found = similarity.alike(movies, spark.createDataFrame(rated, "user_id bigint, movie_id bigint, rating int"), at_least=5).collect()
    assert [(r.movie_a, r.movie_b, r.n_common) for r in found] == [(0, 1, 5)]
    a, b = ([1 + (u * m) % 5 for u in (1, 2, 3)] + [4, 4] for m in (0, 1))
    assert found[0].similarity == pytest.approx(sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5)
    entries = spark.createDataFrame([(1, m, 3.0, True) for m in range(30)] + [(2, m, 2.0, m == 0) for m in range(3)],
                                    "user_id bigint, movie_id bigint, score double, on_list boolean")
    assert sorted(tuple(r) for r in similarity.paired_out(entries).collect()) == [(0, 1, 1, 4.0), (0, 2, 1, 4.0), (1, 2, 1, 4.0)]


def test_pairing_takes_more_tasks_for_more_pairs(spark, monkeypatch):
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(12)], "movie_id bigint, title string")
    ratings = spark.createDataFrame([(u, m, 4) for u in range(20) for m in range(12)], "user_id bigint, movie_id bigint, rating int")
    parts, write = {}, similarity.materialize

    def counted(df, label):
        parts[label] = df.rdd.getNumPartitions()
        return write(df, label)

    monkeypatch.setattr(similarity, "materialize", counted)
    monkeypatch.setattr(similarity, "MEETINGS_PER_TASK", 100)
    settings = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    # Each movie keeps 5 of its 20 users on its list; the other 15 meet 12 movies each time: 12 * 15 * 12 meetings.
    assert similarity.alike(movies, ratings).count() == 66 and parts["pairs"] == 22
    assert similarity.alike(movies, ratings.where("false")).count() == 0
    with pytest.raises(ZeroDivisionError), dealt_into(spark, 3):
        assert spark.sql("SELECT id % 5, count(*) FROM range(9) GROUP BY 1").rdd.getNumPartitions() == 3
        1 / 0
    assert settings == {key: spark.conf.get(key) for key in settings}
