"""Trade and posting message decoding, the keyed trade table and reports."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from strata.plans import postings

MESSAGES = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp_ntz"
T0 = dt.datetime(2018, 4, 1)


def trade(i, qty="1.5", price=0.14500001, side="BUY", fill="FILL", ts="2018-04-01T10:00:00.5"):
    return {"Id": i, "TimeStamp": ts, "Quantity": json.loads(qty) if isinstance(qty, str) else qty,
            "Price": price, "Total": 1.0, "FillType": fill, "OrderType": side}


def message(offset, elements, raw=None, minutes=0):
    value = raw if raw is not None else json.dumps({"success": True, "message": "", "result": elements})
    return ("0", value, "trades", 0, offset, T0 + dt.timedelta(minutes=minutes))


def trade_messages(spark):
    # Made-up envelopes: overlap, a changed trade, bad elements, empty and broken messages.
    rows = [
        message(0, [trade(3), trade(2, side="SELL"), trade(1)]),
        message(1, [trade(4), trade(3, qty="2.5", fill="PARTIAL_FILL"), {"Id": 5, "Price": "0.1"}, trade(2, side="SELL")],
                minutes=1),
        message(2, [], minutes=2),
        message(3, None, raw='{"result": null}', minutes=3),
        message(4, None, raw='{"result": [{"Id": 6', minutes=4),
        message(5, None, raw='[1, 2]', minutes=5),
        message(6, [trade(4), trade(3, qty="2.5", fill="PARTIAL_FILL")], minutes=6),
        message(7, [{"Id": None, "TimeStamp": "x", "Quantity": 1, "Price": 1, "Total": 1, "FillType": "F",
                     "OrderType": "BUY"}, trade(7, ts="bad")], minutes=7),
    ]
    return spark.createDataFrame(rows, MESSAGES)


def test_running_max_matches_window_for_small_chunks(spark):
    from strata.operators.relational import running_max_before
    rows = [(k, i, (i * 7919) % 101) for k in ("a", "b") for i in range(50)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): r.m for r in running_max_before(df, ["k"], "o", "v", "m", chunk=7).collect()}
    for k in ("a", "b"):
        best = None
        for i in range(50):
            assert got[(k, i)] == best
            v = (i * 7919) % 101
            best = v if best is None else max(best, v)


def posting_messages(spark):
    # Made-up postings: a header message, a repost, broken JSON and a null title.
    header = {f: f.title() for f in postings.POSTING_FIELDS}
    job = {"company": "Acme", "title": "Dev", "category": "Software Engineering", "location": "X, Y",
           "responsibility": "Line one.\nLine two, \"quoted\".", "minimum": "BS degree; 3 years C++",
           "prefer": None}
    rows = [(None, json.dumps(header), "jobs", 0, 0, T0), (None, json.dumps(job), "jobs", 0, 1, T0),
            (None, json.dumps(job), "jobs", 0, 2, T0), (None, '{"title": "Broken"', "jobs", 0, 3, T0),
            (None, json.dumps({"title": None, "company": "Acme"}), "jobs", 0, 4, T0)]
    return spark.createDataFrame(rows, MESSAGES)


def test_posting_decode_keeps_everything_and_ids_are_stable(spark):
    rows, rejects = postings.decode_postings(posting_messages(spark))
    first = sorted((r.offset, r.posting_id, r.title) for r in rows.collect())
    again = sorted((r.offset, r.posting_id, r.title) for r in postings.decode_postings(posting_messages(spark))[0].collect())
    assert first == again and len(first) == 4
    assert len({p for _, p, _ in first}) == 4
    assert [r.offset for r in rejects.collect()] == [3]


def test_posting_reports(spark):
    rows = postings.decode_postings(posting_messages(spark))[0]
    assert [(r.title, r.n) for r in postings.top_values(rows, "title", 15, count_nulls=False).collect()] == [
        ("Dev", 2), ("Title", 1)]
    share = postings.top_titles_with_share(rows, "Software Engineering").collect()
    assert [(r.title, r.n, r.share) for r in share] == [("Dev", 2, 1.0)]
    company = {r.company: (r.n_postings, r.n_titles) for r in postings.company_profile(rows).collect()}
    assert company["Acme"] == (3, 1)
    terms = {r.term: (r.n_minimum, r.n_prefer) for r in postings.qualification_term_counts(rows).collect()}
    assert terms["c"] == (2, 0) and terms["bs"] == (2, 0)


def test_publish_and_csv_round_trips(spark, tmp_path):
    rows = postings.decode_postings(posting_messages(spark))[0]
    out = str(tmp_path / "topic")
    postings.publish(rows, out)
    back = spark.read.parquet(out).collect()
    source = {r.offset: r for r in rows.collect()}
    for msg in back:
        parsed = json.loads(msg.value)
        assert set(parsed) == set(postings.POSTING_FIELDS)
        assert parsed == {f: source[msg.source_offset][f] for f in postings.POSTING_FIELDS}
    csv = tmp_path / "p.csv"
    fields = rows.select(*postings.POSTING_FIELDS).collect()

    def q(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    csv.write_text(",".join(postings.POSTING_FIELDS) + "\n" +
                   "".join(",".join(q(r[f]) for f in postings.POSTING_FIELDS) + "\n" for r in fields))
    js = postings.csv_to_json(spark, str(csv), str(tmp_path / "json")).collect()
    assert sorted(map(tuple, js), key=repr) == sorted(map(tuple, fields), key=repr)
