"""Stream jobs on small landed record files: batch-equal results, late rows, restarts, retries."""

import datetime as dt
import os
from mailwatch.streaming import jobs
from mailwatch.streaming.ledger import StreamLedger

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _rec(rid, day, sec, sender, ip, recipient="x@example.org", event="success", send_time="t",
         lag_hours=0, result="ok"):
    ts = T0 + dt.timedelta(days=day, seconds=sec)
    return (rid, "gov-a", event, sender, ip, recipient, send_time, ts,
            ts + dt.timedelta(hours=lag_hours), result)


def _marker(after: dt.datetime):
    return (None, None, None, None, None, None, None, after + dt.timedelta(days=4), None, None)


def _records():
    # Made-up deliveries: one busy sender with a same-second burst and many recipients, one quiet
    # sender with errors, an upper-cased sender (dropped), a redelivered copy and odd addresses.
    busy = "ops@a.gov.test"
    day0 = [_rec(i, 0, i, busy, f"10.0.0.{i % 7}", f"r{i}@example.org", send_time="s1" if i < 4
                 else f"s{i}") for i in range(1, 25)]
    day0 += [_rec(100, 0, 50, "q@a.gov.test", "", event="ERROR ", result="bounced"),
             _rec(101, 0, 60, "q@a.gov.test", None, event="error", result="bounced"),
             _rec(102, 0, 70, "q@a.gov.test", " 10.0.0.1", recipient="<y@example.org>"),
             _rec(103, 0, 80, "BIG@A.GOV.TEST", "10.0.0.9")]
    day1 = [_rec(200, 1, 5, busy, "10.0.1.1"), _rec(200, 1, 5, busy, "10.0.1.1"),
            _rec(201, 1, 9, "q@a.gov.test", "10.0.1.2", lag_hours=30)]
    return day0, day1


def _all_rows():
    day0, day1 = _records()
    return day0 + day1


def test_ledger_batch_replay_is_noop(spark, tmp_path):
    landed = spark.createDataFrame([("10.0.0.1", dt.date(2026, 1, 5), 3)],
                                   "ip string, first_run date, known_count bigint")
    store = StreamLedger(spark, landed, str(tmp_path / "appended"))
    first = spark.createDataFrame(
        [("10.0.0.1", T0), ("10.0.0.2", T0), ("", T0), (None, T0)],
        "sender_ip string, event_ts timestamp")
    store.append_batch(first, 0)
    once = sorted(map(tuple, store.read().collect()))
    store.append_batch(first, 0)
    assert sorted(map(tuple, store.read().collect())) == once
    # A later batch: a known address again, a new one, and a late, earlier sighting of 10.0.0.2.
    second = spark.createDataFrame(
        [("10.0.0.2", T0 - dt.timedelta(days=1)), ("10.0.0.3", T0), ("10.0.0.1", T0)],
        "sender_ip string, event_ts timestamp")
    store.append_batch(second, 1)
    store.append_batch(second, 1)
    got = {r.ip: r for r in store.read().collect()}
    assert len(got) == store.read().count() == 3
    assert got["10.0.0.1"].known_count == 3
    assert got["10.0.0.2"].first_run == dt.date(2026, 2, 28)
    assert got["10.0.0.3"].first_run == dt.date(2026, 3, 1) and got["10.0.0.3"].known_count is None
