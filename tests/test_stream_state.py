"""State that streams carry between batches: sessions, alerts and ledger versions, stops included."""

import datetime as dt
import os
import random
import shutil
from mailwatch.streaming.ledger import LEDGER_VERSION, StreamLedger
from test_streaming import T0, _rec

MINUTE = 60


def _session_records():
    """Made-up deliveries over a week: one sender that never rests for long, and some with pauses."""
    draw = random.Random(5)
    rows, number = [], 0
    for day in range(7):
        for sender, times in (("busy@a.gov.test", range(0, 24 * 60, 20)), ("q@a.gov.test", [1, 31, 60, 95, 840, 845])):
            for minute in times:
                number += 1
                rows.append(_rec(number, day, minute * MINUTE, sender, "10.0.0.1",
                                 recipient=f"r{draw.randrange(40)}@example.org",
                                 event=draw.choice(["success", "error"]), lag_hours=draw.choice([0, 0, 0, 30])))
    return sorted(rows, key=lambda r: r[8])


def test_ledger_versions_survive_stops_and_new_appends(spark, tmp_path):
    landed = spark.createDataFrame([("10.0.0.1", dt.date(2026, 1, 5), 3)], "ip string, first_run date, known_count bigint")

    def batch(*rows):
        return spark.createDataFrame([(ip, T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=a)) for ip, d, a in rows],
                                     "sender_ip string, event_ts timestamp, ingest_ts timestamp")

    store = StreamLedger(spark, landed, str(tmp_path / "appended"))
    store.append_batch(batch(("10.0.0.1", 0, 0), ("10.0.0.2", 0, 0), ("10.0.0.3", 0, 0)), 0)
    store.compact()
    store.compact()
    assert len(os.listdir(store.versions)) == 1
    store.append_batch(batch(("10.0.0.2", -1, 1), ("10.0.0.3", 1, 1), ("10.0.0.4", 1, 1)), 1)
    want = {("10.0.0.1", dt.date(2026, 1, 5), 3, None), ("10.0.0.2", dt.date(2026, 2, 28), None, dt.date(2026, 3, 1)),
            ("10.0.0.3", dt.date(2026, 3, 1), None, dt.date(2026, 3, 1)),
            ("10.0.0.4", dt.date(2026, 3, 2), None, dt.date(2026, 3, 2))}

    def rows():
        found = list(map(tuple, StreamLedger(spark, landed, store.path).current().collect()))
        assert len(found) == len(set(found))
        return set(found)

    assert rows() == want
    # A compaction that stopped before its end leaves a folder that isn't marked as complete.
    stopped = os.path.join(store.versions, f"{1:020d}-stopped")
    spark.createDataFrame([], LEDGER_VERSION).write.parquet(stopped)
    assert rows() == want
    store.compact()
    store.append_batch(batch(("10.0.0.4", 1, 1)), 1)  # runs again after its appends were folded
    assert rows() == want
    for number in (0, 1):  # folded appends are no longer read
        shutil.rmtree(os.path.join(store.path, f"batch_id={number}"))
    assert rows() == want
