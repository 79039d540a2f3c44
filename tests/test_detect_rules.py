"""Hand-derived cases for cleaning, the five compromise rules, rounding and formatting."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mailwatch.functions.text import py_fixed, py_round
from mailwatch.operators import detect

RECORD_SCHEMA = ("record_id bigint, account_key string, event string, sender string, "
                 "sender_ip string, recipient string, send_time string, event_ts timestamp, "
                 "ingest_ts timestamp, result string")
DAY = dt.datetime(2026, 2, 20, 12, 0, 0)


def records(spark, rows):
    """Rows (event, sender, ip, recipient, send_time, result) for one account and day."""
    data = [(i, "acct-a", ev, snd, ip, rcp, st, DAY + dt.timedelta(seconds=i), DAY, res)
            for i, (ev, snd, ip, rcp, st, res) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def sends(n, sender="u@x.gov.test", recipients=1, ips=1, errors=0, same_time=False):
    rows = []
    for i in range(n):
        rows.append(("error" if i < errors else "success", sender, f"10.0.0.{i % ips}",
                     f"r{i % recipients}@example.com",
                     "1 de mar. de 2026 10:00:00" if same_time else f"1 de mar. de 2026 10:00:{i:02d}",
                     "550 no" if i < errors else "ok"))
    return rows


def verdict(spark, rows):
    clean = detect.delivery_clean(records(spark, rows))
    out = detect.sender_verdicts(clean).collect()
    assert len(out) == 1
    return out[0]


def test_volume_edge(spark):
    assert verdict(spark, sends(20)).reasons == []
    assert verdict(spark, sends(21)).reasons == ["High volume: 21 sends"]


def test_recipient_and_ip_edges(spark):
    assert verdict(spark, sends(15, recipients=15)).reasons == []
    assert verdict(spark, sends(16, recipients=16)).reasons == ["Multiple recipients: 16 unique"]
    assert verdict(spark, sends(6, ips=5)).reasons == []
    assert verdict(spark, sends(6, ips=6)).reasons == ["Multiple sender IPs: 6 unique"]


def test_error_rate_edges_and_format(spark):
    assert verdict(spark, sends(10, errors=3)).reasons == []
    v = verdict(spark, sends(10, errors=4))
    assert v.reasons == ["High error rate: 40.0%"] and v.risk_level == "MEDIUM"
    v = verdict(spark, sends(32, recipients=1, errors=10))
    assert v.reasons[-1] == "High error rate: 31.2%"
    assert v.error_rate == 31.25
    assert verdict(spark, sends(32, errors=1)).error_rate == 3.12


def test_bulk_and_level(spark):
    v = verdict(spark, sends(3, same_time=True))
    assert v.bulk_total == 3
    assert v.reasons == ["Bulk sends detected: 3 emails at same timestamps"]
    v = verdict(spark, sends(21, same_time=True))
    assert v.risk_level == "HIGH" and len(v.reasons) == 2


def test_cleaning_drops_and_keeps(spark):
    rows = [
        (" Success ", "a@x.gov.test", "", "r@example.com", "t", "ok"),
        ("defer", "a@x.gov.test", "1", "r@example.com", "t", "ok"),
        (None, "a@x.gov.test", "1", "r@example.com", "t", "ok"),
        ("error", "A@X.GOV.TEST", "1", "r@example.com", "t", "ok"),
        ("error", "a@b.com", "1", "r@example.com", "t", "ok"),
        ("error", "a@x.gov.test", "1", "no address", "t", "ok"),
        ("ERROR", "x a@x.gov.test.evil.com", "1", "<r@example.com>", "t", "ok"),
    ]
    clean = detect.delivery_clean(records(spark, rows)).orderBy("record_id").collect()
    assert [(r.event, r.sender, r.recipient) for r in clean] == [
        ("success", "a@x.gov.test", "r@example.com"),
        ("error", "a@x.gov.test", "r@example.com")]
    prof = detect.sender_profile(detect.delivery_clean(records(spark, rows))).first()
    assert prof.unique_ips == 1


def test_redelivered_copies_count_once(spark):
    df = records(spark, sends(2))
    doubled = df.unionByName(df)
    assert detect.delivery_clean(doubled).count() == 2


def test_py_round_matches_python(spark):
    rnd = random.Random(7)
    values = [rnd.uniform(0, 100) for _ in range(2000)]
    values += [e / t * 100 for t in range(1, 400) for e in range(0, t + 1, max(1, t // 7))]
    values += [0.125, 0.375, 2.675, 1.005, 31.25, 0.285, 1.115, 2.5, 3.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", py_round(F.col("x"), 2).alias("r2"), py_round(F.col("x"), 1).alias("r1"),
                    py_fixed(F.col("x"), 1).alias("f1")).collect()
    for row in got:
        assert row.r2 == round(row.x, 2), row
        assert row.r1 == round(row.x, 1), row
        assert row.f1 == f"{row.x:.1f}", row
