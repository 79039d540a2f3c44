"""Approximate jobs stay within their stated error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from mailwatch.operators import detect, feeds, insights
from mailwatch.plans import detection, insights as insight_jobs


def test_approx_profile_within_bounds(spark, sf_mid):
    exact = {tuple(r[:3]): r for r in detection.sender_profile(spark, sf_mid).collect()}
    approx = insight_jobs.approx_sender_profile(spark, sf_mid).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:3])]
        assert r.total_sends == e.total_sends and r.total_errors == e.total_errors
        for est, true in ((r.approx_recipients, e.unique_recipients), (r.approx_ips, e.unique_ips)):
            assert abs(est - true) <= 0.15 * true + 1


def test_heavy_senders_bounds(spark, sf_mid):
    clean = detection.delivery_clean(spark, sf_mid)
    share = 0.01
    n = clean.count()
    exact = {r.sender: r["count"] for r in clean.groupBy("sender").count().collect()}
    got = {r.sender: r.est_sends for r in insight_jobs.heavy_senders(spark, sf_mid, share).collect()}
    for sender, count in exact.items():
        if count >= share * n:
            assert sender in got
        if count < share * n / 2:
            assert sender not in got
    for sender, est in got.items():
        assert exact[sender] - share * n / 2 <= est <= exact[sender]


def test_heavy_senders_with_one_hot_sender(spark):
    # Made-up skewed input: one sender holds a third of all rows.
    rows = [(f"s{i % 300}@x.gov.test",) for i in range(6000)] + [("hot@x.gov.test",)] * 3000
    df = spark.createDataFrame(rows, "sender string").repartition(7)
    got = {r.sender: r.est_sends for r in insights.heavy_senders(df, 0.05).collect()}
    assert set(got) == {"hot@x.gov.test"}
    assert 3000 - 0.05 * 9000 / 2 <= got["hot@x.gov.test"] <= 3000


def test_sessions_split_on_gap(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 1, 23, 50, 0)
    offsets = [0, 0, 29 * 60 + 59, 60 * 60 + 29 * 60, 3 * 3600]
    rows = [(i, "a", "u@x.gov.test", base + dt.timedelta(seconds=s), "error" if i == 0 else "success",
             f"r{i % 2}@example.com") for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "record_id bigint, account_key string, sender string, "
                                     "event_ts timestamp, event string, recipient string")
    got = sorted((r.session_start, r.sends, r.errors, r.recipients)
                 for r in insights.sender_sessions(df).collect())
    assert [(g[1], g[2], g[3]) for g in got] == [(3, 1, 2), (1, 0, 1), (1, 0, 1)]
