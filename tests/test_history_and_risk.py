"""Merged exports, country jumps, risk escalations and period counts on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mailwatch.operators import escalations, insights, reach

T0 = dt.datetime(2026, 3, 1, 23, 0, 0)
AT = ["account_key string", "run_date date", "sender string", "sender_ip string", "event_ts timestamp", "record_id bigint"]


def test_country_jumps_equal_a_walk_over_each_sender(spark):
    draw = random.Random(3)
    countries = {"10.0.0.1": "BR", "10.0.0.2": "AR", "10.0.0.3": "DE", "10.0.0.4": "Unknown"}
    places = spark.createDataFrame([(ip, "checked", c) for ip, c in countries.items()] + [("10.0.0.5", "error", None)],
                                   "ip string, status string, country_code string")
    rows = []
    for number in range(900):  # sender "hot" has a third of all rows, with many equal times
        sender = "hot" if number % 3 == 0 else f"s{draw.randrange(60)}"
        at = T0 + dt.timedelta(minutes=draw.randrange(0, 6000, 10))
        ip = draw.choice([*countries, "10.0.0.1", "10.0.0.1", "10.0.0.5", "", None])
        rows.append(("gov-a", at.date(), sender, ip, at, number))
    want = {}
    for sender in {r[2] for r in rows}:
        before = None
        for r in sorted((r for r in rows if r[2] == sender), key=lambda r: r[4:]):
            country = countries.get(r[3])
            if country in (None, "Unknown"):
                continue
            if before and before[0] != country and r[4] - before[1] < dt.timedelta(minutes=60):
                n, seen, first = want.get((r[1], sender), (0, set(), r[4]))
                want[(r[1], sender)] = (n + 1, seen | {before[0], country}, min(first, r[4]))
            before = (country, r[4])
    got = insights.sender_country_jumps(spark.createDataFrame(rows, ", ".join(AT)), places).collect()
    assert {(r.run_date, r.sender): (r.jumps, set(r.countries), r.first_jump) for r in got} == want
    assert len(got) == len(want) > 10 and all(r.countries == sorted(r.countries) for r in got)


def test_only_risen_levels_with_newer_responses_escalate(spark):
    day = dt.timedelta(days=1)
    reports = spark.createDataFrame([
        ("up", T0, 10.0, "LOW"), ("up", T0 - day, 90.0, "CRITICAL"), ("up", T0, 10.0, "LOW"),
        ("tie", T0, 30.0, "MEDIUM"), ("tie", T0, 60.0, "HIGH"), ("tie", T0, None, "HIGH"),
        ("same", T0, 51.0, "HIGH"), ("fell", T0, 80.0, "CRITICAL"), ("stale", T0, 0.0, "CLEAN"),
        ("unread", T0, 0.0, "CLEAN"), ("odd level", T0, 0.0, "NONE"), ("no time", None, 0.0, "CLEAN"),
        ("only reported", T0, 0.0, "CLEAN")], "ip string, timestamp timestamp, threat_score double, risk_level string")
    now = {"up": "HIGH", "tie": "CRITICAL", "same": "HIGH", "fell": "LOW", "stale": "HIGH", "unread": "HIGH",
           "odd level": "HIGH", "no time": "HIGH", "never reported": "HIGH"}
    scores = spark.createDataFrame([(ip, 55.0, level, ["made up"]) for ip, level in now.items()],
                                   "ip string, threat_score double, risk_level string, risk_factors array<string>")
    chosen = spark.createDataFrame(
        [(ip, "ipapi", T0 if ip == "stale" else T0 + day, ip != "unread") for ip in now] + [("unread", "other", T0 + day, True)],
        "ip string, service string, fetched_at timestamp, usable boolean")
    got = escalations.risk_escalations(escalations.last_reported(reports.limit(3), reports), scores, chosen).collect()
    assert {(r.ip, r.reported_at, r.old_score, r.old_level, r.new_level) for r in got} == {
        ("up", T0, 10.0, "LOW", "HIGH"), ("tie", T0, 60.0, "HIGH", "CRITICAL")} and len(got) == 2


def test_period_counts_come_from_stored_days(spark, tmp_path):
    draw = random.Random(8)
    first = dt.date(2026, 3, 1)
    rows = [("gov-a", first + dt.timedelta(days=draw.randrange(40)), f"s{i % 4}", draw.choice(["", None, "10.0.0.1", f"ip{i % 900}"]),
             f"r{draw.randrange(3000)}@example.org") for i in range(20000)]
    mail = spark.createDataFrame(rows, "account_key string, run_date date, sender string, sender_ip string, recipient string")
    path = str(tmp_path / "days")
    reach.store_days(mail, path)
    # A day stored again replaces itself.
    reach.store_days(mail.where(F.col("run_date") == first), path)
    got = reach.sender_reach(reach.read_days(spark, path), (1, 30)).collect()
    assert len(got) == 2 * len({(r[1], r[2]) for r in rows})
    near = 0
    for r in got:
        mine = [x for x in rows if x[2] == r.sender and 0 <= (r.run_date - x[1]).days < r.days]
        assert r.total_sends == len(mine)
        for estimate, exact in ((r.approx_recipients, len({x[4] for x in mine})),
                                (r.approx_ips, len({x[3] for x in mine if x[3]}))):
            assert abs(estimate - exact) <= 0.15 * exact + 1
            near += abs(estimate - exact) <= 0.05 * exact + 1
    assert near >= 0.95 * 2 * len(got)
