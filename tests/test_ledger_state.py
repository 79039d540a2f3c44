"""The stored ledger when address lists change after their day was processed."""

import datetime as dt

from mailwatch.plans.ledger import run_ledger_stage

SUSPECTS = "run_date date, account_key string, sender string, sender_ip string"
FEB = [dt.date(2026, 2, n) for n in range(29) if n]


def suspects(spark, rows):
    return spark.createDataFrame([(FEB[day], "one", sender, ip) for day, sender, ip in rows], SUSPECTS)


def state(store):
    return {r.ip: (r.first_run.day, r.known_count, r.runs_seen) for r in store.state().collect()}


def test_late_lists_give_the_state_of_a_fresh_run(spark, tmp_path):
    known = spark.createDataFrame([("10.0.0.9", FEB[0], 4)], "ip string, first_run date, known_count bigint")
    root, rows = str(tmp_path / "ledger"), [(3, "a", "10.0.0.1"), (5, "a", "10.0.0.9")]
    run = lambda until=None: state(run_ledger_stage(spark, suspects(spark, rows), known, root, until))
    assert run() == {"10.0.0.9": (1, 6, 1), "10.0.0.1": (4, 0, 0)}
    rows.append((2, "b", "10.0.0.1"))  # lands for an earlier day: day 4 now repeats it
    assert run(FEB[2]) == {"10.0.0.9": (1, 6, 1), "10.0.0.1": (3, 2, 1)}
    rows += [(3, "b", "10.0.0.1"), (3, "b", "10.0.0.2")]  # land for a finished day
    assert run() == {"10.0.0.9": (1, 6, 1), "10.0.0.1": (3, 3, 1), "10.0.0.2": (4, 0, 0)}
    rows.remove((5, "a", "10.0.0.9"))  # no longer suspicious
    assert run() == {"10.0.0.9": (1, 4, 0), "10.0.0.1": (3, 3, 1), "10.0.0.2": (4, 0, 0)}
    written = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    run()
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == written
