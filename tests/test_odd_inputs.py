"""Hand-worked cases for inputs that are rare in logs, service responses and reports."""

import datetime as dt

from pyspark.sql import functions as F

from mailwatch.functions.text import is_json_object, whole_number
from mailwatch.plans.ledger import run_ledger_stage

ROW = ("<tr><td><img alt='success'></td><td headers={q}yui-dt1-th-email{q}><div>a@hub.gov.test</div></td>"
       "<td headers={q}yui-dt1-th-senderip{q}><div>10.0.0.1</div></td>"
       "<td headers={q}yui-dt1-th-recipient{q}><div>b@example.org</div></td>"
       "<td headers={q}yui-dt1-th-sendunixtime{q}><div>1 de mar. de 2026 10:00:00</div></td>"
       "<td headers={q}yui-dt1-th-message{q}><div>ok</div></td>{end}")


def test_json_objects_end_with_their_brace(spark):
    texts = ['{"a": 1}', ' {"a": "]"}\n', '{"a": 1} x', '{"a": 1}}', '{"a": 1}, {}', '{"a": 1}]', "[1]", '{"a":', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 8


def test_counts_may_be_written_with_decimals(spark):
    rows = spark.createDataFrame([("85",), ("85.0",), ("many",), (None,)], "t string").select(whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [85, 85, None, None]


def test_ledger_takes_in_days_that_land_later(spark, tmp_path):
    day = lambda n: dt.date(2026, 3, n)
    suspects = spark.createDataFrame(
        [(day(1), "k", "s", "10.0.0.1"), (day(2), "k", "s", "10.0.0.1"), (day(2), "k", "s", "10.0.0.2")],
        "run_date date, account_key string, sender string, sender_ip string")
    known = spark.createDataFrame([("10.0.0.9", day(1), None)], "ip string, first_run date, known_count bigint")
    run_ledger_stage(spark, suspects.where("run_date = '2026-03-01'"), known, str(tmp_path / "grown"))
    grown = run_ledger_stage(spark, suspects, known, str(tmp_path / "grown")).state()
    fresh = run_ledger_stage(spark, suspects, known, str(tmp_path / "fresh")).state()
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, fresh.collect()))
    assert {r.ip for r in grown.collect()} == {"10.0.0.1", "10.0.0.2", "10.0.0.9"}
