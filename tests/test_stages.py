"""Whole stages: results equal their SQL statements, reruns change nothing, restarts resume."""

import datetime as dt

import pytest

from mailwatch.plans import ledger as plans_ledger
from mailwatch.plans import stages
from oracle import assert_same, duck

STAGES = [
    (stages.log_ingest, stages.LOG_INGEST_SQL),
    (stages.compromise_detection, stages.COMPROMISE_DETECTION_SQL),
    (stages.suspect_doc_roundtrip, stages.SUSPECT_DOC_ROUNDTRIP_SQL),
    (stages.late_day_reprocess, stages.LATE_DAY_REPROCESS_SQL),
    (stages.ip_enrichment, stages.IP_ENRICHMENT_SQL),
    (stages.daily_threat_run, stages.DAILY_THREAT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", STAGES, ids=[j.__name__ for j, _ in STAGES])
def test_stage_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_rerun_is_noop(spark, sf_small, tmp_path):
    out = str(tmp_path / "detect")
    first = sorted(map(tuple, stages.compromise_detection(spark, sf_small, out).collect()), key=repr)
    again = sorted(map(tuple, stages.compromise_detection(spark, sf_small, out).collect()), key=repr)
    assert first == again
    out = str(tmp_path / "late")
    a = stages.late_day_reprocess(spark, sf_small, out_dir=out).collect()
    b = stages.late_day_reprocess(spark, sf_small, out_dir=out).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_daily_run_resumes_and_logs(spark, sf_small, tmp_path):
    out = str(tmp_path / "daily")
    day = dt.date(2026, 3, 1)
    first = stages.daily_threat_run(spark, sf_small, day, out_dir=out, run_id="a").collect()
    second = stages.daily_threat_run(spark, sf_small, day, out_dir=out, run_id="b").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    log = stages.RunLog(spark, f"{out}/run_log", "", day).read().collect()
    by_run = {(r.run_id, r.stage): r.status for r in log}
    assert all(by_run[("a", s)] == "succeeded" for s in ("clean", "detect", "ledger", "enrich"))
    assert all(by_run[("b", s)] == "skipped" for s in ("clean", "detect", "enrich"))


def test_days_in_any_order(spark, sf_small, tmp_path):
    late, early = dt.date(2026, 3, 3), dt.date(2026, 2, 20)
    out = str(tmp_path / "order")
    stages.daily_threat_run(spark, sf_small, late, out_dir=out)
    got = stages.daily_threat_run(spark, sf_small, early, out_dir=out).collect()
    fresh = stages.daily_threat_run(spark, sf_small, early, out_dir=str(tmp_path / "fresh")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, fresh))


def _log_row(sender: str, recipient: str, quote: str = '"', end: str = "</tr>") -> str:
    """One row of a made-up delivery screen."""
    cells = {"email": sender, "senderip": "10.0.0.1", "recipient": recipient,
             "sendunixtime": "7 de mar. de 2026 09:30:00", "message": "ok"}
    tds = "".join(f"<td headers={quote}yui-dt1-th-{name}{quote}><div>{text}</div></td>" for name, text in cells.items())
    return f'<tr class="yui-dt-rec"><td><img src="s.png" alt="Success"></td>{tds}{end}'


def test_log_files_are_replaced_one_by_one(spark, tmp_path):
    # Two made-up exports of one run: their names differ in the extension only.
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    first, second = logs / "26-03-07_gov-one.html", logs / "26-03-07_gov-one.HTML"
    first.write_text("<table>" + _log_row("a@one.gov.test", "x@example.org")
                     + _log_row("b@one.gov.test", "y@example.org", end="</TR>") + "</table>")
    second.write_text(_log_row("c@one.gov.test", "z@example.org", quote="'") + _log_row("nobody", "z@example.org"))

    def stored(rows):
        return sorted((r.source_file, r.sender, r.recipient, str(r.run_date), r.account_key) for r in rows.collect())

    want = [(second.name, "c@one.gov.test", "z@example.org", "2026-03-07", "gov-one"),
            (first.name, "a@one.gov.test", "x@example.org", "2026-03-07", "gov-one"),
            (first.name, "b@one.gov.test", "y@example.org", "2026-03-07", "gov-one")]
    assert stored(stages.ingest_log_files(spark, str(logs), out)) == want
    first.write_text(_log_row("d@one.gov.test", "x@example.org"))
    assert stored(stages.ingest_log_files(spark, str(first), out)) == [
        want[0], (first.name, "d@one.gov.test", "x@example.org", "2026-03-07", "gov-one")]


def test_a_file_without_good_rows_leaves_none(spark, tmp_path):
    # Two made-up exports; the first loses its only good row, then its only bad one.
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    good, bad = _log_row("a@one.gov.test", "x@example.org"), _log_row("nobody", "z@example.org")
    first = logs / "26-03-07_gov-one.html"
    first.write_text(good + bad)
    (logs / "26-03-07_gov-two.html").write_text(good)
    assert stages.ingest_log_files(spark, str(logs), out).count() == 2
    first.write_text(bad)
    assert [r.source_file for r in stages.ingest_log_files(spark, str(first), out).collect()] == ["26-03-07_gov-two.html"]
    first.write_text(good)
    assert stages.ingest_log_files(spark, str(first), out).count() == 2
    assert stages.read_quarantine(spark, out).where("reason <> 'bad_event'").count() == 0


def test_senders_of_undated_logs_are_reported(spark, tmp_path):
    # A made-up log whose name has no date; one sender with 21 deliveries is over the volume limit.
    rows = [(i, "export_gov-one.html", i, _log_row("a@one.gov.test", "x@example.org")) for i in range(21)]
    spark.createDataFrame(rows, "frag_id bigint, source_file string, line_no int, html string").write.parquet(
        str(tmp_path / "log_fragments.parquet"))
    found = stages.compromise_detection(spark, str(tmp_path)).collect()
    assert [(r.run_date, r.sender, r.total_sends, r.ip_list) for r in found] == [
        (None, "a@one.gov.test", 21, ["10.0.0.1"])]


def test_first_run_needs_no_ledger(spark, sf_small, tmp_path):
    records = spark.read.parquet(f"{sf_small}/delivery_records.parquet")
    records.write.parquet(str(tmp_path / "delivery_records.parquet"))
    state = plans_ledger.ip_ledger_update(spark, str(tmp_path)).collect()
    suspects = plans_ledger.suspect_list(spark, sf_small).select("sender_ip").distinct().count()
    assert len(state) == suspects > 0


def test_daily_run_takes_in_records_that_land_later(spark, sf_small, tmp_path):
    day, tables = dt.date(2026, 3, 1), tmp_path / "tables"
    records = spark.read.parquet(f"{sf_small}/delivery_records.parquet")
    for name in ("ip_ledger", "feed_payloads"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    records.where("record_id % 3 > 0").write.parquet(str(tables / "delivery_records.parquet"))
    before = stages.daily_threat_run(spark, str(tables), day, out_dir=str(tmp_path / "out")).collect()
    records.where("record_id % 3 = 0").write.mode("append").parquet(str(tables / "delivery_records.parquet"))
    got = stages.daily_threat_run(spark, str(tables), day, out_dir=str(tmp_path / "out")).collect()
    fresh = stages.daily_threat_run(spark, sf_small, day, out_dir=str(tmp_path / "fresh")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, fresh)) != sorted(map(repr, before))


def test_files_on_storage_do_not_grow_with_the_number_of_logs(spark, tmp_path):
    # 60 made-up logs of one day, each of another account, with one delivery.
    rows = [(i, f"26-03-07_gov-{i}.html", 1, _log_row(f"a@a{i}.gov.test", "x@example.org")) for i in range(60)]
    logs = spark.createDataFrame(rows, "frag_id bigint, source_file string, line_no int, html string")
    assert stages.ingest_logs(logs, str(tmp_path)).count() == 60
    assert len(list((tmp_path / "deliveries").rglob("*.parquet"))) < 20
