"""Whole stages with their sinks: log ingestion, compromise detection, enrichment, the daily run.

Every stage writes under one output folder (by default a fresh folder under the shared checkpoint
root) and returns what it wrote, read back, so the returned rows are the rows on storage. Sinks
replace only the runs they contain, so re-running a run, file or day is a no-op.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.operators import detect, documents, extract, feeds, ledger
from mailwatch.operators.detect import _verdict_ctes, detection_sql
from mailwatch.operators.extract import _classified_sql, _send_ts_sql
from mailwatch.operators.feeds import FEED_CTES
from mailwatch.operators.ledger import _LEDGER_CTES
from mailwatch.plans.detection import clean_deliveries
from mailwatch.plans.extraction import fragments as log_fragments
from mailwatch.plans.ledger import LedgerStore, run_ledger_stage
from mailwatch.session import apply_job_conf, work_dir
from mailwatch.sources.files import done_folders, is_done, mark_done, read_html_logs, write_runs, writers
from mailwatch.sources.tables import DELIVERY_RECORDS, FEED_PAYLOADS, read_ledger, read_table

SUSPECT_SCHEMA = "account_key string, sender string, sender_ip string, run_date date"
DELIVERY_SCHEMA = ("frag_id bigint, event string, sender string, sender_ip string, "
                   "recipient string, send_time string, send_ts timestamp, result string, "
                   "run_date date, account_key string, source_file string")
QUARANTINE_SCHEMA = ("frag_id bigint, line_no int, reason string, html string, run_date date, account_key string, "
                     "source_file string")
QUALITY_SCHEMA = ("source_file string, run_date date, account_key string, fragments bigint, kept bigint, "
                  "bad_event bigint, no_sender bigint, no_recipient bigint, no_send_time bigint, empty_ip bigint")


# --------------------------------------------------------------------------------- ingestion

def ingest_logs(fragments: DataFrame, out_dir: str) -> DataFrame:
    """Typed deliveries per run (run_date, account_key) and file, a quarantine and per-file checks.

    A run is what a log file's name says: its export day and account. Fragments are classified
    once (kept in memory and disk for the three sinks, without the HTML of good rows; a lost block is
    recomputed from the files). Every sink has a folder per day, whose files each hold a range of accounts:
    their number follows the data and not the number of logs, and a large log is spread over several.

    Each call adds to the sinks under a name of its own, and readers take every log from the last call that
    finished with it. So ingesting a file again replaces that file's rows, also when none are left, and
    leaves those of other files of the same run.
    """
    spark = fragments.sparkSession
    run_key = ["run_date", "account_key", "source_file"]
    c = (extract.classified_fragments(fragments)
         .withColumn("send_ts", extract.send_ts(F.col("send_time")))
         .withColumn("html", F.when(F.col("reason").isNotNull(), F.col("html")))
         .persist(StorageLevel.MEMORY_AND_DISK))
    earlier = done_folders(spark, os.path.join(out_dir, "quality"))
    number = int(earlier[-1].split("=")[1].split("-")[0]) + 1 if earlier else 0
    call = f"call={number:010d}-{uuid.uuid4().hex}"

    def store(rows: DataFrame, name: str, order: list[str]) -> None:
        rows.repartitionByRange(*order).write.partitionBy("run_date").parquet(os.path.join(out_dir, name, call))

    try:
        store(c.where(F.col("reason").isNull()).select(
            "frag_id", "event", "sender", "sender_ip", "recipient", "send_time", "send_ts",
            "result", *run_key), "deliveries", [*run_key, "frag_id"])
        store(c.where(F.col("reason").isNotNull()).select("frag_id", "line_no", "reason", "html", *run_key),
              "quarantine", [*run_key, "frag_id"])
        store(extract.quality_counts(c, run_key), "quality", run_key)
        mark_done(spark, os.path.join(out_dir, "quality", call))
    finally:
        c.unpersist()
    return read_ingested(spark, out_dir, "deliveries", DELIVERY_SCHEMA)


def read_ingested(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """Rows of the sink ``name``: those of each log file from the last finished call that took it in."""
    calls = [folder.split("=")[1] for folder in done_folders(spark, os.path.join(out_dir, "quality"))]

    def stored(sink: str, columns: str) -> DataFrame:
        found = spark.read.schema(f"{columns}, call string").parquet(os.path.join(out_dir, sink))
        return found.where(F.col("call").isin(calls))

    rows = stored(name, schema)
    if len(calls) > 1:
        last = stored("quality", "source_file string").groupBy("source_file").agg(F.max("call").alias("call"))
        rows = rows.join(last, ["source_file", "call"], "left_semi")
    return rows.select(*[column.strip().split(" ")[0] for column in schema.split(",")])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dropped fragments of all ingested files, with the reason for each."""
    return read_ingested(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)


def log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the saved HTML logs into the typed delivery store; returns the stored deliveries."""
    out_dir = out_dir or work_dir(spark, "log_ingest")
    stored = ingest_logs(log_fragments(spark, tables_dir), out_dir)
    return stored.select("frag_id", "source_file", "run_date", "account_key", "event", "sender",
                         "sender_ip", "recipient", "send_time", "send_ts", "result")


def ingest_log_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Ingest saved HTML log files (a file, folder or pattern) into the delivery store at ``out_dir``."""
    apply_job_conf(spark)
    return ingest_logs(read_html_logs(spark, path), out_dir)


# --------------------------------------------------------------------------------- detection

def write_documents(lines: DataFrame, path: str, run_key: list[str]) -> None:
    """Write document lines in order: a run's files, one after another by name, are its document.

    A large run is spread over many tasks. Missing text keys are written as empty ones, which go to the
    same folder: for columns that can be NULL, Spark would sort again by the run alone.
    """
    texts = [key for key in run_key if lines.schema[key].dataType.typeName() == "string"]
    order = [*run_key, "part", "name"]
    rows = lines.withColumns({key: F.coalesce(key, F.lit("")) for key in texts})
    rows = rows.repartitionByRange(writers(lines.sparkSession), *order).sortWithinPartitions(*order)
    write_runs(rows.select(*run_key, "line"), path, run_key, fmt="text", cluster=False)


def read_documents(spark: SparkSession, path: str, run_key_schema: str) -> DataFrame:
    return (spark.read.schema(f"value string, {run_key_schema}").text(path)
            .withColumnRenamed("value", "line"))


COMPROMISE_COLUMNS = ["run_date", "account_key", "sender", "total_sends", "unique_recipients",
                      "unique_ips", "ip_list", "total_errors", "error_rate", "error_messages",
                      "bulk_sends", "reasons", "risk_level"]


def compromise_detection(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Detection over the HTML logs: one suspicious-accounts document per run, read back.

    The extracted records feed five aggregations (profile, bursts, IP lists, error lists, runs);
    they are kept in memory and disk for the write so the HTML is parsed once.
    """
    out_dir = out_dir or work_dir(spark, "compromise_detection")
    rows = (extract.extract_rows(log_fragments(spark, tables_dir))
            .persist(StorageLevel.MEMORY_AND_DISK))
    key = ["run_date", "account_key"]
    details = documents.suspect_details(rows, key).persist(StorageLevel.MEMORY_AND_DISK)
    path = os.path.join(out_dir, "suspicious_accounts")
    try:
        write_documents(documents.suspect_documents(details, rows, key), path, key)
    finally:
        details.unpersist()
        rows.unpersist()
    back = read_documents(spark, path, "run_date date, account_key string")
    return documents.parse_suspect_documents(back, key).select(*COMPROMISE_COLUMNS)


def suspect_doc_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Suspicious senders of the record stream as one document per account and day, read back."""
    out_dir = out_dir or work_dir(spark, "suspect_documents")
    clean = clean_deliveries(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    details = documents.suspect_details(clean).persist(StorageLevel.MEMORY_AND_DISK)
    path = os.path.join(out_dir, "suspicious_accounts")
    try:
        suspicious_runs = details.select(*detect.RUN_KEY).distinct()
        docs = documents.suspect_documents(details, suspicious_runs)
        write_documents(docs, path, list(detect.RUN_KEY))
    finally:
        details.unpersist()
        clean.unpersist()
    back = read_documents(spark, path, "account_key string, run_date date")
    return documents.parse_suspect_documents(back).select(
        "account_key", "run_date", "sender", "total_sends", "unique_ips", "error_rate", "reasons",
        "risk_level")


def late_day_reprocess(spark: SparkSession, tables_dir: str,
                       cutoff: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                       out_dir: str | None = None) -> DataFrame:
    """Recompute detection for the days that received late records since the run at ``cutoff``.

    The store keeps every sender's verdict per run_date partition (so an affected day always has
    rows to replace its old ones). The run at ``cutoff`` saw records that had arrived before it;
    this run finds the days that got records since then with events before it, recomputes those
    days over all their records and overwrites only their partitions.
    """
    out_dir = out_dir or work_dir(spark, "late_day_reprocess")
    store = os.path.join(out_dir, "verdicts")
    records = read_table(spark, tables_dir, DELIVERY_RECORDS)
    cut = F.lit(cutoff).cast("timestamp")

    def verdicts(recs: DataFrame) -> DataFrame:
        return detect.sender_verdicts(detect.delivery_clean(recs))

    if not is_done(spark, store):
        write_runs(verdicts(records.where(F.col("ingest_ts") < cut)), store, ["run_date"],
                   balance=True)
        mark_done(spark, store)
    clean = detect.delivery_clean(records, extra=("ingest_ts",))
    affected = (clean.where((F.col("ingest_ts") >= cut) & (F.col("event_ts") < cut))
                .select("run_date").distinct())
    redo = detect.sender_verdicts(clean.join(affected, "run_date", "left_semi").drop("ingest_ts"))
    write_runs(redo, store, ["run_date"], balance=True)
    result = spark.read.parquet(store).join(affected, "run_date", "left_semi")
    return (result.where(F.size("reasons") > 0)
            .select("account_key", "run_date", "sender", "total_sends", "bulk_total", "reasons",
                    "risk_level"))


# --------------------------------------------------------------------------------- enrichment

def enrich_runs(spark: SparkSession, new_ips: DataFrame, run_days: DataFrame,
                assessment: DataFrame, path: str) -> DataFrame:
    """Write one enriched document per run day; returns the per-IP results read back."""
    entries = (documents.enriched_entries(new_ips.dropDuplicates(["run_date", "ip"]), assessment)
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_documents(documents.enriched_documents(entries, run_days), path, ["run_date"])
    finally:
        entries.unpersist()
    back = documents.parse_enriched_documents(read_documents(spark, path, "run_date date"))
    return back.select(
        "run_date", "ip", F.col(f"e.{feeds.GEO}.status").alias("ipapi_status"),
        F.col(f"e.{feeds.ABUSE}.status").alias("abuse_status"),
        F.col(f"e.{feeds.SCAN}.status").alias("vt_status"),
        F.col("e.threat_assessment.threat_score").cast("double").alias("threat_score"),
        F.col("e.threat_assessment.risk_level").alias("risk_level"),
        F.col("e.threat_assessment.risk_factors").alias("risk_factors"))


def assess(spark: SparkSession, tables_dir: str, ips: DataFrame) -> DataFrame:
    """Threat assessment of ``ips`` only: responses about other addresses are never parsed."""
    wanted = ips.select(F.col("ip").alias("wanted")).distinct()
    payloads = read_table(spark, tables_dir, FEED_PAYLOADS)
    return feeds.ip_assessment(payloads.join(wanted, F.trim("ip") == F.col("wanted"), "left_semi"))


def ip_enrichment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run day's new IPs joined with the landed feeds, scored, written as enriched documents."""
    out_dir = out_dir or work_dir(spark, "ip_enrichment")
    clean = clean_deliveries(spark, tables_dir)
    suspects = detect.suspect_ip_list(detect.suspicious_senders(clean), detect.sender_ips(clean))
    split = ledger.ledger_split(suspects, read_ledger(spark, tables_dir))
    new = ledger.ip_new(split).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return enrich_runs(spark, new, suspects.select("run_date"), assess(spark, tables_dir, new),
                           os.path.join(out_dir, "enriched"))
    finally:
        new.unpersist()


# --------------------------------------------------------------------------------- daily run

class RunLog:
    """Append-only log of stage outcomes: one small Parquet file per stage attempt."""

    SCHEMA = ("run_id string, day date, stage string, input_rows bigint, output_rows bigint, "
              "started timestamp, seconds double, status string, error string")

    def __init__(self, spark: SparkSession, path: str, run_id: str, day: dt.date):
        self.spark, self.path, self.run_id, self.day = spark, path, run_id, day

    def record(self, stage: str, input_rows, output_rows, started: float, status: str,
               error: str | None = None) -> None:
        row = [(self.run_id, self.day, stage, input_rows, output_rows,
                dt.datetime.fromtimestamp(started, dt.timezone.utc),
                round(time.time() - started, 3), status, error)]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class StageFailed(RuntimeError):
    pass


def _gate(df: DataFrame, columns: list[str], stage: str) -> int:
    """Input gate: required columns present; returns the row count (an empty input flows on)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise StageFailed(f"{stage}: input lacks columns {missing}")
    return df.count()


def daily_threat_run(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 1),
                     out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """All stages for one day over all accounts, restartable: finished stages are skipped.

    Stage outputs live under ``out_dir``; a stage whose output has committed is not run again, so
    calling the job again after a stop resumes at the first unfinished stage. Outputs are kept by day
    and by the records they were made from: once more records have landed, the stages run again. The
    ledger is replayed from the first day that changed, so days may be run in any order.
    """
    out_dir = out_dir or work_dir(spark, "daily_threat_run")
    run_id = run_id or uuid.uuid4().hex
    log = RunLog(spark, os.path.join(out_dir, "run_log"), run_id, day)
    landed = read_table(spark, tables_dir, DELIVERY_RECORDS).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("record_id"))).first()
    version = os.path.join(f"day={day.isoformat()}", "records={}_{}".format(*landed))
    clean_path = os.path.join(out_dir, "clean", version)
    suspects_path = os.path.join(out_dir, "suspect_ips", version)
    ledger_path = os.path.join(out_dir, "ledger_done", version)
    enriched_path = os.path.join(out_dir, "enriched", version)

    def stage(name: str, done_path: str, action):
        if is_done(spark, done_path):
            log.record(name, None, None, time.time(), "skipped")
            return
        started = time.time()
        try:
            n_in, n_out = action()
        except Exception as exc:
            log.record(name, None, None, started, "failed", repr(exc))
            raise
        mark_done(spark, done_path)
        log.record(name, n_in, n_out, started, "succeeded")

    def clean_stage():
        records = read_table(spark, tables_dir, DELIVERY_RECORDS)
        n_in = _gate(records, ["record_id", "event", "sender", "recipient", "event_ts"], "clean")
        write_runs(detect.delivery_clean(records), clean_path, ["run_date"], balance=True)
        return n_in, spark.read.parquet(clean_path).count()

    def detect_stage():
        clean = spark.read.parquet(clean_path)
        n_in = _gate(clean, ["account_key", "run_date", "sender", "sender_ip"], "detect")
        suspects = detect.suspect_ip_list(detect.suspicious_senders(clean),
                                          detect.sender_ips(clean))
        write_runs(suspects, suspects_path, ["run_date"], balance=True)
        return n_in, read_suspects().count()

    def read_suspects() -> DataFrame:
        return spark.read.schema(SUSPECT_SCHEMA).parquet(suspects_path)

    ledger_root = os.path.join(out_dir, "ledger")

    def ledger_stage():
        suspects = read_suspects()
        n_in = _gate(suspects, ["run_date", "sender_ip"], "ledger")
        store = run_ledger_stage(spark, suspects, read_ledger(spark, tables_dir),
                                 ledger_root, until=day)
        return n_in, store.new_ips().where(F.col("run_date") == F.lit(day)).count()

    def enrich_stage():
        new = LedgerStore(spark, ledger_root).new_ips().where(F.col("run_date") == F.lit(day))
        n_in = _gate(new, ["run_date", "ip"], "enrich")
        days = spark.createDataFrame([(day,)], "run_date date")
        out = enrich_runs(spark, new, days, assess(spark, tables_dir, new), enriched_path)
        return n_in, out.count()

    stage("clean", clean_path, clean_stage)
    stage("detect", suspects_path, detect_stage)
    stage("ledger", ledger_path, ledger_stage)
    stage("enrich", enriched_path, enrich_stage)

    scored = read_documents(spark, enriched_path, "run_date date").where(F.col("run_date") == F.lit(day))
    entries = documents.parse_enriched_documents(scored)
    suspects = (read_suspects().where(F.col("run_date") == F.lit(day))
                .select("run_date", "account_key", "sender", F.col("sender_ip").alias("ip")))
    return suspects.join(entries, ["run_date", "ip"]).select(
        "run_date", "account_key", "sender", "ip",
        F.col("e.threat_assessment.threat_score").cast("double").alias("threat_score"),
        F.col("e.threat_assessment.risk_level").alias("risk_level"),
        F.col("e.threat_assessment.risk_factors").alias("risk_factors"))


def run_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stage log of the daily runs kept under ``out_dir``, after one more run."""
    out_dir = out_dir or work_dir(spark, "daily_threat_run")
    daily_threat_run(spark, tables_dir, out_dir=out_dir)
    return RunLog(spark, os.path.join(out_dir, "run_log"), "", dt.date(2026, 3, 1)).read()


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the stage results that have one right answer.

LOG_INGEST_SQL = (f"WITH {_classified_sql()}\n"
                  "SELECT frag_id, source_file, run_date, account_key, event, sender, sender_ip, "
                  f"recipient, send_time, {_send_ts_sql('send_time')} AS send_ts, result "
                  "FROM classified WHERE reason IS NULL")

COMPROMISE_DETECTION_SQL = f"""WITH {_classified_sql()},
rows AS (SELECT * FROM classified WHERE reason IS NULL),
{_verdict_ctes("rows", ("run_date", "account_key"))},
ips AS (SELECT run_date, account_key, sender, list_sort(list(DISTINCT sender_ip)) AS ip_list
        FROM rows WHERE sender_ip IS NOT NULL AND sender_ip <> '' GROUP BY ALL),
errs AS (SELECT run_date, account_key, sender, list_sort(list(DISTINCT result)) AS error_messages
         FROM rows WHERE event = 'error' AND result IS NOT NULL AND result <> '' GROUP BY ALL),
bulks AS (SELECT run_date, account_key, sender,
                 map_from_entries(list({{'k': send_time, 'v': sends}})) AS bulk_sends
          FROM bulk GROUP BY ALL)
SELECT s.run_date, s.account_key, s.sender, s.total_sends, s.unique_recipients, s.unique_ips,
       coalesce(i.ip_list, []::VARCHAR[]) AS ip_list, s.total_errors, s.error_rate,
       coalesce(e.error_messages, []::VARCHAR[]) AS error_messages,
       coalesce(b.bulk_sends, MAP {{}}::MAP(VARCHAR, BIGINT)) AS bulk_sends, s.reasons, s.risk_level
FROM suspicious s
LEFT JOIN ips i ON i.run_date IS NOT DISTINCT FROM s.run_date AND i.account_key = s.account_key
                   AND i.sender = s.sender
LEFT JOIN errs e ON e.run_date IS NOT DISTINCT FROM s.run_date AND e.account_key = s.account_key
                    AND e.sender = s.sender
LEFT JOIN bulks b ON b.run_date IS NOT DISTINCT FROM s.run_date AND b.account_key = s.account_key
                     AND b.sender = s.sender"""

SUSPECT_DOC_ROUNDTRIP_SQL = detection_sql(
    "SELECT account_key, run_date, sender, total_sends, unique_ips, error_rate, reasons, "
    "risk_level FROM suspicious")

LATE_DAY_REPROCESS_SQL = detection_sql(
    "SELECT account_key, run_date, sender, total_sends, bulk_total, reasons, risk_level "
    "FROM suspicious WHERE run_date IN (SELECT run_date FROM delivery_clean "
    "WHERE ingest_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "AND event_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00')")

_ENRICHED = (detection_sql("").rstrip() + _LEDGER_CTES + ",\n" + FEED_CTES + """,
enriched AS (
  SELECT s.run_date, s.ip, coalesce(c.geo_status_raw, 'skipped') AS ipapi_status,
         coalesce(c.abuse_status_raw, 'skipped') AS abuse_status,
         coalesce(c.vt_status_raw, 'skipped') AS vt_status,
         coalesce(c.threat_score, 0.0) AS threat_score, coalesce(c.risk_level, 'CLEAN') AS risk_level,
         coalesce(c.risk_factors, []::VARCHAR[]) AS risk_factors
  FROM split s LEFT JOIN scored c USING (ip) WHERE s.is_new)
""")

IP_ENRICHMENT_SQL = _ENRICHED + "SELECT * FROM enriched"

DAILY_THREAT_RUN_SQL = _ENRICHED + """SELECT l.run_date, l.account_key, l.sender, l.sender_ip AS ip,
       e.threat_score, e.risk_level, e.risk_factors
FROM suspect_list l JOIN enriched e ON e.run_date = l.run_date AND e.ip = l.sender_ip
WHERE l.run_date = DATE '2026-03-01'"""
