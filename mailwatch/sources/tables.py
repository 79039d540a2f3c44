"""Readers for the landed Parquet tables the jobs start from.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy and columnar: Catalyst prunes the
columns a job uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailwatch.session import apply_job_conf
from mailwatch.sources.files import path_exists

LOG_FRAGMENTS = "log_fragments"
DELIVERY_RECORDS = "delivery_records"
FEED_PAYLOADS = "feed_payloads"
IP_LEDGER = "ip_ledger"
THREAT_REPORTS = "threat_reports"
REPORT_ARCHIVE = "report_archive"
PAGES = "pages"
DOCUMENTS = "documents"

LEDGER_SCHEMA = "ip string, first_run date, known_count bigint"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table; also pins the session settings the jobs rely on (UTC days)."""
    apply_job_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed address ledger; empty before the first run, when there is no such table yet."""
    if not path_exists(spark, table_path(tables_dir, IP_LEDGER)):
        apply_job_conf(spark)
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return read_table(spark, tables_dir, IP_LEDGER)
