"""Detection jobs over the delivery record table: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailwatch.operators import detect
from mailwatch.sources.tables import DELIVERY_RECORDS, read_table


def clean_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.delivery_clean(read_table(spark, tables_dir, DELIVERY_RECORDS))


def delivery_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, de-duplicated deliveries shared by every detection job."""
    return clean_deliveries(spark, tables_dir)


def sender_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, day and sender: sends, distinct recipients and IPs, errors, error rate."""
    return detect.sender_profile(clean_deliveries(spark, tables_dir))


def sender_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source IPs of each sender per account and day."""
    return detect.sender_ips(clean_deliveries(spark, tables_dir))


def error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct error replies of each sender per account and day."""
    return detect.error_messages(clean_deliveries(spark, tables_dir))


def bulk_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send times used more than once by one sender per account and day."""
    return detect.bulk_sends(clean_deliveries(spark, tables_dir))


def suspicious_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders breaking at least one of the five compromise rules, with reasons and level."""
    return detect.suspicious_senders(clean_deliveries(spark, tables_dir))


def detect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day: records analysed, senders, suspicious and HIGH senders."""
    return detect.detect_summary(clean_deliveries(spark, tables_dir))


def suspicious_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious senders ranked by volume within each account and day."""
    return detect.suspicious_ranked(suspicious_senders(spark, tables_dir))


def bulk_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five busiest repeated send times of each suspicious sender, plus how many more."""
    clean = clean_deliveries(spark, tables_dir)
    return detect.bulk_top5(detect.suspicious_senders(clean), detect.bulk_sends(clean))


def errors_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five distinct error replies of each suspicious sender, plus how many more."""
    clean = clean_deliveries(spark, tables_dir)
    return detect.errors_top5(detect.suspicious_senders(clean), detect.error_messages(clean))


def suspect_ip_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source IPs of all suspicious senders, per day: what the IP ledger receives."""
    clean = clean_deliveries(spark, tables_dir)
    return detect.suspect_ip_list(detect.suspicious_senders(clean), detect.sender_ips(clean))


def first_account_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy hand-off: IPs of only the first suspicious sender per account and day."""
    clean = clean_deliveries(spark, tables_dir)
    return detect.first_account_ips(clean, detect.suspicious_senders(clean),
                                    detect.sender_ips(clean))
