"""Cross-account, cross-day and approximate jobs over the delivery records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailwatch.operators import detect, escalations, feeds, insights, reach, report
from mailwatch.plans.detection import clean_deliveries
from mailwatch.plans.feeds import assessment, payloads
from mailwatch.plans.ledger import split
from mailwatch.session import work_dir
from mailwatch.sources.tables import REPORT_ARCHIVE, THREAT_REPORTS, read_table


def shared_source_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source IPs used by senders of more than one account."""
    return insights.shared_source_ips(clean_deliveries(spark, tables_dir))


def daily_detection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: deliveries, senders, suspicious senders by level, new and repeated IPs."""
    return insights.daily_detection_trend(clean_deliveries(spark, tables_dir),
                                          split(spark, tables_dir))


def sender_threat_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each suspicious sender, how dangerous its source IPs are by the feed."""
    clean = clean_deliveries(spark, tables_dir)
    return insights.sender_threat_exposure(detect.suspicious_senders(clean),
                                           detect.sender_ips(clean),
                                           feeds.ip_threat_score(assessment(spark, tables_dir)))


def approx_sender_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender profiles with approximate distinct counts."""
    return insights.approx_sender_profile(clean_deliveries(spark, tables_dir))


def heavy_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Senders with a large share of all deliveries, in one bounded-memory pass."""
    return insights.heavy_senders(clean_deliveries(spark, tables_dir), share)


def sender_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sending sessions separated by 30 minutes of silence."""
    return insights.sender_sessions(clean_deliveries(spark, tables_dir))


def account_day_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender days far above their own account's volume or error rate of the two weeks before."""
    return insights.account_day_baseline(detect.sender_profile(clean_deliveries(spark, tables_dir)))


def sender_country_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders whose mail comes from two countries within an hour."""
    places = feeds.normalise_geo(feeds.latest_responses(payloads(spark, tables_dir)))
    return insights.sender_country_jumps(clean_deliveries(spark, tables_dir), places)


def risk_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported addresses whose risk level has risen since their last report."""
    reported = escalations.last_reported(
        read_table(spark, tables_dir, REPORT_ARCHIVE),
        report.enriched_flatten(read_table(spark, tables_dir, THREAT_REPORTS)))
    return escalations.risk_escalations(reported, feeds.ip_threat_score(assessment(spark, tables_dir)),
                                        feeds.feed_latest(payloads(spark, tables_dir)))


def sender_reach(spark: SparkSession, tables_dir: str, periods: tuple[int, ...] = (7, 30),
                 out_dir: str | None = None) -> DataFrame:
    """Distinct recipients and source addresses per sender over the last days, from day summaries.

    The summaries stay in ``out_dir``, where ``reach.read_days`` finds them for other periods.
    """
    out_dir = out_dir or work_dir(spark, "sender_reach")
    reach.store_days(clean_deliveries(spark, tables_dir), out_dir)
    return reach.sender_reach(reach.read_days(spark, out_dir), periods)
