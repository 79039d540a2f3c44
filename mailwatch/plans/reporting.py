"""Report jobs over the enriched documents (``threat_reports``) and the archive (``report_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailwatch.operators import report
from mailwatch.sources.tables import REPORT_ARCHIVE, THREAT_REPORTS, read_table

# The address looked up by the registered search job when none is given.
DEFAULT_SEARCH_IP = "10.0.180.185"


def flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.enriched_flatten(read_table(spark, tables_dir, THREAT_REPORTS))


def enriched_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched document flattened to the 26-column report."""
    return flat(spark, tables_dir)


def by_risk(spark: SparkSession, tables_dir: str, level: str = "high") -> DataFrame:
    """Report rows of one risk level."""
    return report.by_risk(flat(spark, tables_dir), level)


def by_country(spark: SparkSession, tables_dir: str, code: str = "br") -> DataFrame:
    """Report rows of one country code."""
    return report.by_country(flat(spark, tables_dir), code)


def by_score(spark: SparkSession, tables_dir: str, lo: float = 25, hi: float = 50) -> DataFrame:
    """Report rows with a threat score in [lo, hi]."""
    return report.by_score(flat(spark, tables_dir), lo, hi)


def high_risk(spark: SparkSession, tables_dir: str, threshold: float = 50) -> DataFrame:
    """Report rows at or above the high-risk threshold."""
    return report.high_risk(flat(spark, tables_dir), threshold)


def proxy_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of IPs flagged as proxies."""
    return report.proxy_ips(flat(spark, tables_dir))


def search_ip(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_SEARCH_IP) -> DataFrame:
    """The most recent report row of one address."""
    return report.search_ip(flat(spark, tables_dir), ip)


def sort_by_threat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report rows ranked by threat score."""
    return report.sort_by_threat(flat(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: IPs, proxies, hosting, mean threat and abuse scores."""
    return report.dataset_summary(flat(spark, tables_dir))


def isp_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean scores per network provider."""
    return report.isp_summary(flat(spark, tables_dir))


def top_isps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten providers with the most report rows."""
    return report.top_isps(flat(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the most report rows."""
    return report.top_countries(flat(spark, tables_dir), n)


def vt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the four malware-scan verdict counters."""
    return report.vt_totals(flat(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width threat-score bins with the mean."""
    return report.score_histogram(flat(spark, tables_dir))


def risk_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of report rows per risk level."""
    return report.risk_share(flat(spark, tables_dir))


def geo_grid(spark: SparkSession, tables_dir: str, g: float = 1.0) -> DataFrame:
    """Report rows on a g-degree grid with count, mean and max score."""
    return report.geo_grid(flat(spark, tables_dir), g)


def report_doc_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every enriched document."""
    return report.report_doc_check(read_table(spark, tables_dir, THREAT_REPORTS))


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated archive without rerun duplicates, with copy counts."""
    return report.archive_dedup(read_table(spark, tables_dir, REPORT_ARCHIVE))
