"""Reported addresses that have become more dangerous since their last report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwatch.operators.feeds import RISK_LEVELS, SERVICES, feed_sql
from mailwatch.operators.report import report_sql

# From the lowest level to the highest.
RISING_LEVELS = RISK_LEVELS[::-1]


def last_reported(*reports: DataFrame) -> DataFrame:
    """The latest report row of each address over all ``reports``: time, level (by number) and score.

    Rows without a time or a known level don't count. Of rows of the same time, the one with the
    higher level stands, then the one with the higher score.
    """
    level = F.array_position(F.lit(RISING_LEVELS), F.col("risk_level"))
    rows = [r.select("ip", F.struct("timestamp", level.alias("level"), "threat_score").alias("reported")) for r in reports]
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    counted = every.where(F.col("reported.timestamp").isNotNull() & (F.col("reported.level") > 0))
    return counted.groupBy("ip").agg(F.max("reported").alias("reported"))


def risk_escalations(reported: DataFrame, scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """Addresses whose current risk level is above the one last reported.

    ``reported`` comes from ``last_reported``, ``scores`` are the current threat scores, and ``chosen``
    are the service responses behind them. An address counts only if one of its usable responses was
    fetched after the report: otherwise nothing new is known about it.
    """
    asked = (chosen.where(F.col("usable") & F.col("service").isin(*SERVICES))
             .groupBy("ip").agg(F.max("fetched_at").alias("fetched_at")))
    level = F.array_position(F.lit(RISING_LEVELS), F.col("risk_level"))
    return (reported.join(scores, "ip").join(asked, "ip")
            .where((level > F.col("reported.level")) & (F.col("fetched_at") > F.col("reported.timestamp")))
            .select("ip", F.col("reported.timestamp").alias("reported_at"),
                    F.col("reported.threat_score").alias("old_score"),
                    F.element_at(F.lit(RISING_LEVELS), F.col("reported.level").cast("int")).alias("old_level"),
                    F.col("threat_score").alias("new_score"), F.col("risk_level").alias("new_level"), "risk_factors"))


_LEVEL = "list_position(['CLEAN', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], risk_level)"

RISK_ESCALATIONS_SQL = report_sql("").rstrip() + ",\n" + feed_sql("").strip()[len("WITH "):].rstrip() + f""",
reported AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ts DESC, level DESC, threat_score DESC NULLS LAST) AS n
    FROM (SELECT ip, CAST("timestamp" AS TIMESTAMPTZ) AS ts, threat_score, risk_level, {_LEVEL} AS level
          FROM (SELECT ip, "timestamp", threat_score, risk_level FROM report_archive UNION ALL
                SELECT ip, "timestamp", threat_score, risk_level FROM flat))
    WHERE ts IS NOT NULL AND level > 0)
  WHERE n = 1)
SELECT r.ip, r.ts AS reported_at, r.threat_score AS old_score, r.risk_level AS old_level,
       s.threat_score AS new_score, s.risk_level AS new_level, s.risk_factors
FROM reported r JOIN (SELECT *, {_LEVEL} AS new_rank FROM scored) s USING (ip)
WHERE s.new_rank > r.level AND EXISTS (
  SELECT 1 FROM latest l WHERE l.ip = r.ip AND l.usable AND l.fetched_at > r.ts
    AND l.service IN ('ipapi', 'abuseipdb', 'virustotal'))"""
