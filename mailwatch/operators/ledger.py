"""The IP ledger as set operations: which suspicious-sender IPs are new on each run day.

A run day D brings the distinct source IPs R(D) of its suspicious senders (all accounts). The master
list before D holds every ledger IP plus every IP of an earlier run day. Replaying the days one by
one is the same as one pass over all days: an IP is new exactly on its first run day, and only if
the ledger does not hold it. So every answer below is a join or aggregation over all days at once,
with no driver-side loop; the day-by-day job with stored state is in ``mailwatch.plans.ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwatch.operators.detect import detection_sql


def run_ips(suspect_list: DataFrame) -> DataFrame:
    """R(D) per day with the number of (account, sender) pairs that list each IP."""
    return (suspect_list.groupBy("run_date", F.col("sender_ip").alias("ip"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def ledger_split(suspect_list: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every (run_date, ip) of R with ``is_new`` and its occurrences (pairs + its master entry)."""
    # An address has one row per run day at most, so its window stays small.
    r = run_ips(suspect_list).withColumn("first_day", F.min("run_date").over(Window.partitionBy("ip")))
    known = ledger.select("ip", F.lit(True).alias("in_ledger"))
    return (r.join(known, "ip", "left")
            .select("run_date", "ip", "pairs",
                    (F.col("in_ledger").isNull() & (F.col("run_date") == F.col("first_day")))
                    .alias("is_new")))


def ip_new(split: DataFrame) -> DataFrame:
    return split.where("is_new").select("run_date", "ip")


def ip_repeated(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_new")).select("run_date", "ip")


def ip_occurrences(split: DataFrame) -> DataFrame:
    return (split.where(~F.col("is_new"))
            .select("run_date", "ip", (F.col("pairs") + 1).alias("occurrences")))


def ip_known_counts(split: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counter per IP after all days: prior counter plus all occurrences; days repeated."""
    repeats = (ip_occurrences(split).groupBy("ip")
               .agg(F.sum("occurrences").alias("added"), F.count(F.lit(1)).alias("runs_seen")))
    prior = ledger.select("ip", F.coalesce("known_count", F.lit(0).cast("bigint")).alias("prior"))
    zero = F.lit(0).cast("bigint")
    return (prior.join(repeats, "ip", "full")
            .select("ip", (F.coalesce("prior", zero) + F.coalesce("added", zero)).alias("known_count"),
                    F.coalesce("runs_seen", zero).alias("runs_seen"))
            .where(F.col("known_count") > 0))


def ip_master_after(split: DataFrame, ledger: DataFrame) -> DataFrame:
    """Master list after all days with the day each IP entered it."""
    return (ledger.select("ip", "first_run")
            .unionByName(ip_new(split).select("ip", F.col("run_date").alias("first_run"))))


def ledger_final_state(split: DataFrame, ledger: DataFrame) -> DataFrame:
    """Master list with counters: the state the day-by-day ledger job must end in."""
    zero = F.lit(0).cast("bigint")
    return (ip_master_after(split, ledger)
            .join(ip_known_counts(split, ledger), "ip", "left")
            .select("ip", "first_run", F.coalesce("known_count", zero).alias("known_count"),
                    F.coalesce("runs_seen", zero).alias("runs_seen")))


# ---------------------------------------------------------------------------------------------
# DuckDB statements over ``delivery_records`` and ``ip_ledger``.

_LEDGER_CTES = """,
suspect_list AS (
  SELECT DISTINCT d.run_date, d.account_key, d.sender, d.sender_ip FROM delivery_clean d
  JOIN suspicious s USING (account_key, run_date, sender)
  WHERE d.sender_ip IS NOT NULL AND d.sender_ip <> ''),
r AS (SELECT run_date, sender_ip AS ip, count(*) AS pairs FROM suspect_list GROUP BY ALL),
split AS (
  SELECT r.run_date, r.ip, r.pairs,
         (l.ip IS NULL AND r.run_date = f.first_day) AS is_new
  FROM r JOIN (SELECT ip, min(run_date) AS first_day FROM r GROUP BY ip) f USING (ip)
  LEFT JOIN ip_ledger l USING (ip)),
occ AS (SELECT run_date, ip, pairs + 1 AS occurrences FROM split WHERE NOT is_new),
counts AS (
  SELECT * FROM (
    SELECT coalesce(l.ip, o.ip) AS ip,
           coalesce(l.known_count, 0) + coalesce(o.added, 0) AS known_count,
           coalesce(o.runs_seen, 0) AS runs_seen
    FROM ip_ledger l FULL JOIN (SELECT ip, CAST(sum(occurrences) AS BIGINT) AS added,
                                       count(*) AS runs_seen FROM occ GROUP BY ip) o USING (ip))
  WHERE known_count > 0),
master AS (SELECT ip, first_run FROM ip_ledger
           UNION ALL SELECT ip, run_date FROM split WHERE is_new)"""


def ledger_sql(select: str) -> str:
    base = detection_sql("")
    return base.rstrip() + _LEDGER_CTES + "\n" + select


IP_NEW_SQL = ledger_sql("SELECT run_date, ip FROM split WHERE is_new")
IP_REPEATED_SQL = ledger_sql("SELECT run_date, ip FROM split WHERE NOT is_new")
IP_OCCURRENCES_SQL = ledger_sql("SELECT run_date, ip, occurrences FROM occ")
IP_KNOWN_COUNTS_SQL = ledger_sql("SELECT ip, known_count, runs_seen FROM counts")
IP_MASTER_AFTER_SQL = ledger_sql("SELECT ip, first_run FROM master")
IP_LEDGER_UPDATE_SQL = ledger_sql(
    "SELECT m.ip, m.first_run, coalesce(c.known_count, 0) AS known_count, "
    "coalesce(c.runs_seen, 0) AS runs_seen FROM master m LEFT JOIN counts c USING (ip)")

LEDGER_COMPACTION_SQL = detection_sql("""
SELECT ip, first_run, known_count, CAST(NULL AS DATE) AS added_on FROM ip_ledger UNION ALL
SELECT sender_ip, CAST(min(event_ts) AS DATE), NULL, CAST(min(ingest_ts) AS DATE) FROM delivery_clean
WHERE sender_ip <> '' AND sender_ip NOT IN (SELECT ip FROM ip_ledger) GROUP BY sender_ip""")
