"""Cross-account and cross-day views over clean deliveries: shared IPs, trends, exposure, sessions.

Also the approximate forms of the sender profile for volumes where exact distinct counts or exact
per-sender totals are too costly: HyperLogLog distinct counts and a Misra-Gries heavy-hitter summary
computed per partition in bounded memory and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwatch.functions.text import nonempty
from mailwatch.operators.detect import RUN_KEY, SENDER_KEY, detection_sql, sender_verdicts
from mailwatch.operators.feeds import feed_sql
from mailwatch.operators.ledger import _LEDGER_CTES
from mailwatch.session import checkpoint_root

SESSION_GAP_SECONDS = 30 * 60


def shared_source_ips(deliveries: DataFrame) -> DataFrame:
    """Source IPs used by two or more accounts over the whole table."""
    rows = deliveries.where(F.col("sender_ip").isNotNull() & (F.col("sender_ip") != ""))
    return (rows.groupBy("sender_ip").agg(
        F.count_distinct("account_key").alias("accounts"),
        F.count_distinct("sender").alias("senders"),
        F.count(F.lit(1)).alias("sends"),
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"))
        .where(F.col("accounts") >= 2))


def daily_detection_trend(deliveries: DataFrame, split: DataFrame) -> DataFrame:
    """Per day: deliveries, accounts, senders, suspicious senders by level, new and repeated IPs."""
    flagged = F.size("reasons") > 0
    days = sender_verdicts(deliveries).groupBy("run_date").agg(
        F.sum("total_sends").alias("deliveries"),
        F.count_distinct("account_key").alias("accounts"),
        F.count(F.lit(1)).alias("senders"),
        F.count_if(flagged & (F.col("risk_level") == "HIGH")).alias("suspicious_high"),
        F.count_if(flagged & (F.col("risk_level") == "MEDIUM")).alias("suspicious_medium"))
    ips = split.groupBy("run_date").agg(F.count_if("is_new").alias("new_ips"),
                                        F.count_if(~F.col("is_new")).alias("repeated_ips"))
    zero = F.lit(0).cast("bigint")
    return (days.join(ips, "run_date", "left")
            .select("run_date", "deliveries", "accounts", "senders", "suspicious_high",
                    "suspicious_medium", F.coalesce("new_ips", zero).alias("new_ips"),
                    F.coalesce("repeated_ips", zero).alias("repeated_ips")))


def sender_threat_exposure(suspicious: DataFrame, ips: DataFrame, scores: DataFrame) -> DataFrame:
    """For each suspicious sender: how many of its IPs the feed scored, the worst, the HIGH+ ones."""
    keys = list(SENDER_KEY)
    scored = scores.select(F.col("ip").alias("sender_ip"), "threat_score",
                           F.col("risk_level").alias("ip_level"))
    per_sender = (ips.join(suspicious.select(*keys), keys, "left_semi")
                  .join(scored, "sender_ip", "left")
                  .groupBy(*keys).agg(
                      F.count(F.lit(1)).alias("ips"),
                      F.count("threat_score").alias("scored_ips"),
                      F.max("threat_score").alias("max_threat_score"),
                      F.max(F.when(F.col("threat_score").isNotNull(),
                                   F.struct("threat_score", "ip_level"))).alias("worst"),
                      F.count_if(F.col("ip_level").isin("HIGH", "CRITICAL")).alias("high_ips")))
    zero = F.lit(0).cast("bigint")
    return (suspicious.select(*keys, "risk_level").join(per_sender, keys, "left")
            .select(*keys, "risk_level", F.coalesce("ips", zero).alias("ips"),
                    F.coalesce("scored_ips", zero).alias("scored_ips"), "max_threat_score",
                    F.col("worst.ip_level").alias("worst_level"),
                    F.coalesce("high_ips", zero).alias("high_ips")))


def approx_sender_profile(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sender profile with HyperLogLog distinct counts (relative standard deviation ``rsd``).

    A sketch of few values takes few bytes, so memory follows the values counted and not the number of senders.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))

    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(nonempty(F.col(column)), registers))

    return deliveries.groupBy(*SENDER_KEY).agg(
        F.count(F.lit(1)).alias("total_sends"),
        F.count_if(F.col("event") == "error").alias("total_errors"),
        distinct("recipient").alias("approx_recipients"),
        distinct("sender_ip").alias("approx_ips"))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with ``k`` counters, fed by Arrow batches."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for key, n in batch["sender"].value_counts().items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        out = pd.DataFrame({"sender": list(counters), "est": list(counters.values()),
                            "rows": [0] * len(counters)})
        yield pd.concat([out, pd.DataFrame({"sender": [None], "est": [0], "rows": [rows]})])
    return summarise


def heavy_senders(deliveries: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders holding at least ``share`` of all rows, with a lower-bound estimate of their rows.

    Each partition keeps k = ceil(2/share) counters; summaries are merged by adding counters and
    subtracting the (k+1)-th largest, so every estimate is at most the true count and at least the
    true count minus share*N/2. Senders with an estimate of at least share*N/2 are reported: all
    with share*N rows or more are in, none with fewer than share*N/2.
    """
    k = math.ceil(2 / share)
    checkpoint_root(deliveries.sparkSession)
    summaries = deliveries.select("sender").mapInPandas(
        _misra_gries(k), "sender string, est bigint, rows bigint").checkpoint()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = (summaries.where(F.col("sender").isNotNull())
              .groupBy("sender").agg(F.sum("est").alias("est")))
    cut_row = merged.orderBy(F.col("est").desc()).limit(k + 1).agg(
        F.min("est").alias("cut"), F.count(F.lit(1)).alias("n")).first()
    cut = cut_row["cut"] if cut_row and cut_row["n"] > k else 0
    return (merged.select("sender", (F.col("est") - F.lit(cut)).cast("bigint").alias("est_sends"))
            .where((F.col("est_sends") > 0) & (F.col("est_sends") >= F.lit(share * total / 2))))


SESSION_PARTS = ("account_key string, sender string, slot bigint, recipient string, first timestamp, "
                 "last timestamp, sends bigint, errors bigint")


def session_slot(at: Column, gap_seconds: int = SESSION_GAP_SECONDS) -> Column:
    """Number of the time slot, as wide as the gap, that holds ``at``."""
    return F.floor(F.unix_micros(at) / F.lit(gap_seconds * 1_000_000))


def part_totals() -> list[Column]:
    """What a session part sums up over its deliveries."""
    return [F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("sends"),
            F.count_if(F.col("event") == "error").alias("errors")]


def with_session_start(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``parts`` with the first delivery time of the session that each belongs to."""
    keys = ["account_key", "sender"]
    gap = gap_seconds * 1_000_000
    slots = parts.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(*keys).orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(silence.isNull() | (silence >= gap), F.col("first")))
    starts = starts.select(*keys, "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return parts.join(starts, [*keys, "slot"])


def sum_sessions(placed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session from parts that know their session's start."""
    return placed.groupBy("account_key", "sender", "session_start").agg(
        (F.max("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.sum("sends").alias("sends"), F.sum("errors").alias("errors"),
        F.count_distinct("recipient").alias("recipients"))


def sender_sessions(deliveries: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sending sessions per (account, sender): runs of deliveries less than ``gap`` apart.

    Deliveries in one time slot as wide as the gap always share a session, so they are summed up per
    slot and recipient first. Only slots are then put in order, a number bounded by time and not by
    how much a sender sends.
    """
    parts = deliveries.groupBy("account_key", "sender", session_slot(F.col("event_ts"), gap_seconds).alias("slot"),
                               nonempty(F.col("recipient")).alias("recipient")).agg(*part_totals())
    return sum_sessions(with_session_start(parts, gap_seconds), gap_seconds)


def sender_country_jumps(deliveries: DataFrame, places: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Senders whose consecutive deliveries come from two countries less than ``gap_minutes`` apart.

    ``places`` is the normalised geolocation feed. Deliveries from addresses of unknown country are
    left out, as if they didn't exist. A sender's deliveries are cut into time slices as long as the
    gap, and each slice also gets the last delivery of the slice before: no earlier one can be part
    of a jump. So a task holds one slice of a busy sender, never all its mail.
    """
    known = places.where((F.col("status") == "checked") & (F.col("country_code") != "Unknown"))
    keys = ["account_key", "sender"]
    gap = gap_minutes * 60 * 1_000_000
    rows = (deliveries.join(known.select(F.col("ip").alias("sender_ip"), "country_code"), "sender_ip")
            .select(*keys, F.floor(F.unix_micros("event_ts") / F.lit(gap)).alias("slice"), "run_date",
                    F.struct("event_ts", "record_id", "country_code").alias("at")))
    before = rows.groupBy(*keys, "slice").agg(F.max("at").alias("at")).select(
        *keys, (F.col("slice") + 1).alias("slice"), F.lit(None).cast("date").alias("run_date"), "at")
    previous = F.lag("at").over(Window.partitionBy(*keys, "slice").orderBy("at.event_ts", "at.record_id"))
    jumps = (rows.unionByName(before).withColumn("previous", previous)
             .where(F.col("run_date").isNotNull() & (F.col("at.country_code") != F.col("previous.country_code"))
                    & (F.unix_micros("at.event_ts") - F.unix_micros("previous.event_ts") < gap)))
    pairs = F.collect_set(F.array("previous.country_code", "at.country_code"))
    return jumps.groupBy("account_key", "run_date", "sender").agg(
        F.count(F.lit(1)).alias("jumps"), F.array_sort(F.array_distinct(F.flatten(pairs))).alias("countries"),
        F.min("at.event_ts").alias("first_jump"))


def account_day_baseline(profile: DataFrame, days: int = 14, factor: int = 3) -> DataFrame:
    """Each sender's day against its account's usual volume and error rate on the ``days`` before.

    ``profile`` is the sender profile. A sender's day stands out when it is more than ``factor`` times
    the usual; exact products are compared, not rounded rates. Without earlier days nothing is usual:
    the three means are NULL and both flags false.
    """
    account_days = profile.groupBy("account_key", "run_date").agg(
        F.sum("total_sends").alias("sends"), F.sum("total_errors").alias("errors"), F.count(F.lit(1)).alias("senders"))
    before = (Window.partitionBy("account_key").orderBy(F.unix_date("run_date")).rangeBetween(-days, -1))
    usual = account_days.select(
        F.col("account_key").alias("account"), F.col("run_date").alias("day"),
        F.count(F.lit(1)).over(before).alias("days"),
        *[F.sum(c).over(before).cast("decimal(18,0)").alias(c) for c in ("sends", "errors", "senders")])
    rows = profile.join(usual, F.col("account_key").eqNullSafe(F.col("account")) & (F.col("run_date") == F.col("day")))
    sends, errors, senders = (F.col(c).cast("double") for c in ("sends", "errors", "senders"))
    return rows.select(
        "account_key", "run_date", "sender", "total_sends", "error_rate",
        F.when(F.col("days") > 0, sends / F.col("days")).alias("usual_sends"),
        F.when(F.col("days") > 0, sends / senders).alias("usual_sender_sends"),
        F.when(F.col("days") > 0, errors / sends * 100).alias("usual_error_rate"),
        F.coalesce(F.col("total_sends") * F.col("senders") > F.col("sends") * factor, F.lit(False)).alias("high_volume"),
        F.coalesce(F.col("total_errors") * F.col("sends") > F.col("errors") * F.col("total_sends") * factor,
                   F.lit(False)).alias("high_error_rate"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

SHARED_SOURCE_IPS_SQL = detection_sql(
    "SELECT sender_ip, count(DISTINCT account_key) AS accounts, count(DISTINCT sender) AS senders, "
    "count(*) AS sends, min(event_ts) AS first_seen, max(event_ts) AS last_seen FROM delivery_clean "
    "WHERE sender_ip IS NOT NULL AND sender_ip <> '' GROUP BY sender_ip "
    "HAVING count(DISTINCT account_key) >= 2")

DAILY_DETECTION_TREND_SQL = detection_sql("").rstrip() + _LEDGER_CTES + """
SELECT d.run_date, d.deliveries, d.accounts, d.senders, d.suspicious_high, d.suspicious_medium,
       coalesce(i.new_ips, 0) AS new_ips, coalesce(i.repeated_ips, 0) AS repeated_ips
FROM (SELECT run_date, CAST(sum(total_sends) AS BIGINT) AS deliveries,
             count(DISTINCT account_key) AS accounts, count(*) AS senders,
             count(*) FILTER (WHERE len(reasons) > 0 AND risk_level = 'HIGH') AS suspicious_high,
             count(*) FILTER (WHERE len(reasons) > 0 AND risk_level = 'MEDIUM') AS suspicious_medium
      FROM verdicts GROUP BY run_date) d
LEFT JOIN (SELECT run_date, count(*) FILTER (WHERE is_new) AS new_ips,
                  count(*) FILTER (WHERE NOT is_new) AS repeated_ips FROM split GROUP BY run_date) i
USING (run_date)"""

SENDER_SESSIONS_SQL = detection_sql(f"""
SELECT account_key, sender, min(event_ts) AS session_start,
       max(event_ts) + INTERVAL {SESSION_GAP_SECONDS} SECOND AS session_end, count(*) AS sends,
       count(*) FILTER (WHERE event = 'error') AS errors,
       count(DISTINCT nullif(recipient, '')) AS recipients
FROM (SELECT *, sum(cut) OVER (PARTITION BY account_key, sender ORDER BY event_ts, record_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev)
                                >= {SESSION_GAP_SECONDS * 1_000_000} THEN 1 ELSE 0 END AS cut
            FROM (SELECT *, lag(event_ts) OVER (PARTITION BY account_key, sender
                                                ORDER BY event_ts, record_id) AS prev
                  FROM delivery_clean)))
GROUP BY account_key, sender, session""")


ACCOUNT_DAY_BASELINE_SQL = detection_sql("""
SELECT p.account_key, p.run_date, p.sender, any_value(p.total_sends) AS total_sends,
       any_value(p.error_rate) AS error_rate,
       sum(b.total_sends) / count(DISTINCT b.run_date) AS usual_sends,
       sum(b.total_sends) / count(b.run_date) AS usual_sender_sends,
       sum(b.total_errors) / sum(b.total_sends) * 100 AS usual_error_rate,
       coalesce(any_value(p.total_sends) * count(b.run_date) > 3 * sum(b.total_sends), false) AS high_volume,
       coalesce(any_value(p.total_errors) * sum(b.total_sends)
                > 3 * sum(b.total_errors) * any_value(p.total_sends), false) AS high_error_rate
FROM profile p LEFT JOIN profile b ON b.account_key IS NOT DISTINCT FROM p.account_key
     AND b.run_date BETWEEN p.run_date - 14 AND p.run_date - 1
GROUP BY p.account_key, p.run_date, p.sender""")


def country_jumps_sql() -> str:
    feed_ctes = feed_sql("").strip()[len("WITH "):].rstrip()
    return (detection_sql("").rstrip() + ",\n" + feed_ctes + """
SELECT account_key, run_date, sender, count(*) AS jumps,
       list_sort(list_distinct(flatten(list([before, country_code])))) AS countries, min(event_ts) AS first_jump
FROM (SELECT d.*, g.country_code, lag(g.country_code) OVER w AS before, lag(event_ts) OVER w AS before_ts
      FROM delivery_clean d JOIN geo g ON g.ip = d.sender_ip
      WHERE g.status = 'checked' AND g.country_code <> 'Unknown'
      WINDOW w AS (PARTITION BY account_key, sender ORDER BY event_ts, record_id))
WHERE country_code <> before AND event_ts - before_ts < INTERVAL 60 MINUTE
GROUP BY ALL""")


SENDER_COUNTRY_JUMPS_SQL = country_jumps_sql()


def exposure_sql() -> str:
    """Suspicious senders joined with feed scores: detection and feed statements combined."""
    detection = detection_sql("").rstrip()
    feed_ctes = feed_sql("").strip()[len("WITH "):].rstrip()
    return (detection + ",\n" + feed_ctes + """
SELECT s.account_key, s.run_date, s.sender, s.risk_level, coalesce(e.ips, 0) AS ips,
       coalesce(e.scored_ips, 0) AS scored_ips, e.max_threat_score, e.worst_level,
       coalesce(e.high_ips, 0) AS high_ips
FROM suspicious s LEFT JOIN (
  SELECT i.account_key, i.run_date, i.sender, count(*) AS ips, count(c.threat_score) AS scored_ips,
         max(c.threat_score) AS max_threat_score,
         arg_max(c.risk_level, c.threat_score) AS worst_level,
         count(*) FILTER (WHERE c.risk_level IN ('HIGH', 'CRITICAL')) AS high_ips
  FROM (SELECT DISTINCT account_key, run_date, sender, sender_ip FROM delivery_clean
        WHERE sender_ip IS NOT NULL AND sender_ip <> '') i
  JOIN suspicious USING (account_key, run_date, sender)
  LEFT JOIN scored c ON c.ip = i.sender_ip
  GROUP BY ALL) e USING (account_key, run_date, sender)""")


SENDER_THREAT_EXPOSURE_SQL = exposure_sql()
