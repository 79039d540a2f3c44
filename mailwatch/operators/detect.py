"""Sender detection: clean deliveries, per-sender profiles, the five compromise rules and their reports.

All operators are ``DataFrame -> DataFrame`` and group by a run key plus ``sender``; the default
run key is ``(account_key, run_date)``. Aggregations are plain ``groupBy``: distinct counts are
rewritten by Catalyst into a two-level aggregation keyed by (group, value), so a sender carrying a
large share of all rows is pre-aggregated map-side and spread over many reducers instead of landing
in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwatch.functions.text import (ADDRESS_PATTERN, SENDER_SUFFIX, first_match, nonempty,
                                      py_fixed, py_fixed_sql, py_round, py_round_sql,
                                      sender_pattern, sql_lit)

RUN_KEY = ("account_key", "run_date")
SENDER_KEY = RUN_KEY + ("sender",)


@dataclass(frozen=True)
class DetectRules:
    """Thresholds of the compromise rules; every rule is a strict 'greater than'."""

    max_sends: int = 20
    max_recipients: int = 15
    max_ips: int = 5
    max_error_rate: float = 30.0
    high_reasons: int = 2


DEFAULT_RULES = DetectRules()


def delivery_clean(records: DataFrame, suffix: str = SENDER_SUFFIX, extra=()) -> DataFrame:
    """Valid, de-duplicated deliveries from the record stream.

    The event is trimmed and lower-cased and must be success or error; the sender is the first
    hosted-account address in the sender text and the recipient the first general address (rows
    without either are dropped); redelivered copies of a record collapse to one row. Filters run
    before the de-duplication shuffle, which is keyed by ``record_id`` and so spreads evenly.
    ``extra`` names further record columns to carry along (copies agree on every column).
    """
    event = F.lower(F.trim(F.col("event")))
    sender = first_match(F.col("sender"), sender_pattern(suffix))
    recipient = first_match(F.col("recipient"), ADDRESS_PATTERN)
    return (records
            .select("record_id", "account_key", event.alias("event"), sender.alias("sender"),
                    "sender_ip", recipient.alias("recipient"), "send_time", "event_ts", "result",
                    *extra)
            .where(F.col("event").isin("success", "error")
                   & F.col("sender").isNotNull() & F.col("recipient").isNotNull())
            .dropDuplicates(["record_id"])
            .select("record_id", "account_key", F.to_date("event_ts").alias("run_date"), "event",
                    "sender", "sender_ip", "recipient", "send_time", "event_ts", "result",
                    *extra))


def _error_rate_raw() -> Column:
    return F.col("total_errors") / F.col("total_sends") * F.lit(100.0)


def sender_profile(deliveries: DataFrame, run_key=RUN_KEY, keep_raw_rate: bool = False) -> DataFrame:
    """Per run and sender: sends, distinct recipients, distinct source IPs, errors, error rate.

    '' and NULL are not counted as recipients or IPs; the rate is rounded to 2 decimals, ties to
    even on the binary value.
    """
    keys = list(run_key) + ["sender"]
    profile = (deliveries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sends"),
        F.count_distinct(nonempty(F.col("recipient"))).alias("unique_recipients"),
        F.count_distinct(nonempty(F.col("sender_ip"))).alias("unique_ips"),
        F.count_if(F.col("event") == "error").alias("total_errors"))
        .withColumn("raw_rate", _error_rate_raw())
        .withColumn("error_rate", py_round(F.col("raw_rate"), 2)))
    return profile if keep_raw_rate else profile.drop("raw_rate")


def sender_ips(deliveries: DataFrame, run_key=RUN_KEY) -> DataFrame:
    """Distinct non-empty source IPs of each sender per run, with the deliveries from each."""
    keys = list(run_key) + ["sender", "sender_ip"]
    return (deliveries.where(F.col("sender_ip").isNotNull() & (F.col("sender_ip") != ""))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("sends")))


def error_messages(deliveries: DataFrame, run_key=RUN_KEY) -> DataFrame:
    """Distinct non-empty replies of each sender's failed deliveries per run, with counts."""
    keys = list(run_key) + ["sender", F.col("result").alias("message")]
    return (deliveries.where((F.col("event") == "error") & F.col("result").isNotNull()
                             & (F.col("result") != ""))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("times")))


def bulk_sends(deliveries: DataFrame, run_key=RUN_KEY) -> DataFrame:
    """Send times (exact text) at which one sender sent more than one message in a run."""
    keys = list(run_key) + ["sender", "send_time"]
    return (deliveries.where(F.col("send_time").isNotNull() & (F.col("send_time") != ""))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("sends"))
            .where(F.col("sends") > 1))


def bulk_totals(bulk: DataFrame, run_key=RUN_KEY) -> DataFrame:
    """Per run and sender: messages at repeated send times (bulk_total) and how many such times."""
    keys = list(run_key) + ["sender"]
    return bulk.groupBy(*keys).agg(F.sum("sends").alias("bulk_total"),
                                   F.count(F.lit(1)).alias("bursts"))


def reasons_column(rules: DetectRules = DEFAULT_RULES) -> Column:
    """The rule texts, in rule order, of the rules a profile row breaks."""
    def text(*parts):
        return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])

    return F.array_compact(F.array(
        F.when(F.col("total_sends") > rules.max_sends,
               text("High volume: ", F.col("total_sends").cast("string"), " sends")),
        F.when(F.col("unique_recipients") > rules.max_recipients,
               text("Multiple recipients: ", F.col("unique_recipients").cast("string"), " unique")),
        F.when(F.col("unique_ips") > rules.max_ips,
               text("Multiple sender IPs: ", F.col("unique_ips").cast("string"), " unique")),
        F.when(F.col("bulk_total") > 0,
               text("Bulk sends detected: ", F.col("bulk_total").cast("string"),
                    " emails at same timestamps")),
        F.when(F.col("raw_rate") > F.lit(float(rules.max_error_rate)),
               text("High error rate: ", py_fixed(F.col("raw_rate"), 1), "%")),
    ))


def sender_totals(deliveries: DataFrame, run_key=RUN_KEY) -> DataFrame:
    """Per run and sender, in one pass: sends, distinct recipients and IPs, errors, bulk totals.

    Each delivery fans out to facets (itself, its recipient, its source IP, its send time; empty
    values are no facet) and is counted per (run, sender, facet, value), then summed per sender:
    distinct recipients and IPs are the facet rows, ``bulk_total`` and ``bursts`` come from the
    send-time rows counted more than once. Two hash aggregations replace a distinct-count
    expansion, a separate burst aggregation and the join between them; the first level is keyed
    by value, so a hot sender's recipients and addresses spread over all reducers, and partial
    aggregation collapses its deliveries map-side.
    """
    keys = list(run_key) + ["sender"]

    def facet(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    facets = F.array(facet("delivery", F.lit(None).cast("string")),
                     facet("recipient", nonempty(F.col("recipient"))),
                     facet("sender_ip", nonempty(F.col("sender_ip"))),
                     facet("send_time", nonempty(F.col("send_time"))))
    counted = (deliveries.select(*keys, "event", F.explode(facets).alias("f"))
               .where((F.col("f.kind") == "delivery") | F.col("f.value").isNotNull())
               .groupBy(*keys, F.col("f.kind").alias("kind"), F.col("f.value").alias("value"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("event") == "error").alias("errors")))
    kind = F.col("kind")
    burst = (kind == "send_time") & (F.col("n") > 1)
    zero = F.lit(0).cast("bigint")
    return counted.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(kind == "delivery", F.col("n"))), zero).alias("total_sends"),
        F.count_if(kind == "recipient").alias("unique_recipients"),
        F.count_if(kind == "sender_ip").alias("unique_ips"),
        F.coalesce(F.sum(F.when(kind == "delivery", F.col("errors"))), zero).alias("total_errors"),
        F.coalesce(F.sum(F.when(burst, F.col("n"))), zero).alias("bulk_total"),
        F.count_if(burst).alias("bursts"))


def sender_verdicts(deliveries: DataFrame, run_key=RUN_KEY,
                    rules: DetectRules = DEFAULT_RULES) -> DataFrame:
    """Every sender of every run with its profile, bulk total, broken rules and level.

    Senders with no reason are kept (``reasons`` empty) so run summaries can count them.
    """
    totals = (sender_totals(deliveries, run_key).drop("bursts")
              .withColumn("raw_rate", _error_rate_raw())
              .withColumn("error_rate", py_round(F.col("raw_rate"), 2))
              .withColumn("reasons", reasons_column(rules)))
    level = F.when(F.size("reasons") >= rules.high_reasons, "HIGH").otherwise("MEDIUM")
    keys = list(run_key) + ["sender"]
    return totals.withColumn("risk_level", level).select(
        *keys, "total_sends", "unique_recipients", "unique_ips", "total_errors", "error_rate",
        "bulk_total", "reasons", "risk_level")


SUSPICIOUS_COLUMNS = ["total_sends", "unique_recipients", "unique_ips", "total_errors",
                      "error_rate", "bulk_total", "reasons", "risk_level"]


def suspicious_senders(deliveries: DataFrame, run_key=RUN_KEY,
                       rules: DetectRules = DEFAULT_RULES) -> DataFrame:
    """Senders that break at least one compromise rule, with reasons and risk level."""
    keys = list(run_key) + ["sender"]
    return (sender_verdicts(deliveries, run_key, rules).where(F.size("reasons") > 0)
            .select(*keys, *SUSPICIOUS_COLUMNS))


def detect_summary(deliveries: DataFrame, rules: DetectRules = DEFAULT_RULES) -> DataFrame:
    """Per account and day: deliveries analysed, senders, suspicious senders, HIGH ones."""
    verdicts = sender_verdicts(deliveries, RUN_KEY, rules)
    flagged = F.size("reasons") > 0
    return verdicts.groupBy(*RUN_KEY).agg(
        F.sum("total_sends").alias("records"),
        F.count(F.lit(1)).alias("senders"),
        F.count_if(flagged).alias("suspicious"),
        F.count_if(flagged & (F.col("risk_level") == "HIGH")).alias("high"))


def suspicious_ranked(suspicious: DataFrame) -> DataFrame:
    """Rank of each suspicious sender within its account and day by volume, then address."""
    w = Window.partitionBy(*RUN_KEY).orderBy(F.col("total_sends").desc(), F.col("sender").asc())
    return suspicious.select(*RUN_KEY, "sender", F.row_number().over(w).alias("rank"),
                             "total_sends", "risk_level")


def bulk_top5(suspicious: DataFrame, bulk: DataFrame, top: int = 5) -> DataFrame:
    """The busiest repeated send times of each suspicious sender, and how many more it has."""
    keys = list(SENDER_KEY)
    flagged = suspicious.where(F.col("bulk_total") > 0).select(*keys)
    rows = bulk.join(flagged, keys, "left_semi")
    order = Window.partitionBy(*keys).orderBy(F.col("sends").desc(), F.col("send_time").asc())
    whole = Window.partitionBy(*keys)
    return (rows.select(*keys, F.row_number().over(order).alias("pos"), "send_time", "sends",
                        F.greatest(F.count(F.lit(1)).over(whole) - top, F.lit(0)).alias("more"))
            .where(F.col("pos") <= top))


def errors_top5(suspicious: DataFrame, messages: DataFrame, top: int = 5) -> DataFrame:
    """The first distinct error replies (by code point) of each suspicious sender, plus the rest."""
    keys = list(SENDER_KEY)
    rows = messages.join(suspicious.select(*keys), keys, "left_semi")
    order = Window.partitionBy(*keys).orderBy(F.col("message").asc())
    whole = Window.partitionBy(*keys)
    return (rows.select(*keys, F.row_number().over(order).alias("pos"), "message",
                        F.greatest(F.count(F.lit(1)).over(whole) - top, F.lit(0)).alias("more"))
            .where(F.col("pos") <= top))


def suspect_ip_list(suspicious: DataFrame, ips: DataFrame) -> DataFrame:
    """Source IPs of all suspicious senders of all accounts: the input of the IP ledger."""
    keys = list(SENDER_KEY)
    return (ips.join(suspicious.select(*keys), keys, "left_semi")
            .select("run_date", "account_key", "sender", "sender_ip"))


def first_account_ips(deliveries: DataFrame, suspicious: DataFrame, ips: DataFrame) -> DataFrame:
    """IPs of only the first suspicious sender of each account and day (by its earliest delivery)."""
    keys = list(SENDER_KEY)
    first_seen = (deliveries.join(suspicious.select(*keys), keys, "left_semi")
                  .groupBy(*keys).agg(F.min(F.struct("event_ts", "record_id")).alias("first")))
    w = Window.partitionBy(*RUN_KEY).orderBy("first")
    first = (first_seen.withColumn("n", F.row_number().over(w)).where(F.col("n") == 1)
             .select(*keys))
    return ips.join(first, keys, "inner").select("account_key", "run_date", "sender", "sender_ip")


# ---------------------------------------------------------------------------------------------
# The same queries in SQL, for DuckDB over the landed tables registered as views.

def delivery_clean_cte(suffix: str = SENDER_SUFFIX) -> str:
    return f"""delivery_clean AS (
  SELECT record_id, account_key, CAST(timezone('UTC', event_ts) AS DATE) AS run_date, ev AS event,
         s AS sender, sender_ip, r AS recipient, send_time, event_ts, result, ingest_ts
  FROM (SELECT *, lower(trim(event)) AS ev,
               nullif(regexp_extract(sender, {sql_lit(sender_pattern(suffix))}, 0), '') AS s,
               nullif(regexp_extract(recipient, {sql_lit(ADDRESS_PATTERN)}, 0), '') AS r,
               row_number() OVER (PARTITION BY record_id) AS copy_no
        FROM delivery_records)
  WHERE copy_no = 1 AND ev IN ('success', 'error') AND s IS NOT NULL AND r IS NOT NULL)"""


def _verdict_ctes(source: str = "delivery_clean", run_key=RUN_KEY) -> str:
    keys = ", ".join(list(run_key) + ["sender"])
    reasons = ", ".join([
        "CASE WHEN total_sends > 20 THEN 'High volume: ' || total_sends || ' sends' END",
        "CASE WHEN unique_recipients > 15 THEN 'Multiple recipients: ' || unique_recipients || ' unique' END",
        "CASE WHEN unique_ips > 5 THEN 'Multiple sender IPs: ' || unique_ips || ' unique' END",
        "CASE WHEN bulk_total > 0 THEN 'Bulk sends detected: ' || bulk_total || ' emails at same timestamps' END",
        f"CASE WHEN raw_rate > 30.0 THEN 'High error rate: ' || {py_fixed_sql('raw_rate', 1)} || '%' END",
    ])
    return f"""profile AS (
  SELECT *, {py_round_sql('raw_rate', 2)} AS error_rate FROM (
    SELECT {keys}, count(*) AS total_sends,
           count(DISTINCT nullif(recipient, '')) AS unique_recipients,
           count(DISTINCT nullif(sender_ip, '')) AS unique_ips,
           count(*) FILTER (WHERE event = 'error') AS total_errors,
           count(*) FILTER (WHERE event = 'error') / count(*) * 100.0 AS raw_rate
    FROM {source} GROUP BY {keys})),
bulk AS (
  SELECT {keys}, send_time, count(*) AS sends FROM {source}
  WHERE send_time IS NOT NULL AND send_time <> ''
  GROUP BY {keys}, send_time HAVING count(*) > 1),
bulk_total AS (SELECT {keys}, CAST(sum(sends) AS BIGINT) AS bulk_total, count(*) AS bursts
               FROM bulk GROUP BY {keys}),
verdicts AS (
  SELECT *, CASE WHEN len(reasons) >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level FROM (
    SELECT p.*, coalesce(b.bulk_total, 0) AS bulk_total,
           list_filter([{reasons}], lambda x: x IS NOT NULL) AS reasons
    FROM profile p LEFT JOIN bulk_total b USING ({keys}))),
suspicious AS (SELECT * FROM verdicts WHERE len(reasons) > 0)"""


def detection_sql(select: str, suffix: str = SENDER_SUFFIX) -> str:
    return f"WITH {delivery_clean_cte(suffix)},\n{_verdict_ctes()}\n{select}"


DELIVERY_CLEAN_SQL = detection_sql(
    "SELECT record_id, account_key, run_date, event, sender, sender_ip, recipient, send_time, "
    "event_ts, result FROM delivery_clean")

SENDER_PROFILE_SQL = detection_sql(
    "SELECT account_key, run_date, sender, total_sends, unique_recipients, unique_ips, "
    "total_errors, error_rate FROM profile")

SENDER_IPS_SQL = detection_sql(
    "SELECT account_key, run_date, sender, sender_ip, count(*) AS sends FROM delivery_clean "
    "WHERE sender_ip IS NOT NULL AND sender_ip <> '' GROUP BY ALL")

ERROR_MESSAGES_SQL = detection_sql(
    "SELECT account_key, run_date, sender, result AS message, count(*) AS times "
    "FROM delivery_clean WHERE event = 'error' AND result IS NOT NULL AND result <> '' GROUP BY ALL")

BULK_SENDS_SQL = detection_sql(
    "SELECT account_key, run_date, sender, send_time, sends FROM bulk")

SUSPICIOUS_SENDERS_SQL = detection_sql(
    "SELECT account_key, run_date, sender, total_sends, unique_recipients, unique_ips, "
    "total_errors, error_rate, bulk_total, reasons, risk_level FROM suspicious")

DETECT_SUMMARY_SQL = detection_sql(
    "SELECT account_key, run_date, CAST(sum(total_sends) AS BIGINT) AS records, "
    "count(*) AS senders, count(*) FILTER (WHERE len(reasons) > 0) AS suspicious, "
    "count(*) FILTER (WHERE len(reasons) >= 2) AS high FROM verdicts GROUP BY ALL")

SUSPICIOUS_RANKED_SQL = detection_sql(
    "SELECT account_key, run_date, sender, CAST(row_number() OVER (PARTITION BY account_key, "
    "run_date ORDER BY total_sends DESC, sender) AS INTEGER) AS rank, total_sends, risk_level "
    "FROM suspicious")

BULK_TOP5_SQL = detection_sql(
    "SELECT * FROM (SELECT b.account_key, b.run_date, b.sender, CAST(row_number() OVER ("
    "PARTITION BY b.account_key, b.run_date, b.sender ORDER BY b.sends DESC, b.send_time) AS "
    "INTEGER) AS pos, b.send_time, b.sends, greatest(count(*) OVER (PARTITION BY b.account_key, "
    "b.run_date, b.sender) - 5, 0) AS more FROM bulk b JOIN suspicious s USING (account_key, "
    "run_date, sender) WHERE s.bulk_total > 0) WHERE pos <= 5")

ERRORS_TOP5_SQL = detection_sql(
    "SELECT * FROM (SELECT m.account_key, m.run_date, m.sender, CAST(row_number() OVER ("
    "PARTITION BY m.account_key, m.run_date, m.sender ORDER BY m.message) AS INTEGER) AS pos, "
    "m.message, greatest(count(*) OVER (PARTITION BY m.account_key, m.run_date, m.sender) - 5, 0) "
    "AS more FROM (SELECT DISTINCT account_key, run_date, sender, result AS message FROM "
    "delivery_clean WHERE event = 'error' AND result IS NOT NULL AND result <> '') m "
    "JOIN suspicious s USING (account_key, run_date, sender)) WHERE pos <= 5")

SUSPECT_IP_LIST_SQL = detection_sql(
    "SELECT DISTINCT d.run_date, d.account_key, d.sender, d.sender_ip FROM delivery_clean d "
    "JOIN suspicious s USING (account_key, run_date, sender) "
    "WHERE d.sender_ip IS NOT NULL AND d.sender_ip <> ''")

FIRST_ACCOUNT_IPS_SQL = detection_sql(
    "SELECT DISTINCT d.account_key, d.run_date, d.sender, d.sender_ip FROM delivery_clean d JOIN ("
    "SELECT account_key, run_date, sender FROM (SELECT account_key, run_date, sender, row_number() "
    "OVER (PARTITION BY account_key, run_date ORDER BY first_ts, first_id) AS n FROM (SELECT "
    "d.account_key, d.run_date, d.sender, min(d.event_ts) AS first_ts, arg_min(d.record_id, "
    "(d.event_ts, d.record_id)) AS first_id FROM delivery_clean d JOIN suspicious s USING "
    "(account_key, run_date, sender) GROUP BY ALL)) WHERE n = 1) f USING (account_key, run_date, "
    "sender) WHERE d.sender_ip IS NOT NULL AND d.sender_ip <> ''")
