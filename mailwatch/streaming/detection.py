"""Sender profiles, same-second bursts and compromise verdicts on the clean delivery stream.

Streaming aggregation cannot count distinct values, and keeping a set of recipients per sender in
state would put a hot sender's whole day into one state row. Instead each delivery is fanned out to
a few *facets* (the delivery itself, its recipient, its source IP, its send time) and aggregated
twice, both times per one-day event-time window (UTC days):

1. per (account, day, sender, facet, value): how many deliveries, how many errors. This state is
   keyed by the value, so a hot sender's recipients and addresses spread over all partitions, and
   partial aggregation before the shuffle collapses its bursts.
2. per (account, day, sender): sums over the facet rows of the window once it is final. Distinct
   recipients are the recipient facet rows, bulk sends the send-time rows seen more than once.

Both levels keep a window only until the watermark passes its end, then emit it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwatch.functions.text import nonempty, py_round
from mailwatch.operators.detect import DEFAULT_RULES, DetectRules, reasons_column

DAY = "1 day"

DELIVERY, RECIPIENT, SOURCE_IP, SEND_TIME = "delivery", "recipient", "sender_ip", "send_time"
ALL_FACETS = (DELIVERY, RECIPIENT, SOURCE_IP, SEND_TIME)


def _facet(kind: str) -> Column:
    value = F.lit(None).cast("string") if kind == DELIVERY else nonempty(F.col(kind))
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def facet_counts(clean: DataFrame, facets=ALL_FACETS) -> DataFrame:
    """First level: deliveries and errors per (account, day window, sender, facet kind, value).

    Empty and NULL recipients, addresses and send times are no facet, so they count as nothing.
    """
    rows = clean.select("account_key", "sender", "event", "event_ts",
                        F.explode(F.array(*[_facet(k) for k in facets])).alias("f"))
    rows = rows.where((F.col("f.kind") == DELIVERY) | F.col("f.value").isNotNull())
    return (rows.groupBy("account_key", F.window("event_ts", DAY).alias("window"), "sender",
                         F.col("f.kind").alias("kind"), F.col("f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event") == "error").alias("errors")))


def sender_day_totals(facets: DataFrame) -> DataFrame:
    """Second level: one row per (account, day, sender) once its window is final."""
    kind = F.col("kind")
    burst = (kind == SEND_TIME) & (F.col("n") > 1)
    zero = F.lit(0).cast("bigint")
    day = F.window(F.window_time("window"), DAY).alias("window")
    return (facets.groupBy("account_key", day, "sender").agg(
        F.coalesce(F.sum(F.when(kind == DELIVERY, F.col("n"))), zero).alias("total_sends"),
        F.count_if(kind == RECIPIENT).alias("unique_recipients"),
        F.count_if(kind == SOURCE_IP).alias("unique_ips"),
        F.coalesce(F.sum(F.when(kind == DELIVERY, F.col("errors"))), zero).alias("total_errors"),
        F.coalesce(F.sum(F.when(burst, F.col("n"))), zero).alias("bulk_total"),
        F.count_if(burst).alias("bursts"))
        .withColumn("run_date", F.to_date(F.col("window.start"))))


def stream_sender_profile(clean: DataFrame) -> DataFrame:
    """Per account, UTC day and sender: sends, distinct recipients and IPs, errors, error rate."""
    totals = sender_day_totals(facet_counts(clean, (DELIVERY, RECIPIENT, SOURCE_IP)))
    rate = F.col("total_errors") / F.col("total_sends") * F.lit(100.0)
    return totals.select("account_key", "run_date", "sender", "total_sends", "unique_recipients",
                         "unique_ips", "total_errors", py_round(rate, 2).alias("error_rate"))


def stream_bulk_sends(clean: DataFrame) -> DataFrame:
    """Per account, UTC day and sender with bursts: messages at repeated send times, burst count."""
    totals = sender_day_totals(facet_counts(clean, (SEND_TIME,)))
    return (totals.where(F.col("bulk_total") > 0)
            .select("account_key", "run_date", "sender", "bulk_total", "bursts"))


def stream_suspicious_senders(clean: DataFrame, rules: DetectRules = DEFAULT_RULES) -> DataFrame:
    """Senders breaking at least one compromise rule, emitted once per final UTC day window.

    Rules, thresholds, reason texts and levels are the batch ones (``detect.reasons_column``).
    """
    totals = sender_day_totals(facet_counts(clean))
    rate = F.col("total_errors") / F.col("total_sends") * F.lit(100.0)
    verdicts = (totals.withColumn("raw_rate", rate)
                .withColumn("error_rate", py_round(F.col("raw_rate"), 2))
                .withColumn("reasons", reasons_column(rules)))
    level = F.when(F.size("reasons") >= rules.high_reasons, "HIGH").otherwise("MEDIUM")
    return (verdicts.where(F.size("reasons") > 0)
            .select("account_key", "run_date", "sender", "total_sends", "unique_recipients",
                    "unique_ips", "total_errors", "error_rate", "bulk_total", "reasons",
                    level.alias("risk_level")))
