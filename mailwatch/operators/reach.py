"""How many recipients and source addresses a sender used over any period, from stored day summaries.

A day's summary of a sender is a few kilobytes, however much it sent: the number of deliveries and one
mergeable distinct-count sketch each for recipients and source addresses. Sketches of several days are
merged, so a value that occurs on many days counts once, and no period needs the deliveries again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailwatch.functions.text import nonempty
from mailwatch.operators.detect import SENDER_KEY
from mailwatch.sources.files import write_runs

DAY_SUMMARY = "account_key string, sender string, sends bigint, recipients binary, ips binary, run_date date"
# 2^12 registers: a standard error of 1.6 percent.
SKETCH_BITS = 12


def day_summaries(deliveries: DataFrame) -> DataFrame:
    """One row per account, day and sender with its deliveries and the two sketches."""
    def sketch(name: str):
        return F.hll_sketch_agg(nonempty(F.col(name)), F.lit(SKETCH_BITS))

    return deliveries.groupBy(*SENDER_KEY).agg(
        F.count(F.lit(1)).alias("sends"), sketch("recipient").alias("recipients"), sketch("sender_ip").alias("ips"))


def store_days(deliveries: DataFrame, path: str) -> None:
    """Store the summaries of all days in ``deliveries``, replacing those stored for the same days.

    After late records, pass all deliveries of the days they belong to; other days stay as they are.
    """
    write_runs(day_summaries(deliveries), path, ["run_date"], balance=True)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAY_SUMMARY).parquet(path)


def sender_reach(summaries: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Per sender's day and period length: deliveries, and about how many recipients and addresses.

    A period ends on the row's day, that day included. A sender has one summary a day, so its window
    grows with time and not with its mail.
    """
    def over(days: int):
        last = (Window.partitionBy("account_key", "sender").orderBy(F.unix_date("run_date")).rangeBetween(1 - days, 0))
        return F.struct(F.lit(days).alias("days"), F.sum("sends").over(last).alias("total_sends"),
                        *[F.hll_sketch_estimate(F.hll_union_agg(name).over(last)).alias(f"approx_{name}")
                          for name in ("recipients", "ips")])

    return summaries.select(*SENDER_KEY, F.array(*[over(days) for days in periods]).alias("periods")).select(
        *SENDER_KEY, F.inline("periods"))
