"""Sending sessions on the record stream, with exact recipient counts.

Spark's state sums up deliveries per half-hour slot and recipient and releases a slot once the
watermark has passed it, so records may arrive in any order until then. Released slots are chained to
sessions batch by batch. Only sessions that may still go on are carried to the next batch, with one row
per recipient: a busy sender's recipients are never held in one row or one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.functions.text import nonempty
from mailwatch.operators.insights import (SESSION_GAP_SECONDS, SESSION_PARTS, part_totals, session_slot,
                                          sum_sessions, with_session_start)
from mailwatch.sources.files import path_exists
from mailwatch.streaming.carried import CarriedTable

SESSION_SCHEMA = ("account_key string, sender string, session_start timestamp, session_end timestamp, "
                  "sends bigint, errors bigint, recipients bigint")
SESSION = ["account_key", "sender", "session_start"]


def session_parts(clean: DataFrame) -> DataFrame:
    """Deliveries summed up per sender, time slot and recipient, each slot once it is final."""
    slot = F.window("event_ts", f"{SESSION_GAP_SECONDS} seconds").alias("window")
    parts = clean.groupBy("account_key", "sender", slot, nonempty(F.col("recipient")).alias("recipient"))
    return parts.agg(*part_totals()).select(
        "account_key", "sender", session_slot(F.col("window.start")).alias("slot"), "recipient",
        "first", "last", "sends", "errors")


class SessionStore:
    """Final sessions under ``path/final``, one folder per batch, and the parts of those still open."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.final = spark, os.path.join(path, "final")
        self.open = CarriedTable(spark, os.path.join(path, "open"), SESSION_PARTS)

    def take_batch(self, parts: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: write the sessions that released slots have made final.

        All slots up to the newest released one are complete, so a session is final if its silence ends
        by then. In a quiet stream it waits until the next slot of any sender is released.
        """
        parts = parts.persist()
        try:
            newest = parts.agg(F.max("slot")).first()[0]
            if newest is None:
                return
            complete = F.timestamp_seconds(F.lit((newest + 1) * SESSION_GAP_SECONDS))
            placed = with_session_start(parts.unionByName(self.open.before(batch_id))).persist()
            sessions = sum_sessions(placed)
            (sessions.where(F.col("session_end") <= complete)
             .write.mode("overwrite").parquet(os.path.join(self.final, f"batch_id={batch_id}")))
            going_on = sessions.where(F.col("session_end") > complete).select(*SESSION)
            self.open.write(
                placed.join(going_on, SESSION, "left_semi")
                .groupBy("account_key", "sender", session_slot(F.col("session_start")).alias("slot"), "recipient")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                     F.sum("sends").alias("sends"), F.sum("errors").alias("errors")), batch_id)
            placed.unpersist()
        finally:
            parts.unpersist()

    def read(self, ended: bool = False) -> DataFrame:
        """All final sessions. Once the input has ended, those still open are final too."""
        found = self.spark.createDataFrame([], SESSION_SCHEMA)
        if path_exists(self.spark, self.final):
            found = self.spark.read.schema(SESSION_SCHEMA).parquet(self.final).drop("batch_id")
        return found.unionByName(sum_sessions(with_session_start(self.open.before()))) if ended else found
