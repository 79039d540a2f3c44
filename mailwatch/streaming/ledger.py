"""Source addresses on the record stream: first sightings of unknown IPs and ledger upkeep.

The ledger of earlier runs is a static table the stream is anti-joined with. Sightings are kept per
(UTC day window, ip, sender), so state lives only until the watermark passes the day; the final,
whole-history view of an address is a batch roll-up of those sightings.

Ledger upkeep appends, per micro-batch, the addresses of that batch that are not yet in the ledger,
to its own ``batch_id=N`` folder. The landed ledger is only ever read; a replayed batch rewrites its
own folder with the same rows (it reads only earlier batches), so a retry changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.sources.files import done_folders, mark_done, path_exists

DAY = "1 day"


def _with_ip(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("sender_ip").isNotNull() & (F.col("sender_ip") != ""))


def new_ip_sightings(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per UTC day window, unknown address and sender: the earliest (event_ts, record_id)."""
    fresh = _with_ip(clean).join(ledger.select(F.col("ip").alias("sender_ip")), "sender_ip",
                                 "left_anti")
    return (fresh.groupBy(F.window("event_ts", DAY).alias("window"),
                          F.col("sender_ip").alias("ip"), "sender")
            .agg(F.min(F.struct("event_ts", "record_id")).alias("first")))


def first_sightings(sightings: DataFrame) -> DataFrame:
    """One row per address: first time seen, the record that showed it, distinct senders.

    Ties on the first time go to the smallest record id (the struct order).
    """
    return (sightings.groupBy("ip")
            .agg(F.min("first").alias("first"), F.count_distinct("sender").alias("senders"))
            .select("ip", F.col("first.event_ts").alias("first_seen"),
                    F.col("first.record_id").alias("first_record"), "senders"))


LEDGER_VERSION = "ip string, first_run date, known_count bigint, first_seen timestamp, added_on date"
APPENDED = "ip string, first_seen timestamp, added_on date, batch_id bigint"


class StreamLedger:
    """The landed ledger plus the addresses the stream appended, one folder per micro-batch.

    ``compact`` folds landed rows and appends into one new version of the whole ledger, in a folder beside
    the one in use. The folder's name holds the last batch in it, and readers take the newest complete one:
    a stopped compaction leaves the old version in force. Appends of later batches are read on top,
    folded ones never again. Old versions and folded appends may be deleted.
    """

    def __init__(self, spark: SparkSession, landed: DataFrame, path: str):
        self.spark, self.landed, self.path = spark, landed, path
        self.versions = path.rstrip("/") + "_versions"

    def _version(self) -> tuple[DataFrame, int]:
        """The version in force, and the last batch folded into it (-1: the landed ledger itself).

        Only addresses that the stream has added have a ``first_seen`` time.
        """
        complete = done_folders(self.spark, self.versions)
        if complete:
            folder = os.path.join(self.versions, complete[-1])
            return self.spark.read.schema(LEDGER_VERSION).parquet(folder), int(complete[-1].split("-")[0])
        return self.landed.select("ip", "first_run", F.col("known_count").cast("bigint").alias("known_count"),
                                  F.lit(None).cast("timestamp").alias("first_seen"),
                                  F.lit(None).cast("date").alias("added_on")), -1

    def _appended(self, after: int) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], APPENDED)
        return self.spark.read.schema(APPENDED).parquet(self.path).where(F.col("batch_id") > after)

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: append this batch's unknown addresses under ``batch_id``.

        An address already appended by an earlier batch is written again only when this batch saw
        it earlier in event time (a late record), so the ledger's first day stays the first one.
        Without an ``ingest_ts`` in the batch, the day on which an address was added stays unknown.
        """
        version, folded = self._version()
        if batch_id <= folded:  # the batch runs again after its appends were folded
            return
        arrived = F.to_date(F.min("ingest_ts")) if "ingest_ts" in batch.columns else F.lit(None).cast("date")
        seen = (_with_ip(batch).groupBy(F.col("sender_ip").alias("ip"))
                .agg(F.min("event_ts").alias("first_seen"), arrived.alias("added_on")).persist())
        try:
            earlier = self._appended(folded).where(F.col("batch_id") < batch_id)
            known = version.select("ip", "first_seen").unionByName(earlier.select("ip", "first_seen"))
            # The ledger is only scanned for the batch's few addresses, not shuffled.
            known = known.join(seen.select("ip"), "ip", "left_semi").select(
                F.col("ip").alias("known_ip"), F.col("first_seen").alias("known_seen"))
            holds = F.coalesce(F.col("known_seen") <= F.col("first_seen"), F.lit(True))
            unknown = seen.join(known, (F.col("ip") == F.col("known_ip")) & holds, "left_anti")
            (unknown.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(self.path))
        finally:
            seen.unpersist()

    def _merged(self, version: DataFrame, appended: DataFrame) -> DataFrame:
        """``version`` with the appended addresses, each once; most rows pass without a shuffle."""
        touched = appended.select("ip").distinct()
        again = version.join(touched, "ip", "left_semi").select("ip", "first_seen", "added_on")
        added = (again.unionByName(appended.select("ip", "first_seen", "added_on")).groupBy("ip")
                 .agg(F.min("first_seen").alias("first_seen"), F.min("added_on").alias("added_on")))
        return version.join(touched, "ip", "left_anti").unionByName(
            added.select("ip", F.to_date("first_seen").alias("first_run"), F.lit(None).cast("bigint").alias("known_count"),
                         "first_seen", "added_on"))

    def compact(self) -> None:
        """Fold everything appended so far into a new version of the ledger.

        Batches may go on appending meanwhile. Without new appends there is nothing to do.
        """
        version, folded = self._version()
        appended = self._appended(folded)
        last = appended.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        folder = os.path.join(self.versions, f"{last:020d}-{uuid.uuid4().hex}")
        self._merged(version, appended.where(F.col("batch_id") <= last)).write.parquet(folder)
        mark_done(self.spark, folder)

    def current(self) -> DataFrame:
        """The current ledger, one row per address; ``added_on`` is NULL for landed ones."""
        version, folded = self._version()
        return self._merged(version, self._appended(folded)).select("ip", "first_run", "known_count", "added_on")

    def read(self) -> DataFrame:
        """The current ledger with the columns of the landed one."""
        return self.current().drop("added_on")
