"""Streaming jobs with their sinks and checkpoints, and a way to run them until the input is drained.

Every job writes to a folder of its own with its checkpoint beside it (``<out>/_checkpoint``), under
the shared folder named by ``spark.checkpoint.dir``. File sinks commit each micro-batch atomically in
their metadata log, so a job stopped at any point and started again with the same folder resumes
after the last committed batch: nothing is lost and nothing is written twice. Reading a sink folder
back with ``spark.read`` sees exactly the committed batches.

A job's trigger is either continuous micro-batches (``every="1 minute"``) or ``available_now``: take
everything landed so far, in bounded batches, then stop; the latter is how backfills and scheduled
catch-up runs are made.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from mailwatch.operators.feeds import DEFAULT_WEIGHTS
from mailwatch.streaming import alerts, detection, ledger, sessions
from mailwatch.streaming.records import CLEAN_COLUMNS, clean_record_stream, read_record_stream

PROGRESS_SCHEMA = ("query string, batch_id bigint, input_rows bigint, dropped_late bigint, "
                   "state_rows bigint, watermark string")


def checkpoint_of(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")


def progress_of(out_dir: str) -> str:
    return os.path.join(out_dir, "_progress")


class BatchLog(StreamingQueryListener):
    """Writes a row for every batch of one query to ``path``, as the batches end.

    The rows hold the batch's input and how much of it the watermark dropped as late.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path
        self.run_id, self.error = None, None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if self.run_id is None and event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.runId != self.run_id:
            return
        row = (p.name, p.batchId, p.numInputRows, sum(op.numRowsDroppedByWatermark for op in p.stateOperators),
               sum(op.numRowsTotal for op in p.stateOperators), (p.eventTime or {}).get("watermark"))
        try:
            self.spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        except Exception as error:  # Spark drops what a listener raises; whoever waits for the log gets it
            self.error = error

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def close(self) -> None:
        """Wait until the last batch is written, then stop listening."""
        self.ended.wait()
        self.spark.streams.removeListener(self)
        if self.error is not None:
            raise self.error


# State lies on the tasks' disks with a bounded part in memory, as days of records can exceed the executors' heaps.
# A batch saves only what it changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use ``STATE_CONF``, except for what the session sets itself.

    A restarted stream keeps the kind of state it began with.
    """
    chosen = {key: value for key, value in STATE_CONF.items() if spark.conf.get(key, None) is None}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


@contextmanager
def state_partitions(spark: SparkSession, per_core: int = 2) -> Iterator[None]:
    """Streams started inside keep their state in ``per_core`` partitions a core, or fewer if shuffles have fewer.

    In every batch each partition of the state commits files of its own, however few rows it holds, and
    reports to the driver with an entry for every other partition. So a state as wide as large batch shuffles
    would cost more than the records. A restarted stream keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    shuffles = spark.conf.get(key)
    spark.conf.set(key, str(min(int(shuffles), per_core * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, shuffles)


def start(stream: DataFrame, out_dir: str, name: str, every: str | None = None,
          output_mode: str = "append",
          for_each_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start ``stream`` into a Parquet sink at ``out_dir/data`` (or a batch function).

    Its batches are logged to ``out_dir/_progress``, whatever the trigger.
    """
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_of(out_dir)))
    writer = (writer.trigger(processingTime=every) if every
              else writer.trigger(availableNow=True))
    log = BatchLog(stream.sparkSession, name, progress_of(out_dir))
    stream.sparkSession.streams.addListener(log)
    try:
        with state_on_disk(stream.sparkSession), state_partitions(stream.sparkSession):
            if for_each_batch is not None:
                query = writer.foreachBatch(for_each_batch).start()
            else:
                query = writer.format("parquet").start(os.path.join(out_dir, "data"))
    except Exception:
        stream.sparkSession.streams.removeListener(log)
        raise
    query.batch_log = log
    return query


def drain(spark: SparkSession, query: StreamingQuery, out_dir: str) -> DataFrame:
    """Wait for an ``available_now`` run to finish; returns the log of all its batches.

    Raises the query's error if it failed.
    """
    query.awaitTermination()
    query.batch_log.close()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_of(out_dir))


def read_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "data"))


# --------------------------------------------------------------------------------- the jobs

def ingest_records(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 8,
                   every: str | None = None) -> StreamingQuery:
    """Clean deliveries from the record stream, each record once."""
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(clean.select(*CLEAN_COLUMNS), out_dir, "records_ingest", every)


def profile_senders(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 8,
                    every: str | None = None) -> StreamingQuery:
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(detection.stream_sender_profile(clean), out_dir, "sender_profile", every)


def find_bulk_sends(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 8,
                    every: str | None = None) -> StreamingQuery:
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(detection.stream_bulk_sends(clean), out_dir, "bulk_sends", every)


def flag_senders(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 8,
                 every: str | None = None) -> StreamingQuery:
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(detection.stream_suspicious_senders(clean), out_dir, "suspicious_senders", every)


def watch_new_ips(spark: SparkSession, landing: str, known: DataFrame, out_dir: str,
                  files_per_batch: int = 8, every: str | None = None) -> StreamingQuery:
    """Sightings of addresses not in the ``known`` ledger; roll up with ``new_ips``."""
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(ledger.new_ip_sightings(clean, known), out_dir, "new_ips", every)


def new_ips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first sighting of every unknown address written so far by ``watch_new_ips``."""
    return ledger.first_sightings(read_sink(spark, out_dir))


def keep_ledger(spark: SparkSession, landing: str, landed: DataFrame, out_dir: str,
                files_per_batch: int = 8, every: str | None = None, compact_every: int | None = None
                ) -> tuple[StreamingQuery, ledger.StreamLedger]:
    """Append each micro-batch's unknown addresses to the ledger kept under ``out_dir``.

    With ``compact_every``, the appends are folded into a new ledger version after every so many batches.
    """
    store = ledger.StreamLedger(spark, landed, os.path.join(out_dir, "appended"))

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    query = start(clean.select("sender_ip", "event_ts", "ingest_ts"), out_dir, "ledger_upkeep", every,
                  for_each_batch=take_batch)
    return query, store


def track_sessions(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 8,
                   every: str | None = None) -> tuple[StreamingQuery, sessions.SessionStore]:
    """Sending sessions of every sender, each written once it is final."""
    store = sessions.SessionStore(spark, os.path.join(out_dir, "sessions"))
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    return start(sessions.session_parts(clean), out_dir, "sender_sessions", every,
                 for_each_batch=store.take_batch), store


def watch_bad_ips(spark: SparkSession, landing: str, scores: DataFrame, out_dir: str,
                  threshold: float = DEFAULT_WEIGHTS.high, files_per_batch: int = 8, every: str | None = None
                  ) -> tuple[StreamingQuery, alerts.BadIpAlerts]:
    """Alert when an account sends from an address whose threat score reaches ``threshold``.

    The watch list is taken from ``scores`` when the job starts; start it again to renew the list.
    """
    path = os.path.join(out_dir, "watched", uuid.uuid4().hex)
    scores.where(F.col("threat_score") >= threshold).select("ip", "threat_score", "risk_level").write.parquet(path)
    store = alerts.BadIpAlerts(spark, spark.read.parquet(path), out_dir)
    clean = clean_record_stream(read_record_stream(spark, landing, files_per_batch))
    query = start(clean.select("account_key", "sender", "sender_ip", "event_ts"), out_dir, "bad_ip_alerts", every,
                  for_each_batch=store.take_batch)
    return query, store


def late_rows(progress: DataFrame) -> DataFrame:
    """Rows dropped as late, summed over the logged batches of each query."""
    return progress.groupBy("query").agg(F.sum("dropped_late").alias("dropped_late"),
                                         F.sum("input_rows").alias("input_rows"))
