"""IP ledger jobs: the set-based answers and the day-by-day ledger stage with stored state.

The stage keeps its state as append-only, day-partitioned Parquet folders under one root:

* ``seed/``                 the ledger as it was before the first processed day
* ``inputs/run_date=D/``    R(D): the day's suspicious-sender IPs with their (account, sender) pairs
* ``days/run_date=D/``      one row per IP of R(D): ``is_new`` and, for repeats, ``occurrences``;
                          and one row without an IP, whose ``basis`` says what the day was worked out from

A day's folder is written by one job, whose ``_SUCCESS`` commits it. The day's new-IP list is its
``is_new`` rows (the folder exists even when there are none), the master list is the seed plus every
``is_new`` row, and a counter is the seed counter plus the occurrences of its repeats: an upsert
without rewriting any table. A day's ``basis`` is a digest of R(D) and of the basis of the day
before. If records land late for any day, processed or not, the basis of that day and of all later
ones no longer fits, and they are processed again, so the state is always that of a fresh run.
Everything else is left as it is: a rerun without new records does nothing, and a stopped run resumes
where it was. Processing D reads only days before D, so no folder is overwritten while it is read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.operators import detect, ledger
from mailwatch.plans.detection import clean_deliveries
from mailwatch.session import work_dir
from mailwatch.sources.files import write_runs
from mailwatch.sources.tables import DELIVERY_RECORDS, read_ledger, read_table
from mailwatch.streaming.ledger import StreamLedger


def suspect_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_deliveries(spark, tables_dir)
    return detect.suspect_ip_list(detect.suspicious_senders(clean), detect.sender_ips(clean))


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_split(suspect_list(spark, tables_dir),
                               read_ledger(spark, tables_dir))


def ip_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day, suspicious-sender IPs never seen before that day."""
    return ledger.ip_new(split(spark, tables_dir))


def ip_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day, suspicious-sender IPs already in the master list."""
    return ledger.ip_repeated(split(spark, tables_dir))


def ip_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day, occurrences of each repeated IP in that day's lists plus the master list."""
    return ledger.ip_occurrences(split(spark, tables_dir))


def ip_known_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-IP counters after all run days."""
    return ledger.ip_known_counts(split(spark, tables_dir), read_ledger(spark, tables_dir))


def ip_master_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master IP list after all run days, with the day each IP entered it."""
    return ledger.ip_master_after(split(spark, tables_dir), read_ledger(spark, tables_dir))


class LedgerStore:
    """Day-partitioned ledger state under ``root`` (see the module docstring)."""

    DAY_SCHEMA = "ip string, is_new boolean, occurrences bigint, basis string, run_date date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: str, day: dt.date | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if day is None else os.path.join(base, f"run_date={day.isoformat()}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _read(self, table: str, schema: str) -> DataFrame:
        path = self._path(table)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def seed(self, ledger_table: DataFrame) -> None:
        """Store the starting ledger once; later calls keep the stored seed."""
        if not self._exists(os.path.join(self._path("seed"), "_SUCCESS")):
            (ledger_table.select("ip", "first_run", "known_count")
             .write.mode("overwrite").parquet(self._path("seed")))

    def bases(self) -> dict[dt.date, str]:
        """What each finished day was worked out from; one small row per day."""
        rows = self._read("days", self.DAY_SCHEMA).where(F.col("ip").isNull()).select("run_date", "basis").collect()
        return {r.run_date: r.basis for r in rows if self._exists(os.path.join(self._path("days", r.run_date), "_SUCCESS"))}

    def days(self) -> DataFrame:
        return self._read("days", self.DAY_SCHEMA).where(F.col("ip").isNotNull()).drop("basis")

    def master_before(self, day: dt.date) -> DataFrame:
        seed = self.spark.read.parquet(self._path("seed")).select("ip")
        appended = self.days().where((F.col("run_date") < F.lit(day)) & F.col("is_new"))
        return seed.unionByName(appended.select("ip"))

    def process_day(self, day: dt.date, day_ips: DataFrame, basis: str) -> None:
        """One run day in one job: ``day_ips`` is (ip, pairs) of R(day)."""
        seen = self.master_before(day).select("ip", F.lit(True).alias("seen"))
        tagged = (day_ips.join(seen, "ip", "left")
                  .select("ip", F.col("seen").isNull().alias("is_new"),
                          F.when(F.col("seen").isNotNull(), F.col("pairs") + 1).alias("occurrences")))
        mark = self.spark.range(1).select(F.lit(basis).alias("basis"))
        (tagged.unionByName(mark, allowMissingColumns=True).write.mode("overwrite")
         .parquet(self._path("days", day)))

    def new_ips(self) -> DataFrame:
        """Every processed day's new-IP list."""
        return self.days().where("is_new").select("run_date", "ip")

    def state(self) -> DataFrame:
        """Master list with first run, counter and number of repeat days."""
        seed = self.spark.read.parquet(self._path("seed"))
        days = self.days()
        master = (seed.select("ip", "first_run")
                  .unionByName(days.where("is_new")
                               .select("ip", F.col("run_date").alias("first_run"))))
        sightings = (days.where(~F.col("is_new")).groupBy("ip")
                     .agg(F.sum("occurrences").alias("added"),
                          F.count(F.lit(1)).alias("runs_seen")))
        zero = F.lit(0).cast("bigint")
        return (master.join(seed.select("ip", "known_count"), "ip", "left")
                .join(sightings, "ip", "left")
                .select("ip", "first_run",
                        (F.coalesce("known_count", zero) + F.coalesce("added", zero))
                        .alias("known_count"),
                        F.coalesce("runs_seen", zero).alias("runs_seen")))


def run_ledger_stage(spark: SparkSession, suspects: DataFrame, ledger_table: DataFrame,
                     root: str, until: dt.date | None = None) -> LedgerStore:
    """Replay run days in date order (up to ``until``), from the first day that is new or has changed.

    The IP lists of the days to process are stored day-partitioned under ``inputs/``, so each day reads only its
    own partition. Days after ``until`` are processed only if they were before.
    """
    store = LedgerStore(spark, root)
    store.seed(ledger_table)
    current = ledger.run_ips(suspects).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marks = {r.run_date: f"{r.n} {r.mark}" for r in current.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("ip", "pairs")).alias("mark")).collect()}
        stored, basis, todo = store.bases(), "", {}
        for day in sorted({*marks, *stored}):
            if until is not None and day > until and day not in stored:
                continue
            basis = hashlib.sha256(f"{basis} {day} {marks.get(day)}".encode()).hexdigest()
            if stored.get(day) != basis:
                todo[day] = basis
        if todo:
            inputs = current.where(F.col("run_date").isin(list(todo)))
            write_runs(inputs, store._path("inputs"), ["run_date"], balance=True)
    finally:
        current.unpersist()
    r = store._read("inputs", "ip string, pairs bigint, run_date date")
    for day, basis in todo.items():
        ips = r.where((F.col("run_date") == F.lit(day)) & F.lit(day in marks))
        store.process_day(day, ips.select("ip", "pairs"), basis)
    return store


def ip_ledger_update(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole ledger stage over all run days; returns the final master list with counters."""
    root = root or work_dir(spark, "ip_ledger")
    store = run_ledger_stage(spark, suspect_list(spark, tables_dir),
                             read_ledger(spark, tables_dir), root)
    return store.state()


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream ledger after taking in one arrival day at a time, compacted after each.

    Every day compares with a single table, the ledger version that the day before left.
    """
    root = work_dir(spark, "ledger_compaction")
    arrivals = os.path.join(root, "arrivals")
    clean = detect.delivery_clean(read_table(spark, tables_dir, DELIVERY_RECORDS), extra=("ingest_ts",))
    (clean.select("sender_ip", "event_ts", "ingest_ts", F.to_date("ingest_ts").alias("arrived"))
     .hint("rebalance", "arrived").write.partitionBy("arrived").parquet(arrivals))
    landed = spark.read.parquet(arrivals)
    store = StreamLedger(spark, read_ledger(spark, tables_dir), os.path.join(root, "appended"))
    days = sorted(r.arrived for r in landed.select("arrived").distinct().collect())
    for number, day in enumerate(days):
        store.append_batch(landed.where(F.col("arrived") == day), number)
        store.compact()
    return store.current()
