"""File sources and sinks: raw HTML logs in, partitioned Parquet / JSON / CSV / text out.

Sinks overwrite only the partitions present in the data they write (dynamic partition overwrite),
so re-running one run, file or day replaces exactly its own output and nothing else. A run that has
no rows any more is replaced by one row of nulls, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True once a write job to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


DONE_MARKER = "_DONE"


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave an empty ``_DONE`` file in ``path`` once everything a step writes there is in place."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/" + DONE_MARKER)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def is_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/" + DONE_MARKER)


def done_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that are marked done, in order."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()]
    return sorted(name for name in names if is_done(spark, f"{path.rstrip('/')}/{name}"))


def emptied_runs(df: DataFrame, runs: DataFrame, path: str, partition_by: list[str], fmt: str) -> DataFrame:
    """Keys of those ``runs`` that have rows at ``path`` and none in ``df``.

    NULL and empty text keys share a folder, so they count as equal.
    """
    def keys(table: DataFrame) -> DataFrame:
        return table.select(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in partition_by])

    both = [f"_{k}" for k in partition_by]
    stored = df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*partition_by).distinct()
    stored = stored.select("*", *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in partition_by])
    return stored.join(keys(runs), both, "left_semi").join(keys(df), both, "left_anti").select(*partition_by)


def writers(spark: SparkSession) -> int:
    """How many tasks write small files. Their time goes with the number of files and not with their size.

    Given as a number, it also keeps adaptive execution from merging them into a few tasks for their few bytes.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_runs(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
               cluster: bool = True, balance: bool = False, runs: DataFrame | None = None, **options) -> None:
    """Write ``df`` partitioned by run columns, replacing only the runs it contains.

    ``runs`` holds the keys of all runs that ``df`` was made from. Those of them that were stored earlier
    and have no rows now get one row of nulls in place of their old ones.

    Three layouts:

    * ``cluster`` (default): rows hash-clustered by the run columns, one file per run. Right for
      outputs that are one bounded document or report per run.
    * ``balance``: a ``rebalance`` by the run columns. Adaptive execution coalesces small runs into
      shared tasks and splits a run that holds a large share of all rows over several tasks (and
      files), so a hot account never lands in one writer task. Right for bulk tables.
    * neither: rows written by the tasks that hold them.
    """
    if runs is not None and path_exists(df.sparkSession, path):
        df = df.unionByName(emptied_runs(df, runs, path, partition_by, fmt), allowMissingColumns=True)
    if balance:
        data = df.hint("rebalance", *partition_by)
    elif cluster:
        # By a struct, as Spark would leave out a shuffle by the columns that an aggregate before it had used,
        # and then write all files of a small table in one task.
        data = df.repartition(writers(df.sparkSession), F.struct(*partition_by))
    else:
        data = df
    # Tasks gather their files themselves (version 2), which the driver would do one run after another. Readers
    # see none of them before the whole write ends, as overwriting partitions goes by way of a staging folder.
    writer = (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(*partition_by).format(fmt))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def read_html_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Saved delivery screens as row fragments ``(frag_id, source_file, line_no, html)``.

    Files are split on ``</tr>`` as they are read, so a large file is processed by many tasks and
    never held whole in memory. The text before a row's ``<tr`` (table head, wrapper tags) is cut
    off; the piece after the last row holds no image and is dropped by extraction as a bad event.
    Rows that end otherwise (``</TR>``, ``</tr >``) are told apart inside each piece.
    """
    raw = spark.read.option("lineSep", "</tr>").text(path)
    name = F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1)
    html = F.concat(F.regexp_replace("row", r"(?is)^.*?(?=<tr\b)", ""), F.lit("</tr>"))
    rows = raw.select("*", F.explode(F.split("value", r"(?i)</tr\s*>")).alias("row"), name.alias("name"))
    return rows.select(F.monotonically_increasing_id().alias("frag_id"),
                      F.url_decode("name").alias("source_file"),
                      F.lit(None).cast("int").alias("line_no"), html.alias("html"))
