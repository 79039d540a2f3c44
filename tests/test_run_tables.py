"""How runs lie on storage: bulk rows in few files, reports in a file each that many tasks write."""

from pyspark.sql import functions as F
from mailwatch.sources.files import write_runs


def test_many_tasks_write_the_reports_of_runs_just_grouped(spark, tmp_path):
    runs = spark.range(60).select((F.col("id") % 30).alias("run"), F.lit("header").alias("value")).distinct()
    write_runs(runs, str(tmp_path / "reports"), ["run"], fmt="text")
    files = [path.name for path in (tmp_path / "reports").rglob("part-*")]
    assert len(files) == 30 and len({name.split("-")[1] for name in files}) > 1
