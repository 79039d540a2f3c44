"""Documents of a run: one line per member, spread over files, valid JSON together."""

import json

from pyspark.sql import functions as F
from mailwatch.plans import stages


def _files(folder):
    return [f.read_text() for f in sorted(folder.glob("part-*"))]


def test_many_small_documents_are_written_by_many_tasks(spark, tmp_path):
    runs = spark.range(40).select(F.concat(F.lit("gov-"), "id").alias("account_key"))
    lines = runs.select("account_key", F.lit(0).alias("part"), F.lit("").alias("name"), F.lit("{}").alias("line"))
    stages.write_documents(lines, str(tmp_path), ["account_key"])
    files = list(tmp_path.glob("account_key=*/part-*"))
    assert len(files) == 40 and len({f.name for f in files}) > 1
