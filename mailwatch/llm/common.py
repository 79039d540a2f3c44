"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwatch.session import work_dir

# A word is a run of anything but blanks, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def body(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared job folder.

    The result has no lineage, survives lost executors, and has a known size. That size matters in
    loops: Spark estimates a join as the product of its sides, and a checkpoint would carry the
    estimate on, round after round. The tables stay in the folder until its owner clears it.
    """
    path = work_dir(df.sparkSession, "text-tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; else as it is, for a shuffled join.

    ``df`` must be cheap to count (a settled table).
    """
    return F.broadcast(df) if df.count() <= most_rows else df
