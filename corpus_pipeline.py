"""Prepare a document collection for language-model training, stage by stage.

Quality filter, exact de-duplication, near de-duplication, source mixing, tokens. Each stage works on
all that the one before it kept, and reads the previous stage's output from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm import bpe, exact_copies, mixing, near_copies, quality
from mailwatch.session import work_dir
from mailwatch.sources.tables import DOCUMENTS, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the ``labels`` table, doesn't reject.

    Empty texts are judged like all others; rows without an id stay, as no decision can name them.
    """
    labels = read_table(spark, sf_dir, quality.LABELS).where(~quality.held_out())
    poor = quality.quality_scores(docs, labels).where(F.col("score") < quality.GOOD_FROM).select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; repeated rows, empty texts and nulls included."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of nearly equal texts; rows without an id stay."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources brought to their target shares; documents of scarce sources can come twice."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, their number, and the text they decode to."""
    tokens = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; their outputs stay in the shared job folder."""
    docs, folder = read_table(spark, sf_dir, DOCUMENTS), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
