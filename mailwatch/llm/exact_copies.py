"""Exact de-duplication by naming fixed-size blocks.

Texts are cut into blocks of ``BLOCK`` bytes. Blocks that occur more than once are sorted and get
integers as names, so equal blocks and only those share one. Adjacent names are then paired, and the
pairs named the same way, until one name stands for the whole text: two texts are equal exactly when
their last names are. A block that occurs once makes its whole document unique, so such documents
drop out of the naming at once and only repeated content is ever sorted.

Each level counts its blocks before it joins the names back (copies are summed up on the map side),
and both sides of that join come from their own shuffle, so adaptive execution can split the rows
of a text that a large share of all documents hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body, settled
from mailwatch.sources.tables import DOCUMENTS, read_table

BLOCK = 4096
# Names of content that occurs once, and of the missing half of the last pair.
ONCE, NOTHING = 0, -1


def _named(pieces: DataFrame, key: list[str], whole: bool) -> DataFrame:
    """``pieces`` with an integer ``name`` for each content that several of them share, else ONCE.

    The names are positions in the sorted distinct contents of each partition, so a task that is
    run again gives the same ones. For whole documents the largest ``doc_id`` and the number of
    holders come along.
    """
    holders = [F.max("doc_id").alias("last_id")] if whole else []
    names = settled(
        pieces.groupBy(*key).agg(F.count("*").alias("holders"), *holders).where("holders > 1")
        .sortWithinPartitions(*key).withColumn("name", F.monotonically_increasing_id() + 1))
    return pieces.join(names, key, "left").withColumn("name", F.coalesce("name", F.lit(ONCE)))


def copy_groups(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when they are identical; null counts as empty. Of equal texts the one with the
    largest ``doc_id`` stays. Rows that repeat both id and text are one document. An empty table
    gives an empty result.
    """
    data = body().cast("binary")
    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(data) / block) - 1, F.lit(0))),
                      lambda i: F.substring(data, i.cast("int") * block + 1, F.lit(block)))
    blocks = docs.select("doc_id", F.sha2(data, 256).alias("text_sha256"), cut.alias("cut")).select(
        "doc_id", "text_sha256", F.size("cut").alias("length"), F.posexplode("cut").alias("place", "block"))
    pieces = settled(_named(blocks, ["block"], False)
                     .select("doc_id", "text_sha256", "length", "place", "name"))
    longest = pieces.agg(F.max("length")).first()[0] or 0
    groups = None
    while groups is None or longest > 1:
        half = (F.col("place") / 2).cast("int")
        pairs = pieces.groupBy("doc_id", "text_sha256", ((F.col("length") + 1) / 2).cast("int").alias("length"),
                               half.alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(NOTHING)).alias("right"))
        pairs = settled(pairs.withColumn("once", (F.col("left") == ONCE) | (F.col("right") == ONCE)))
        done = _named(pairs.where("length = 1 and not once"), ["left", "right"], True).select(
            "doc_id", "text_sha256", F.coalesce("last_id", "doc_id").alias("keep_id"),
            F.coalesce("holders", F.lit(1)).alias("group_size"))
        done = done.unionByName(pairs.where("length = 1 and once").select(
            "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size")))
        groups = done if groups is None else groups.unionByName(done)
        longest = (longest + 1) // 2
        if longest > 1:
            rest = pairs.where("length > 1")
            pieces = settled(
                _named(rest.where("not once"), ["left", "right"], False)
                .select("doc_id", "text_sha256", "length", "place", "name")
                .unionByName(rest.where("once").select("doc_id", "text_sha256", "length", "place",
                                                       F.lit(ONCE).cast("bigint").alias("name"))))
    return groups.select("doc_id", "keep_id", F.col("group_size").cast("bigint").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without its exact copies: one row of each text, all columns kept."""
    def key(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    stay = copy_groups(docs).where("kept").select(key("doc_id").alias("id_key"), F.col("text_sha256").alias("sha_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key("doc_id").alias("id_key"),
                       F.sha2(body(), 256).alias("sha_key"))
    return (rows.join(stay, ["id_key", "sha_key"], "left_semi")
            .dropDuplicates(["id_key", "sha_key"]).select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts over the whole ``documents`` table, with the row that stays."""
    return copy_groups(read_table(spark, tables_dir, DOCUMENTS))
