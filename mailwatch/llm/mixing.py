"""Mix sources to target weights, with exact quotas and no sampling error.

Every source is laid out as one stream of words, its documents in an order drawn by hash. The mix
takes each stream from its start up to the source's target; a target above the source's size goes
round a second time. So a source gets its target to the word: documents are taken whole, once or
twice, and only the one at the end of a source's share is cut.

The taken stream is counted in blocks, and the blocks are dealt to the output shards by a splitting
tree: a node's blocks are halved, and how many blocks of each source go left is a multivariate
hypergeometric draw, as if the blocks had been shuffled and cut in two. The tree holds counts only
(one number per source and node). A source's blocks, permuted, then fill its quotas shard by shard:
a document gets the words that lie in blocks with a quota, and the shard of the first of them. Each
shard puts its documents in random order, in as many slices as its size asks for, so no task grows
with the input.

A source's positions are running sums over ``LANES`` hash lanes and then inside each lane, so a
source with a third of all rows is no larger a task than any other.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailwatch.llm.common import WORD, body, settled, small_side
from mailwatch.sources.tables import DOCUMENTS, read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
LANES = 1024
BLOCK_WORDS = 2048
TREE_LEVELS = 6
# Words that one task puts in order, about 200 MB of text.
SLICE_WORDS = 32_000_000
# A prime that steps through a source's blocks in scattered order.
STRIDE = 1_000_003


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Adds ``number`` (from 0, sources by code point, null last) and ``target`` words.

    ``sources`` has one row per source: ``source``, ``source_size``. The targets are shares of
    ``share`` times all words by weight, at most MOST_PASSES times the source's own size; what is
    above goes to the others by weight. With sources in order of size per weight, the level
    ``words per weight`` that fits is the largest of those found by filling one source after another.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("number") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    return (sources.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_PASSES))
            .withColumn("level", (F.sum("source_size").over(everything) * share
                                  - F.coalesce(F.sum("most").over(by_need), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0))))
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "number", "target"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, three places further up so that it is exact enough from 0 on."""
    x, up = n + 1.0, n + 4.0
    return ((up - 0.5) * F.log(up) - up + 0.5 * log(2 * pi) + 1 / (12 * up) - 1 / (360 * F.pow(up, 3))
            + 1 / (1260 * F.pow(up, 5)) - F.log(x * (x + 1) * (x + 2)))


def _draw(wanted: Column, others: Column, room: Column, *seed: Column) -> Column:
    """How many of ``wanted`` blocks are among ``room`` drawn from ``wanted + others`` at random.

    A hypergeometric draw: the value with the largest sum of log-probability and Gumbel noise, over
    eight standard deviations around the mean.
    """
    total = wanted + others
    mean = room * wanted / total
    reach = 8 * F.sqrt(mean * others / total * (total - room) / F.greatest(total - 1, F.lit(1))) + 8
    low, high = F.greatest(F.lit(0), room - others), F.least(wanted, room)

    def score(x: Column) -> Column:
        noise = (F.pmod(F.xxhash64(*seed, x), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        chance = -(_log_factorial(x) + _log_factorial(wanted - x) + _log_factorial(room - x)
                   + _log_factorial(others - room + x))
        return F.struct((chance - F.log(-F.log(noise))).alias("score"), x.alias("x"))

    values = F.sequence(F.greatest(low, F.floor(mean - reach)), F.least(high, F.ceil(mean + reach)))
    return F.when(low >= high, low).otherwise(F.array_max(F.transform(values, score))["x"])


def shard_quotas(targets: DataFrame, levels: int = TREE_LEVELS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source ``number``: ``blocks``, and ``filled``: its blocks in the first 1, 2, ... shards.

    ``2 ** levels`` shards. One row holds a node's counts over all sources.
    """
    blocks = F.ceil(F.round("target") / block_words).cast("bigint")
    nodes = targets.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", blocks.alias("n")))),
                                    lambda s: s["n"]).alias("quotas")).withColumn("node", F.lit(0).cast("bigint"))
    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda a, n: a + n)

    def left(state: Column, at: Column) -> Column:
        wanted = F.get("quotas", at)
        others = state["rest"] - wanted
        drawn = F.array(_draw(wanted, others, state["room"], F.col("node"), total, at))
        return F.transform(drawn, lambda x: F.struct(
            (state["room"] - x).alias("room"), others.alias("rest"),
            F.array_append(state["taken"], x).alias("taken")))[0]

    for _ in range(levels):
        start = F.struct(F.floor(total / 2).alias("room"), total.alias("rest"),
                         F.array().cast("array<bigint>").alias("taken"))
        halves = settled(nodes.select("node", "quotas", F.when(F.size("quotas") > 0, F.aggregate(
            F.sequence(F.lit(0), F.size("quotas") - 1), start, left, lambda s: s["taken"])).alias("left")))
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("quotas", "left", lambda q, n: q - n).alias("quotas")))).alias("n")).select("n.*")
    shards = nodes.select("node", F.posexplode("quotas").alias("number", "n"))
    running = F.sum("n").over(Window.partitionBy("number").orderBy("node"))
    return (shards.withColumn("filled", running).groupBy("number")
            .agg(F.max("filled").alias("blocks"), F.array_sort(F.collect_list("filled")).alias("filled")))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target, total (of all targets), and ``draws``, its places in the mix.

    Each draw is (shard, place, words): ``words`` is below the document's size only where the
    source's target cuts it. Null texts are empty, null sources are one source, repeated rows are
    documents of their own. A source or table without words takes nothing. The same table always
    gives the same mix.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", name.alias("name"),
                       F.regexp_count(body(), F.lit(WORD)).cast("bigint").alias("size"),
                       F.xxhash64("doc_id").alias("order")).withColumn("lane", F.pmod("order", F.lit(LANES)))
    lanes = settled(rows.groupBy("name", "source", "lane").agg(F.sum("size").alias("lane_size")))
    targets = settled(source_targets(
        lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size")), weights, share))
    shares = settled(targets.join(shard_quotas(targets), "number", "left")
                     .withColumn("total", F.sum("target").over(Window.partitionBy()))
                     .withColumn("name", name).drop("source"))
    before = Window.partitionBy("name").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = settled(lanes.select("name", "lane", F.coalesce(F.sum("lane_size").over(before), F.lit(0)).alias("lane_start")))
    inside = Window.partitionBy("name", "lane").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (rows.join(starts, ["name", "lane"])
              .withColumn("start", F.col("lane_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(small_side(shares), "name"))

    # The blocks with a quota end here; the last of them is as long as the target leaves it.
    quota_end = F.least(F.element_at("filled", -1) * BLOCK_WORDS, F.round("target").cast("bigint"))

    def draw(turn: Column) -> Column:
        at = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", quota_end - at))
        # A source without words has no blocks.
        block = F.pmod(F.floor(at / BLOCK_WORDS) * STRIDE + F.col("number"), F.nullif("blocks", F.lit(0)))
        return F.struct(F.size(F.filter("filled", lambda n: n <= block)).alias("shard"),
                        F.xxhash64("order", turn, F.lit("place")).alias("place"), words.alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), draw), lambda d: d["words"] > 0)
    return placed.select("row.*", F.struct("size", "source_size", "target", "total", draws.alias("draws")).alias("mix"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mixed documents, columns as in ``docs``: shard by shard, each in random order by slices.

    A document taken twice has two rows. The one where a source's target ends holds its text up to
    the last word taken, and ``n_chars`` follows if there is such a column. Documents without words
    add nothing to a source's share and aren't in the mix.
    """
    # Sizes of sources are on every row, so a shard's share of all words needs no count of its own.
    planned = plan_mix(docs, weights, share)
    drawn = planned.select("*", F.explode("mix.draws").alias("_draw"))
    slices = F.ceil(F.col("mix.total") / 2 ** TREE_LEVELS / SLICE_WORDS)
    part = F.pmod(F.hash("_draw.place"), F.greatest(slices, F.lit(1)).cast("int"))
    spaced = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(spaced, F.lit(1), F.col("_draw.words").cast("int")), "")
    cut = F.col("_draw.words") < F.col("mix.size")
    columns = {"text": F.when(cut, start).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(cut, F.length(start)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return (drawn.withColumns(columns).withColumn("_slice", part).repartition("_draw.shard", "_slice")
            .sortWithinPartitions("_draw.shard", "_slice", "_draw.place").select(*docs.columns))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole table: its size, its source's size and target, the words taken, and the
    output shards they go to."""
    planned = plan_mix(read_table(spark, tables_dir, DOCUMENTS))
    taken = F.aggregate("mix.draws", F.lit(0).cast("bigint"), lambda total, d: total + d["words"])
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"),
                          F.col("mix.draws.shard").alias("shards"))
