"""Score texts for quality with gradient-boosted trees over document statistics.

One pass over the texts turns each into a row of statistics (shares of character classes, word and
line lengths, repetition). The trees are boosted on histograms of those statistics, over a bounded
sample of labelled documents. For scoring they are flattened into arrays, one slot per node, and all
documents of a batch go down all trees at once, level by level, with numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body, settled
from mailwatch.llm.words import text_bytes, word_hashes
from mailwatch.sources.tables import DOCUMENTS, read_table
from mailwatch.session import work_dir

LABELS = "labels"
GOOD_FROM = 0.3
# The trees are fitted on about this many labelled documents, however many there are.
FIT_ROWS = 20_000
TREES, DEPTH, BINS = 30, 4, 64

_CLASSES = ("space", "line", "lower", "upper", "digit", "stop", "comma", "mark", "bar", "quote", "symbol", "wide",
            "more", "control")
STATISTICS = (*_CLASSES, "log_words", "word_length", "distinct_words", "top_word", "distinct_lines",
              "line_length", "capital_words", "marked_words")


def _class_table() -> np.ndarray:
    of = {name: i for i, name in enumerate(_CLASSES)}
    table = np.full(256, of["symbol"], np.uint8)
    table[:32] = table[127] = of["control"]
    table[128:192], table[192:] = of["more"], of["wide"]
    for name, chars in (("space", " \t"), ("line", "\n\r"), ("digit", "0123456789"), ("stop", "."), ("comma", ",;:"),
                        ("mark", "!?"), ("bar", "|"), ("quote", "'\"")):
        table[list(chars.encode())] = of[name]
    table[97:123], table[65:91] = of["lower"], of["upper"]
    return table


_CLASS = _class_table()
_UPPER, _SYMBOL = _CLASSES.index("upper"), (_CLASSES.index("symbol"), _CLASSES.index("mark"))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, all finite; an empty text has zeros."""
    data, at = text_bytes(texts)
    hashes, begins = word_hashes(texts)
    out = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row in range(len(texts)):
        part = data[at[row]:at[row + 1]]
        words = int(begins[row + 1] - begins[row])
        if not words:
            continue
        kind = _CLASS[part]
        before = kind[:-1]
        opens = np.count_nonzero((kind[1:] == _UPPER) & (before < 2)) + (kind[0] == _UPPER)
        marked = np.count_nonzero((kind[1:] < 2) & ((before == _SYMBOL[0]) | (before == _SYMBOL[1])))
        counts = np.unique(hashes[begins[row]:begins[row + 1]], return_counts=True)[1]
        lines = part.tobytes().split(b"\n")
        out[row, :len(_CLASSES)] = np.bincount(kind, minlength=len(_CLASSES)) / len(part)
        out[row, len(_CLASSES):] = (np.log(words), len(part) / words, len(counts) / words, counts.max() / words,
                                    len(set(lines)) / len(lines), len(part) / len(lines), opens / words, marked / words)
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of float) for every row; reads only the id and the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                values = statistics(part.column("text"))
                stats = pa.ListArray.from_arrays(
                    np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), stats], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", body().alias("text")).mapInArrow(run, f"doc_id {kind}, stats array<float>")


@dataclass(frozen=True)
class FlatTrees:
    """Trees as arrays with one row per tree and one slot per node; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Chance of a good text, 0 to 1, for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(stats), len(trees)), np.int64)
        rows = np.arange(len(stats))[:, None]
        for _ in range(self.depth):
            low = stats[rows, self.feature[trees, node]] <= self.threshold[trees, node]
            node = np.where(low, self.left[trees, node], self.right[trees, node])
        margin = self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-2 * margin))


def flatten(model: GBTClassificationModel, folder: str) -> FlatTrees:
    """The arrays of a fitted model, read from its saved form (one small row per node)."""
    spark = SparkSession.getActiveSession()
    model.save(folder)
    weights = model.treeWeights
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    size = max((n["id"] for n in nodes), default=0) + 1
    shape = (len(weights), size)
    feature, left = np.zeros(shape, np.int64), np.tile(np.arange(size), (len(weights), 1))
    right, threshold, value = left.copy(), np.zeros(shape), np.zeros(shape)
    for n in nodes:
        at = n["treeID"], n["id"]
        value[at] = n["prediction"] * weights[n["treeID"]]
        if n["leftChild"] >= 0:
            feature[at] = n["split"]["featureIndex"]
            threshold[at] = n["split"]["leftCategoriesOrThreshold"][0]
            left[at], right[at] = n["leftChild"], n["rightChild"]
    return FlatTrees(feature, threshold, left, right, value, DEPTH)


def fit_quality(stats: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FlatTrees | None:
    """Trees that tell ``quality`` 1 from 0, from a hash sample of about ``fit_rows`` labelled rows.

    Null labels, and ids that are null or not in ``stats``, are left out. Without both kinds of label
    there is nothing to learn: the result is None.
    """
    spark = stats.sparkSession
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double"))
    share = fit_rows / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(min(share, 1.0) * (1 << 40)))
    rows = settled(stats.join(sample, "doc_id").select("quality", array_to_vector("stats").alias("features"))
                   .coalesce(max(2, spark.sparkContext.defaultParallelism // 2)))
    if rows.select("quality").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="quality", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3,
                          minInstancesPerNode=5, seed=7, maxMemoryInMB=128)
    return flatten(trees.fit(rows), work_dir(spark, "quality-model"))


def quality_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    ``labels`` are the rows to learn from. Only the text counts: null and empty texts share one score,
    and repeated rows get equal ones. With nothing to learn from, every score is 0.5.
    """
    stats = settled(document_statistics(docs))
    trees = fit_quality(stats, labels, fit_rows)
    if trees is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(flat))], ["doc_id", "score"])

    return stats.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole table: whether its label was held out, its score and prediction."""
    labels = read_table(spark, tables_dir, LABELS).where(~held_out())
    scores = quality_scores(read_table(spark, tables_dir, DOCUMENTS), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
