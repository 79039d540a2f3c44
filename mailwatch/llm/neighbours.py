"""Nearest vectors by inner product, over balanced posting lists.

Centroids come from a bounded sample, split in halves until every part is equally large. A vector goes
to the list of its nearest centroid, and also to those of other centroids that are hardly further
away, so that a neighbour just across a border is found. The centroids are small enough to be kept in
memory as a graph in which each knows its nearest others; a search walks it from a few spread-out
entries. A query reads all lists whose centroids are near in proportion to the nearest one, however
many they are: among vectors without structure that is most of the table. Small lists are kept together
in groups and read as one, so that a query isn't sent to each of them.

Largest inner product becomes smallest distance with one more coordinate, which lifts all vectors to
the same length. Equal vectors are one entry with its smallest ids, so a vector that fills a third of
the table is searched, and searched for, once. Long lists are read in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailwatch.llm.common import settled
from mailwatch.sources.tables import read_table

EMBEDDINGS = "embeddings"
NEAREST = 20
QUERY_EVERY = 20
# The centroids are fitted on about this many vectors; their number follows the table up to a bound.
FIT_ROWS, MOST_LISTS = 50_000, 2048
# Extra lists of a boundary vector, and lists a query reads: by distance against the nearest centroid's.
# The first few are read in any case, so that small tables give all that they have.
COPIES, COPY_RATIO = 3, 1.05
PROBE_RATIO, LEAST_PROBES = 1.6, 8
LINKS, ENTRIES = 16, 32
# Rows of a list part: each part returns its best for every query, so few large parts leave little to merge.
PART_ROWS = 16_384
# Scores worked out at a time.
SCORES = 4_000_000


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the nearest others of each, and the entries where a search starts."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def ranked(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of all centroids, nearest first, for each point."""
        square = (points ** 2).sum(axis=1)[:, None] + (self.centroids ** 2).sum(axis=1) - 2 * points @ self.centroids.T
        order = np.argsort(square, axis=1)
        return order, np.sqrt(np.maximum(np.take_along_axis(square, order, 1), 0))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the nearest ``count`` centroids of each point.

        All points walk at once: each keeps its best centroids so far and visits the links of the
        nearest one that it has not visited, until none is left among them.
        """
        def away(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
            inner = np.matmul(self.centroids[numbers], points[rows][:, :, None])[:, :, 0]
            return np.sqrt(np.maximum(lengths[rows, None] + own[numbers] - 2 * inner, 0))

        lengths, own = (points ** 2).sum(axis=1), (self.centroids ** 2).sum(axis=1)
        everyone = np.arange(len(points))
        beam = min(count + count // 2 + 8, len(self.centroids))
        best = np.zeros((len(points), max(beam, len(self.entries))), np.int64)
        far = np.full(best.shape, np.inf)
        best[:, :len(self.entries)] = self.entries
        far[:, :len(self.entries)] = away(everyone, best[:, :len(self.entries)])
        order = np.argsort(far, axis=1)[:, :beam]
        best, far = np.take_along_axis(best, order, 1), np.take_along_axis(far, order, 1)
        done = np.zeros((len(points), len(self.centroids)), bool)
        known = done.copy()
        known[:, self.entries] = True
        going = everyone
        while len(going):
            open_ = np.where(done[going[:, None], best[going]] | np.isinf(far[going]), np.inf, far[going])
            pick = open_.argmin(axis=1)
            left = np.isfinite(open_[np.arange(len(going)), pick])
            going, pick = going[left], pick[left]
            at = best[going, pick]
            done[going, at] = True
            near = self.links[at]
            distance = np.where(known[going[:, None], near], np.inf, away(going, near))
            known[going[:, None], near] = True
            both, gaps = np.hstack([best[going], near]), np.hstack([far[going], distance])
            order = np.argsort(gaps, axis=1)[:, :beam]
            best[going], far[going] = np.take_along_axis(both, order, 1), np.take_along_axis(gaps, order, 1)
        order = np.argsort(far, axis=1)[:, :count]
        return np.take_along_axis(best, order, 1), np.take_along_axis(far, order, 1)


def fit_centroids(sample: np.ndarray, lists: int) -> CentroidGraph:
    """Halve the sample between two means, at the median, until there are about ``lists`` parts."""
    random = np.random.default_rng(7)
    parts, centroids = [sample], []
    most = max(1, ceil(len(sample) / lists))
    while parts:
        part = parts.pop()
        if len(part) <= most:
            centroids.append(part.mean(axis=0))
            continue
        one, other = part[random.choice(len(part), 2, replace=False)]
        for _ in range(8):
            side = part @ (one - other)
            upper = np.argsort(side, kind="stable") >= 0
            upper[np.argsort(side, kind="stable")[:len(part) // 2]] = False
            one, other = part[upper].mean(axis=0), part[~upper].mean(axis=0)
        parts += [part[upper], part[~upper]]
    middle = np.array(centroids)
    square = (middle ** 2).sum(axis=1)
    gaps = square[:, None] + square - 2 * middle @ middle.T
    links = np.argsort(gaps, axis=1)[:, 1:LINKS + 1] if len(middle) > 1 else np.zeros((1, 1), np.int64)
    entries = np.unique(np.linspace(0, len(middle) - 1, min(ENTRIES, len(middle))).astype(np.int64))
    return CentroidGraph(middle, links, entries)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _lifted(points: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(axis=1), 0))
    return np.hstack([points, rest[:, None]])


def _listed(graph: CentroidGraph, longest: float, queries: bool, together: int = 1) -> Callable:
    """Adds ``list``: one row per group of ``together`` posting lists that a vector is kept in, or that a query reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                points = _matrix(part.column("embedding"))
                if queries:
                    length = np.sqrt((points ** 2).sum(axis=1, keepdims=True))
                    numbers, far = graph.ranked(np.hstack([points / length * longest, np.zeros((len(points), 1))]))
                    near = far <= PROBE_RATIO * far[:, :1] + 1e-12
                    near[:, :LEAST_PROBES] = True
                else:
                    numbers, far = graph.nearest(_lifted(points, longest), COPIES + 1)
                    near = far <= COPY_RATIO * far[:, :1] + 1e-12
                row, column = np.nonzero(near & np.isfinite(far))
                row, group = np.divmod(np.unique(row * len(graph.centroids) + numbers[row, column] // together), len(graph.centroids))
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(group.astype(np.int32))],
                                                 [*rows.schema.names, "list"])

    return run


def _smallest(values: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` smallest values of each row; of equal ones, the first."""
    if values.shape[1] <= keep:
        return np.argsort(values, axis=1, kind="stable")
    top = np.argpartition(values, keep - 1, axis=1)[:, :keep]
    tied = np.count_nonzero(values <= np.take_along_axis(values, top, 1).max(axis=1, keepdims=True), axis=1) > keep
    top[tied] = np.argsort(values[tied], axis=1, kind="stable")[:, :keep]
    return top


def _best(keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For the queries and the entries of one part of a list: each query's best ids with their scores."""
    kind = pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])

    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found = [pa.array([], pa.list_(kind))]
        if not queries.num_rows or not entries.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "found": found[0]})
        ids = entries["ids"].combine_chunks()
        order = np.argsort(ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()], kind="stable")
        ids = ids.take(pa.array(order))  # by smallest id, which decides between equal scores
        counts, at, ids = ids.value_lengths().to_numpy(), ids.offsets.to_numpy(), ids.values.to_numpy()
        kept = _matrix(entries["embedding"].combine_chunks())[order]
        asked = _matrix(queries["embedding"].combine_chunks())
        step = max(1, SCORES // len(kept))
        for start in range(0, len(asked), step):
            some = asked[start:start + step]
            top = _smallest(-(some @ kept.T), keep)
            # Scored anew one by one, so that a pair has the same score in whatever list it meets.
            away = -(kept[top] * some[:, None]).sum(axis=2)
            many = counts[top.ravel()]
            ends = np.cumsum(many)
            each = np.arange(ends[-1]) - np.repeat(ends - many, many) + np.repeat(at[top.ravel()], many)
            pairs = pa.StructArray.from_arrays([pa.array(np.repeat(away.ravel(), many)), pa.array(ids[each])], fields=list(kind))
            rows = np.concatenate([[0], ends[top.shape[1] - 1::top.shape[1]]]).astype(np.int32)
            found.append(pa.ListArray.from_arrays(pa.array(rows), pairs))
        return pa.table({"key": queries["key"], "found": pa.chunked_array(found)})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id``, ``score``: each query's nearest among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows to search for. Score is
    the inner product in double precision; equal scores go to the smaller id. Rows without an id, with
    unusable vectors, or of another length than most take no part. Rows that repeat an id are one
    candidate. With no usable rows the result is empty.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    length = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.where(F.size("embedding") == (length["n"] if length else 0))

    # The query itself may be among the entry's ids, so one more than wanted is kept everywhere.
    keep = nearest + 1
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    entries = settled(whole.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= keep)
                      .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = entries.agg(F.count("*"), F.sqrt(F.max(square))).first()
    share = min(1.0, FIT_ROWS / max(count, 1))
    sample = entries.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 40)) <= int(share * (1 << 40))).select("embedding")
    rows = sample.toArrow()["embedding"].combine_chunks()
    if not len(rows):
        return whole.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).limit(0)
    graph = fit_centroids(_lifted(_matrix(rows), longest), min(MOST_LISTS, ceil(sqrt(count))))

    together = max(1, PART_ROWS * len(graph.centroids) // count)
    postings = settled(entries.mapInArrow(_listed(graph, longest, False, together), "embedding array<double>, ids array<bigint>, list int"))
    sizes = settled(postings.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    sizes = F.broadcast(sizes)  # at most MOST_LISTS rows
    asked = settled(whole.where(is_query).groupBy("embedding").agg(F.min("vec_id").alias("key")))
    probes = asked.mapInArrow(_listed(graph, longest, True, together), "embedding array<double>, key bigint, list int").join(
        sizes, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    stored = postings.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int"))
    found = (probes.select("key", "embedding", "list", "part").groupBy("list", "part")
             .cogroup(stored.select("ids", "embedding", "list", "part").groupBy("list", "part"))
             .applyInArrow(_best(keep), "key bigint, found array<struct<away:double,vec_id:bigint>>"))
    merged = found.groupBy("key").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))),
                                              1, keep).alias("found"))
    answers = settled(asked.join(merged, "key").select("embedding", "found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, nearest)
    return (whole.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").join(answers, "embedding")
            .select("query_id", F.posexplode(others).alias("at", "f"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"),
                    (-F.col("f.away")).alias("score")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every 20th vector, searched in the whole ``embeddings`` table."""
    return nearest_vectors(read_table(spark, tables_dir, EMBEDDINGS), F.col("vec_id") % QUERY_EVERY == 0)
