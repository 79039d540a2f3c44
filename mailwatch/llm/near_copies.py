"""Groups of nearly equal texts, by weighted min-hashing and exact verification.

A text is the multiset of its five-word shingles. Each shingle throws points in time, more of them
the more often it occurs: its weight axis is cut into the stretches 0-1, 1-2, 2-4, 4-8, ..., each with
a Poisson process of its own, and only points below the weight count. Every point falls on one place
of the signature, and a place keeps its earliest time. Two texts agree on a place with exactly their
weighted Jaccard similarity as probability. A shingle stops as soon as its next point is later than
every place's time, so a long text costs little more than one point per shingle.

Texts that agree on a whole band of places are candidates. A band's group can be large, so its
members are first compared with two of them: with the one that meets most other texts over all bands,
which in a family of copies is the original, and with a random one. That puts most copies in a class.
Groups that still hold several classes are then cut into blocks of bounded size, and all texts of two
blocks are compared at once, so that no candidates of different classes are left out. Every comparison
counts the shared shingles exactly. Links make classes by connected components, kept as tables throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body, settled
from mailwatch.llm.words import inside_texts, mix, window_hashes, word_hashes
from mailwatch.sources.tables import DOCUMENTS, read_table

SHINGLE = 5
SIMILAR = 0.8
BANDS, BAND_PLACES = 32, 6
_NEVER = np.iinfo(np.int64).max
_TICKS = float(1 << 40)
_TEXTS_AT_ONCE = 2000
# Shingles of a block of texts; a short text counts as LEAST_BYTES, which bounds their number too.
BLOCK_BYTES, LEAST_BYTES = 8 << 20, 16 << 10
_COLUMNS = 4096


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin.

    A shorter text has one shingle, all of its words; so has an empty one.
    """
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    at = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 1))])
    out = np.zeros(at[-1], np.uint64)
    long = np.repeat(counts >= size, np.diff(at))
    out[long] = window_hashes(words, size)[inside_texts(begins, size)]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            out[at[short]] = window_hashes(words, n)[begins[short]]
    return out, at


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, places: int) -> np.ndarray:
    """One row of ``places`` times for each of ``texts`` multisets, given as (owner, element, weight)."""
    times = np.full(texts * places, _NEVER)
    stretches, low = [(owner, element, np.zeros(len(owner)), weight)], 1
    while len(more := np.flatnonzero(weight > low)):
        stretches.append((owner[more], mix(element[more] + np.uint64(low)), np.full(len(more), float(low)), weight[more]))
        low *= 2
    text, seed, start, weight = (np.concatenate(x) for x in zip(*stretches))
    length = np.maximum(start, 1.0)
    now, turn = np.zeros(len(text), np.int64), 0
    while len(text):
        points = int(np.clip(50_000 // len(text), 1, 64))
        draw = mix(seed[:, None] + np.arange(turn + 1, turn + points + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((draw >> np.uint64(11)) + 0.5) / float(1 << 53)) * _TICKS / length[:, None]
        when = now[:, None] + np.cumsum(wait.astype(np.int64) + 1, axis=1)
        draw = mix(draw)
        place = text[:, None] * places + (draw % np.uint64(places)).astype(np.int64)
        height = start[:, None] + (draw >> np.uint64(32)) / float(1 << 32) * length[:, None]
        counts = height < weight[:, None]
        np.minimum.at(times, place[counts], when[counts])
        turn, now = turn + points, when[:, -1]
        going = now < times.reshape(texts, places).max(axis=1)[text]
        text, seed, start, length, weight, now = (x[going] for x in (text, seed, start, length, weight, now))
    return times.reshape(texts, places)


def band_keys(texts: pa.Array) -> np.ndarray:
    """One row of BANDS keys per text; equal keys mean equal times on all places of a band."""
    hashes, at = shingles(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))
    both, weight = np.unique((owner << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    times = signatures((both >> np.uint64(44)).astype(np.int64), mix(both & np.uint64((1 << 44) - 1)), weight,
                       len(texts), BANDS * BAND_PLACES).view(np.uint64).reshape(len(texts), BANDS, BAND_PLACES)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for place in range(BAND_PLACES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + times[:, :, place])
    return keys.view(np.int64)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """A multiset as a sorted set: the n-th occurrence of a shingle is an element of its own."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)
    nth = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return np.sort((mix(hashes + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(start, _TEXTS_AT_ONCE)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        keys = band_keys(part.column("text"))
        digest = [hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in part.column("text")]
        bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(digest, pa.binary()), bands],
                                         ["doc_id", "text_key", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        hashes, at = shingles(part.column("text"))
        bags = [shingle_set(hashes[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bags, pa.binary())], ["doc_id", "bag"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for one, other in zip(batch.column("bag"), batch.column("hub_bag")):
            a, b = np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(other.as_buffer(), np.uint32)
            if min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
                similar.append(False)
                continue
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            similar.append(shared >= SIMILAR * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("hub")], ["doc", "hub"]).filter(
            pa.array(similar, pa.bool_()))


def similar_pairs(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Those of ``pairs`` (doc, hub) whose multisets overlap by SIMILAR or more."""
    kind = pairs.schema["doc"].dataType.simpleString()
    return (pairs.join(bags.withColumnRenamed("doc_id", "doc"), "doc")
            .join(bags.select(F.col("doc_id").alias("hub"), F.col("bag").alias("hub_bag")), "hub")
            .select("doc", "hub", "bag", "hub_bag").mapInArrow(_overlaps, f"doc {kind}, hub {kind}"))


def shared_counts(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the sets ``one`` shares with each of ``other``, as a matrix."""
    a, b = np.concatenate(one), np.concatenate(other)
    common = np.intersect1d(a, b)
    shared = np.zeros((len(one), len(other)))

    def places(sets: list[np.ndarray], elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column = np.searchsorted(common, elements)
        known = column < len(common)
        known[known] = common[column[known]] == elements[known]
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known]
        order = np.argsort(column[known], kind="stable")
        return row[order], column[known][order]

    def dense(sets: list[np.ndarray], row: np.ndarray, column: np.ndarray, start: int) -> np.ndarray:
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        out = np.zeros((len(sets), min(_COLUMNS, len(common) - start)), np.float32)
        out[row[low:high], column[low:high] - start] = 1
        return out

    left, right = places(one, a), places(other, b)
    for start in range(0, len(common), _COLUMNS):
        shared += dense(one, *left, start) @ dense(other, *right, start).T
    return shared


def spanning(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Some of the links in a matrix of rows and columns, which join the same ones as all of them do."""
    group = np.arange(similar.shape[1])
    for row in np.flatnonzero(similar.any(axis=1)):
        columns = np.flatnonzero(similar[row])
        met, first = np.unique(group[columns], return_index=True)
        yield from ((row, column) for column in columns[first])
        group[np.isin(group, met)] = met[0]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``pair``, which follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        pair = batch.column("pair").to_numpy()
        cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1), len(pair)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if held and held[0].column("pair")[0].as_py() != pair[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        docs = run["doc"].combine_chunks()
        bags = [np.frombuffer(bag.as_buffer(), np.uint32) for bag in run["bag"]]
        second = run["second"].to_numpy()
        rows, columns = np.flatnonzero(~second), np.flatnonzero(second)
        within = not len(columns)
        columns = rows if within else columns
        shared = shared_counts([bags[i] for i in rows], [bags[i] for i in columns])
        length = np.array([len(bag) for bag in bags])
        similar = shared >= SIMILAR * (length[rows, None] + length[columns] - shared)
        links = np.array([*spanning(np.triu(similar, 1) if within else similar)], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([docs.take(pa.array(rows[links[:, 0]])), docs.take(pa.array(columns[links[:, 1]]))],
                                         ["doc", "hub"])


def links_between_classes(members: DataFrame, classes: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (doc, hub) that join all similar texts of different ``classes`` which share a band.

    A class too large for one block has blocks of its own; smaller ones share blocks. Two blocks of
    one and the same class are not compared.
    """
    kind = members.schema["doc"].dataType.simpleString()
    sizes = bags.select(F.col("doc_id").alias("doc"), F.greatest(F.length("bag"), F.lit(LEAST_BYTES)).alias("bytes"))
    placed = settled(members.select("band", "doc").join(classes, "doc", "left").join(sizes.dropDuplicates(["doc"]), "doc")
                     .withColumn("class", F.coalesce("class", "doc")))
    held = settled(placed.groupBy("band", "class").agg(F.sum("bytes").alias("bytes")))
    large = F.col("bytes") >= BLOCK_BYTES
    several = held.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.when(~large, F.col("bytes"))).alias("rest")).where("n > 1")
    parts = settled(held.join(several, "band").select("band", "class", large.alias("large"), F.ceil(
        F.when(large, F.col("bytes")).otherwise(F.col("rest")) / BLOCK_BYTES).alias("parts")))
    blocks = settled(placed.join(parts, ["band", "class"]).select("band", "doc", "class", F.when(
        F.col("large"), F.xxhash64("class", F.pmod(F.xxhash64("doc"), "parts"))).otherwise(
        F.pmod(F.xxhash64("class"), "parts")).alias("block")))
    spans = settled(blocks.groupBy("band", "block").agg(F.min("class").alias("low"), F.max("class").alias("high")))
    pairs = (spans.join(spans.toDF("band", "other", "other_low", "other_high"), "band")
             .where("block <= other and least(low, other_low) <> greatest(high, other_high)")
             .select("band", F.xxhash64("band", "block", "other").alias("pair"), F.explode(F.array_distinct(F.array(
                 F.struct(F.col("block"), F.lit(False).alias("second")),
                 F.struct(F.col("other").alias("block"), (F.col("block") != F.col("other")).alias("second"))))).alias("side"))
             .select("band", "pair", "side.*"))
    return (blocks.join(pairs, ["band", "block"]).select("pair", "second", "doc")
            .join(bags.select(F.col("doc_id").alias("doc"), "bag"), "doc")
            .repartition("pair").sortWithinPartitions("pair").mapInArrow(_block_links, f"doc {kind}, hub {kind}"))


def components(links: DataFrame) -> DataFrame:
    """``doc`` and ``class``, the smallest id it is linked to over any number of ``links`` (doc, hub).

    Links are moved to smaller ids in two alternating steps until each class is a star around its
    smallest: first every node hands its larger neighbours to its smallest one, then the smaller.
    """
    def settle(pairs: DataFrame) -> DataFrame:
        return settled(pairs.where("a <> b").distinct())

    def unfinished(pairs: DataFrame) -> bool:
        """Whether a node has two smaller neighbours, or one that has a smaller neighbour itself."""
        ends = pairs.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(pairs.select("b", F.lit(0), F.lit(1)))
        return not ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()

    stars = settle(links.select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")))
    while unfinished(stars):
        both = stars.union(stars.select("b", "a"))
        lowest = settled(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = settled(larger.groupBy("a").agg(F.min("b").alias("low")))
        stars = settle(larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest.select("a", "low")))
    return stars.select(F.col("a").alias("doc"), F.col("b").alias("class"))


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes``, as :func:`components` gives them, after more ``links`` between their members."""
    ends = links.join(classes.toDF("doc", "one"), "doc", "left").join(classes.toDF("hub", "other"), "hub", "left")
    joined = components(ends.select(F.coalesce("one", "doc").alias("doc"), F.coalesce("other", "hub").alias("hub")))
    moved = classes.join(joined.toDF("class", "lowest"), "class", "left").select("doc", F.coalesce("lowest", "class").alias("class"))
    return settled(moved.union(joined))  # a class's smallest document has no row in ``classes``


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (smallest id of its class) and ``kept``.

    Texts belong together when their five-word shingles overlap by SIMILAR or more as multisets, or
    when other texts link them so. Equal texts always do, empty ones and nulls among them. A row
    without an id joins the class of an equal text, or has none. Rows that share an id share a class.
    """
    sketches = settled(docs.select("doc_id", body().alias("text")).mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, bands array<bigint>"))
    texts = settled(sketches.where("doc_id is not null").groupBy("text_key")
                    .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")))
    banded = texts.select("doc", F.explode("bands").alias("band"))
    sizes = settled(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = settled(banded.join(sizes, "band"))
    # An original shares more bands with its copies than they do with each other.
    ranked = members.join(members.groupBy("doc").agg(F.sum("n").alias("met")), "doc")
    hubs = settled(ranked.groupBy("band").agg(
        F.max(F.struct("met", "doc"))["doc"].alias("hub"),
        F.min(F.struct(F.xxhash64("doc"), "doc"))["doc"].alias("other_hub")))
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    bags = settled(docs.select("doc_id", body().alias("text")).join(wanted, "doc_id", "left_semi").mapInArrow(
        _bags, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bag binary"))

    links = settled(similar_pairs(members.join(hubs, "band").select("doc", F.explode(F.array("hub", "other_hub")).alias("hub"))
                                  .where("doc <> hub").distinct(), bags))
    classes = components(links)
    # Two members have already been compared with each other.
    classes = joined_classes(classes, settled(links_between_classes(members.where("n > 2"), classes, bags)))
    labelled = texts.select("text_key", "doc").join(classes, "doc", "left").select(
        "text_key", F.coalesce("class", "doc").alias("class_id"))
    return sketches.select("doc_id", "text_key").join(labelled, "text_key", "left").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, all columns kept."""
    dropped = near_copy_groups(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of nearly equal texts over the whole ``documents`` table."""
    return near_copy_groups(read_table(spark, tables_dir, DOCUMENTS))
