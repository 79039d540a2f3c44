"""Remove passages that occur more than once, by anchors at fixed blocks.

A run of ``WINDOW`` words always contains a whole block of ``ANCHOR`` words that starts at a multiple
of ``ANCHOR`` in its own text. So the blocks at those places are the index, and every rolling run of
``ANCHOR`` words is a probe: where a probe meets a block elsewhere there may be a repeat, and nowhere
else. Around those hits the full windows are compared; repeated windows that overlap join into the
maximal repeat, and all of its words go.

Index and probes meet by hash, not by document. Documents are dealt to packets of about
``PACKET_BYTES``; each packet sends every distinct hash once, packed into one row per hash range, and
gets back the ones that are repeated. A passage found in a third of all documents is therefore one
key per packet, and no pairs of documents are ever formed. The packets are shuffled once and that
shuffle is read three times: to send probes, to send windows around hits, and to cut the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body
from mailwatch.llm.words import inside_texts, window_hashes, word_hashes
from mailwatch.sources.tables import DOCUMENTS, read_table

WINDOW = 35
ANCHOR = (WINDOW + 1) // 2
PACKET_BYTES = 16 << 20
_KEYS = "packet int, range int, keys binary, marks binary"


def _short(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """A range number in the upper half and 32 other bits of the hash in the lower."""
    number = ((hashes >> np.uint64(44)) * np.uint64(ranges)) >> np.uint64(20)
    return (number << np.uint64(32)) | ((hashes >> np.uint64(12)) & np.uint64(0xFFFFFFFF))


def _send(packet: int, ranges: int, keys: np.ndarray, indexed: np.ndarray | None) -> pa.Table:
    """The distinct keys of a packet, one row per range.

    Probes (with ``indexed``, which marks those from block starts) go as 32 bits, as they only select
    what to look at; windows go in full. Two marks per key: is it in the index, does it repeat here.
    """
    if indexed is not None:
        keys = _short(keys, ranges)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    repeated = np.diff(np.append(first, len(keys))) > 1
    known = np.ones(len(first), bool) if indexed is None or not len(first) else np.logical_or.reduceat(indexed[order], first)
    keys = keys[first]
    if indexed is None:
        number, sent = ((keys >> np.uint64(44)) * np.uint64(ranges)) >> np.uint64(20), keys
    else:
        number, sent = keys >> np.uint64(32), keys.astype(np.uint32)
    cuts = np.searchsorted(number, np.arange(ranges + 1, dtype=np.uint64))
    full = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
    return pa.table({
        "packet": pa.array([packet] * len(full), pa.int32()), "range": pa.array(full, pa.int32()),
        "keys": pa.array([sent[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary()),
        "marks": pa.array([np.packbits(np.concatenate([known[cuts[r]:cuts[r + 1]], repeated[cuts[r]:cuts[r + 1]]])).tobytes()
                           for r in full], pa.binary())})


def _repeated_keys(width: type) -> Callable[[pa.Table], pa.Table]:
    """For one range of keys from all packets: which of its keys each packet shares with the index."""
    def run(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k.as_buffer(), width) for k in rows["keys"]]
        marks = [np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=2 * len(k)).reshape(2, -1).astype(bool)
                 for m, k in zip(rows["marks"], sent)]
        keys = np.concatenate(sent)
        known, repeated = np.concatenate(marks, axis=1)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = (np.diff(np.append(first, len(keys))) > 1) | np.logical_or.reduceat(repeated[order], first)
        found = keys[first][several & np.logical_or.reduceat(known[order], first)]
        back = [k[np.isin(k, found, assume_unique=True)].tobytes() for k in sent]
        return pa.table({"packet": rows["packet"], "range": rows["range"], "found": pa.array(back, pa.binary())})

    return run


def _found(rows: pa.Table, width: type) -> np.ndarray:
    """The keys that came back to a packet, sorted; those of 32 bits with their range in front."""
    keys = [np.zeros(0, np.uint64)]
    for number, found in zip(rows["range"].to_pylist(), rows["found"]):
        part = np.frombuffer(found.as_buffer(), width).astype(np.uint64)
        keys.append(part if width is np.uint64 else part | np.uint64(number << 32))
    return np.sort(np.concatenate(keys))


def _among(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(keys), bool)
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys


def _covered(marked: np.ndarray, size: int, length: int) -> np.ndarray:
    """The places among ``length`` that lie in a marked run of ``size``, given by its first place."""
    change = np.zeros(length + 1, np.int64)
    at = np.flatnonzero(marked)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, window: int = WINDOW, packet_bytes: int = PACKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (binary, UTF-8).

    A word goes if a run of ``window`` words around it also starts anywhere else, in the same text or
    another; texts are judged as they came in, so every copy of a passage goes. ``kept`` holds the
    other words, joined by one blank. Null and empty texts have no words. Rows that repeat an id are
    texts of their own, so equal rows of enough words lose them all.
    """
    anchor = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packets = max(1, ceil(size / packet_bytes))
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select("doc_id", body().alias("text"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(packets)).cast("int").alias("packet"))

    def probes(rows: pa.Table) -> pa.Table:
        words, begins = word_hashes(rows["text"].combine_chunks())
        inside = inside_texts(begins, anchor)
        place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
        return _send(rows["packet"][0].as_py(), packets, window_hashes(words, anchor)[inside],
                     (place[:len(inside)] % anchor == 0)[inside])

    def windows(rows: pa.Table, hits: pa.Table) -> pa.Table:
        if not rows.num_rows or not hits.num_rows:
            return _send(0, packets, np.zeros(0, np.uint64), None)
        words, begins = word_hashes(rows["text"].combine_chunks())
        hit = _among(_short(window_hashes(words, anchor), packets), _found(hits, np.uint32))
        hit &= inside_texts(begins, anchor)
        inside = inside_texts(begins, window)
        before = np.concatenate([[0], np.cumsum(hit)])
        reach = window - anchor + 1
        near = before[reach:reach + len(inside)] > before[:len(inside)]
        return _send(rows["packet"][0].as_py(), packets, window_hashes(words, window)[inside & near], None)

    def cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        words, begins = word_hashes(rows["text"].combine_chunks())
        gone = np.zeros(len(words), bool)
        if repeats.num_rows:
            again = _among(window_hashes(words, window), _found(repeats, np.uint64)) & inside_texts(begins, window)
            gone = _covered(again, window, len(words))
        kept = []
        for text, a, b in zip(rows["text"], begins[:-1], begins[1:]):
            kept.append(b" ".join(compress(text.as_buffer().to_pybytes().split(), (~gone[a:b]).tolist())))
        removed = np.concatenate([[0], np.cumsum(gone)])[begins]
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(np.diff(begins), pa.int64()),
                         "n_removed": pa.array(np.diff(removed), pa.int64()), "kept": pa.array(kept, pa.binary())})

    def answered(sent: DataFrame, width: type) -> DataFrame:
        return sent.groupBy("range").applyInArrow(_repeated_keys(width), "packet int, range int, found binary")

    by_packet = dealt.groupBy("packet")
    hits = answered(by_packet.applyInArrow(probes, _KEYS), np.uint32)
    repeats = answered(by_packet.cogroup(hits.groupBy("packet")).applyInArrow(windows, _KEYS), np.uint64)
    return by_packet.cogroup(repeats.groupBy("packet")).applyInArrow(
        cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole table: its words, how many went as repeats, and a digest of the rest."""
    return cut_repeats(read_table(spark, tables_dir, DOCUMENTS)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
