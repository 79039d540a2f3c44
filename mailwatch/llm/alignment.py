"""Align the tokens of two vocabularies over the same texts, and count which tokens end together.

Both token lists of a text are read as byte offsets at which tokens end. One dictionary per list leads
from such an end to the token's number; the ends that both dictionaries hold, in order, cut the two
lists into groups that cover the same bytes. The last tokens of a group end together: they are linked.
The dictionaries are arrays addressed by the end itself, so their common keys come out in order.

Neither vocabulary has a token that goes on from a word into the blank after it, so texts are aligned
word by word, each with the blank before it, and each distinct word of a batch of rows only once.

A link's weight is the number of times its two tokens are linked in all texts. Pairs are counted by a
plain aggregation. To bring the counts back to the texts without a hot key, pairs above a share of
all links, of which there can only be so many, are broadcast; the rest, each too rare to be hot, are joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from mailwatch.llm.byte_vocabulary import ByteVocabulary
from mailwatch.llm.common import settled
from mailwatch.llm.words import text_bytes
from mailwatch.sources.tables import DOCUMENTS, read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# At most this many pairs of tokens can each hold more than one in as many of all links.
COMMON_PAIRS = 200_000
# A worker takes rows together up to so many bytes of text; a longer text is taken by itself.
PART_BYTES = 2_000_000
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

ALIGNED = "n_a bigint, n_b bigint, groups string, links array<struct<a:int,b:int,n:bigint>>"


def _running(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _numbers_text(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0, 1, ... as bytes, one row each with a place to spare, and how many they are."""
    names = [str(i).encode() for i in range(size)]
    width = len(names[-1]) + 1
    return (np.frombuffer(b"".join(n.ljust(width) for n in names), np.uint8).reshape(size, width),
            np.array([len(n) for n in names]))


class Aligner:
    """Aligns texts by the byte-level vocabulary (JSON text) and the piece vocabulary (file content)."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes) -> None:
        model = ModelProto.FromString(piece_vocabulary)
        model.normalizer_spec.add_dummy_prefix = False  # a text's own first blank stands for it
        self.a, self.b = ByteVocabulary(byte_vocabulary), SentencePieceProcessor(model_proto=model.SerializeToString())
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_sizes = np.zeros(max(self.a.ranks.values()) + 1, np.int64)
        self.a_sizes[list(self.a.ranks.values())] = [len(token) for token in self.a.ranks]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        self.digits, self.n_digits = _numbers_text(max(len(self.a_sizes), len(names)))
        # A word begins at a blank unless white space stands before it (or a byte that could end some).
        self.ends_word = np.ones(256, bool)
        self.ends_word[[c.encode()[-1] for c in WHITE]] = False
        self.by_word = not any(re.search("[^▁]▁", name) for name in names)

    def words(self, data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """All words of texts that lie one after another in ``data``, and where each text's words begin."""
        first = np.zeros(len(data) + 1, bool)
        if self.by_word:
            first[1:-1] = (data[1:] == 32) & self.ends_word[data[:-1]]
        first[at] = True
        starts = np.flatnonzero(first)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
        return words, np.searchsorted(starts, at)

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Per word: whether its tokens spell it, its numbers of tokens, its groups as text and its links."""
        encode = self.a.encode if self.a.known("".join(words)) else self.a.ids
        a, b = [encode(word) for word in words], self.b.encode(words, num_threads=1)
        spelled = np.array([b"".join([self.b_bytes[i] for i in ids]) == word.encode() for ids, word in zip(b, words)], bool)
        for i in np.flatnonzero(~spelled):
            a[i], b[i] = [], []
        n_a, n_b = np.array([len(ids) for ids in a], np.int64), np.array([len(ids) for ids in b], np.int64)
        ids_a = np.fromiter(chain.from_iterable(a), np.int64, n_a.sum())
        ids_b = np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        number_a, number_b = np.zeros(size, np.int64), np.zeros(size, np.int64)
        number_a[ends_a], number_b[ends_b] = np.arange(1, len(ids_a) + 1), np.arange(1, len(ids_b) + 1)
        common = np.flatnonzero((number_a > 0) & (number_b > 0))
        cut_a, cut_b = number_a[common], number_b[common]

        # Tokens in the order of the text form: group by group, those of a before those of b.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        place_a = np.arange(len(ids_a)) + np.concatenate([[0], cut_b])[group_a]
        place_b = np.arange(len(ids_b)) + cut_a[group_b]
        ids, mark = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = ids_a, ids_b
        mark[place_a[cut_a - 1]], mark[place_b[cut_b - 1]] = ord("|"), ord(";")
        shown, sizes = self.digits[ids], self.n_digits[ids]
        shown[np.arange(len(ids)), sizes] = mark
        chars = shown[np.arange(shown.shape[1]) <= sizes[:, None]]
        text_at = _running(sizes + 1)[_running(n_a + n_b)]
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(text_at), pa.py_buffer(chars)])
        codes = ids_a[cut_a - 1] << 32 | ids_b[cut_b - 1]
        word_end = np.cumsum([len(word.encode()) if ok else 0 for word, ok in zip(words, spelled)])
        link_at = np.concatenate([[0], np.searchsorted(common, word_end, "right")]).astype(np.int64)
        return spelled, n_a, n_b, groups, pa.LargeListArray.from_arrays(pa.array(link_at), pa.array(codes))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ALIGNED for texts that begin with a blank, or are empty."""
        words, begins = self.words(*text_bytes(texts))
        coded = words.dictionary_encode()
        spelled, n_a, n_b, groups, links = self.compare(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        good = np.diff(_running(~spelled[codes])[begins]) == 0
        groups, links = groups.take(coded.indices), links.take(coded.indices)
        chars = memoryview(groups.buffers()[2] or b"")
        text_at = np.frombuffer(groups.buffers()[1], np.int64)[begins] if len(codes) else begins
        link_at = links.offsets.to_numpy()[begins] if len(codes) else begins
        all_links, kept, times, ends = links.values.to_numpy(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for ok, start, end in zip(good, link_at[:-1], link_at[1:]):
            pairs, n = np.unique(all_links[start:end] if ok else all_links[:0], return_counts=True)
            kept.append(pairs)
            times.append(n)
            ends.append(ends[-1] + len(pairs))
        kept = np.concatenate(kept)
        counted = pa.StructArray.from_arrays([pa.array((kept >> 32).astype(np.int32)), pa.array((kept & 0xFFFFFFFF).astype(np.int32)),
                                              pa.array(np.concatenate(times))], ["a", "b", "n"])
        return [pa.array(np.where(good, np.diff(_running(n_a[codes])[begins]), 0)),
                pa.array(np.where(good, np.diff(_running(n_b[codes])[begins]), 0)),
                pa.array([bytes(chars[start:end - 1]) if ok and end > start else b""
                          for ok, start, end in zip(good, text_at[:-1], text_at[1:])], pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counted)]


_ALIGNERS: dict[int, Aligner] = {}


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """``doc_id``, numbers of tokens ``n_a`` and ``n_b``, ``groups`` and ``links`` for every row.

    The vocabularies are paths of files on the driver. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids
    that cover the same bytes. ``links`` holds each pair of tokens that end together, with how often it
    occurs in the text. Null and empty texts, and those that the tokens don't spell byte for byte, have
    no tokens, groups or links. Repeated rows are aligned each for itself.
    """
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[key] = Aligner(*shared.value)
        for batch in batches:
            at, start = text_bytes(batch.column("text"))[1], 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(at, at[start] + PART_BYTES, "right")) - 1)
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_ALIGNERS[key].align(part.column("text"))],
                                                 ["doc_id", "n_a", "n_b", "groups", "links"])
                start = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return docs.select("doc_id", spaced.alias("text")).mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def weigh_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its ``links``.

    A pair's count is the number of its links in all rows. ``count_sum`` adds it up over a row's links;
    ``n_best`` counts the links whose pair has the highest count of all pairs with the same ``b`` token,
    ties included. ``aligned`` is read several times and must be a settled table with a unique ``row``.
    """
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    pairs = settled(links.groupBy("a", "b").agg(F.sum("n").alias("count")))
    # One row per token of the second vocabulary.
    highest = F.broadcast(pairs.groupBy("b").agg(F.max("count").alias("highest")))
    pairs = pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    common = F.broadcast(pairs.where(F.col("count") > total / common_pairs))
    rare = pairs.where(F.col("count") <= total / common_pairs)

    def weighed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    by_row = (weighed(links.join(common, ["a", "b"]))
              .unionByName(weighed(links.join(common, ["a", "b"], "left_anti").join(rare.hint("shuffle_hash"), ["a", "b"])))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("links").join(by_row, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))


def document_alignments(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Per document of the whole table: tokens, groups, links and their weights, and a digest of the groups.

    ``vocabularies`` is the folder of the two vocabulary files, by default the one TOKENIZER_DIR names.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read_table(spark, tables_dir, DOCUMENTS), os.path.join(folder, BYTE_VOCABULARY),
                          os.path.join(folder, PIECE_VOCABULARY))
    n_links = F.aggregate("links", F.lit(0).cast("bigint"), lambda total, link: total + link["n"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = settled(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b",
                                  n_links.alias("n_groups"), n_links.alias("n_links"), digest.alias("groups_sha256"), "links"))
    return weigh_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
