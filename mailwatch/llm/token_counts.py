"""Count the tokens of whole texts without building their ids.

A byte-level vocabulary first splits a text into pieces (a word with the blank before it, a number,
a run of signs) and encodes each piece by itself, so a text's count is the sum over its pieces. The
counts of the most frequent pieces are broadcast as one table of a fixed size. What isn't in it is
encoded once by the Python worker that meets it and kept in that worker's own cache, which is bounded
in bytes. Pieces never leave their task, so there is no shuffle and no key that could be hot.

The frequent pieces come from a look at a few rows of many partitions. They decide only how often the
cache is needed: the counts are the same with any table, or none.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.byte_vocabulary import ByteVocabulary
from mailwatch.llm.common import body
from mailwatch.sources.tables import DOCUMENTS, read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Size of the broadcast table, and the look at the texts that fills it.
FREQUENT_PIECES = 50_000
LOOK_PARTITIONS, LOOK_TEXTS, LOOK_PIECES = 200, 400, 300_000
# A worker keeps this much text of pieces it has encoded, none of them longer than LONG_PIECE.
CACHE_CHARS, LONG_PIECE = 16_000_000, 64


class PieceLengths(dict):
    """Tokens per piece: the frequent pieces, and behind them a bounded cache of all others."""

    def __init__(self, vocabulary: ByteVocabulary, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.vocabulary, self.met, self.chars = vocabulary, {}, 0
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        length = self.met.get(piece)
        if length is None:
            length = len(self.vocabulary.encode(piece))
            if len(piece) <= LONG_PIECE:
                if self.chars > CACHE_CHARS:
                    self.met, self.chars = {}, 0
                self.met[piece] = length
                self.chars += len(piece)
        return length

    def of_text(self, text: str) -> int:
        """Tokens of a whole text. A special token's text inside it counts as that one token."""
        if not self.vocabulary.known(text):
            return len(self.vocabulary.library.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.vocabulary.pieces(part))) for part in parts)


def frequent_lengths(docs: DataFrame, vocabulary: str, most: int = FREQUENT_PIECES) -> dict[str, int]:
    """Tokens of frequent pieces, at most ``most``, whatever the size of ``docs``.

    About LOOK_PARTITIONS partitions spread over the table count the pieces of their first LOOK_TEXTS
    texts. Together they send at most LOOK_PIECES counts.
    """
    texts = docs.select(body().alias("text"))
    partitions = texts.rdd.getNumPartitions()
    step = -(-partitions // LOOK_PARTITIONS) or 1
    share = LOOK_PIECES // min(partitions or 1, LOOK_PARTITIONS)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % step:
            return
        words, seen = ByteVocabulary(shared.value), Counter()
        for batch in batches:
            for text in batch.column(0).slice(0, LOOK_TEXTS).to_pylist():
                if words.known(text):
                    seen.update(words.pieces(text))
            break
        best = [(p, n) for p, n in seen.most_common(share) if len(p) <= LONG_PIECE]
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in best], pa.string()),
                                          "n": pa.array([n for _, n in best], pa.int64())})

    total: Counter = Counter()
    for row in texts.mapInArrow(look, "piece string, n bigint").collect():
        total[row.piece] += row.n
    encode = ByteVocabulary(vocabulary).encode
    return {piece: len(encode(piece)) for piece, _ in total.most_common(most)}


_LENGTHS: dict[int, PieceLengths] = {}


def count_tokens(docs: DataFrame, vocabulary: str, frequent: dict[str, int] | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level vocabulary file on the driver; its text (a few MB) is sent
    to the workers. ``frequent`` replaces the table of frequent pieces. Null and empty texts have no
    tokens; repeated rows and rows without an id are counted each for itself.
    """
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    frequent = frequent_lengths(docs, text) if frequent is None else frequent
    shared = docs.sparkSession.sparkContext.broadcast((text, frequent))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((shared.value[0], len(shared.value[1])))
        if key not in _LENGTHS:
            _LENGTHS.clear()
            _LENGTHS[key] = PieceLengths(ByteVocabulary(shared.value[0]), shared.value[1])
        count = _LENGTHS[key].of_text
        for batch in batches:
            tokens = pa.array([count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.octet_length(body()).cast("bigint").alias("n_bytes"), body().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document of the whole table: bytes, tokens, and whether it exceeds ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = count_tokens(read_table(spark, tables_dir, DOCUMENTS), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
