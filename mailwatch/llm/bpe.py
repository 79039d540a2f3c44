"""Byte-pair encoding of whole texts, and decoding, with a public vocabulary file.

Instead of merging pairs over and over, the encoder fills one entry per prefix of a word: the last
token of that prefix's encoding. An automaton over the vocabulary finds every token that ends at a
place; exactly one of them is right, the one that can stand next to the last token of the prefix
before it. Following the entries back from the end gives the ids. A pair of tokens can stand side by
side if no merge across their border would come before the merges that build them.

A word's encoding does not depend on its neighbours, so each Python worker keeps the words it has met
(a bounded number) and works out only new ones. Rows are encoded one at a time: a batch never needs
more memory than its texts and their ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body
from mailwatch.sources.tables import DOCUMENTS, read_table

VOCABULARY = "word_bpe_49k.json"
# A worker remembers so many words, none of them longer than LONG_WORD characters.
KNOWN_WORDS, LONG_WORD = 400_000, 64
_END = "\n"
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")
# Characters that Python takes for white space and the vocabulary's own pattern does not.
_NOT_WHITE = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encoder and decoder for one vocabulary file, given as its parsed JSON text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: name for name, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {}
        for a, b in pairs:
            self.parts.setdefault(self.ids[a + b], (self.ids[a], self.ids[b]))
        self.tokens = ahocorasick.Automaton()
        for name, i in self.ids.items():
            shown = name.removesuffix(end) + _END if name.endswith(end) and name != end else name
            self.tokens.add_word(shown, (i, len(shown)))
        self.tokens.make_automaton()
        self.letters = byte_letters()
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_in = regex.compile(split).findall
        self.breaks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one edge of ``token`` while it is built, each with the rank of
        the merge that takes it up."""
        steps, until = [(token, float("inf"))], float("inf")
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            steps.append((token, until))
        return steps

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joined text is these two tokens.

        Merges go by rank and, at the same rank, from the left: a merge across the border loses
        against an equal one inside the left token and wins against one inside the right.
        """
        fits = self.fits.get((left, right))
        if fits is None:
            ends, starts = self._edge(left, 1), self._edge(right, 0)
            none = float("inf")
            fits = not any((r := self.rank.get((a, b), none)) < none and r < a_until and r <= b_until
                           for a, a_until in ends for b, b_until in starts)
            if len(self.fits) >= 4 * KNOWN_WORDS:
                self.fits.clear()
            self.fits[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern, by the last token of each prefix."""
        shown = "".join(map(self.letters.__getitem__, word.encode())) + _END
        last: list[tuple[int, int] | None] = [None] * (len(shown) + 1)
        for at, (token, length) in self.tokens.iter(shown):
            end, start = at + 1, at + 1 - length
            if last[end] is None and (start == 0 or (last[start] and self.side_by_side(last[start][0], token))):
                last[end] = (token, start)
        ids, at = [], len(shown)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        """Ids of a text between white space, as little-endian 32-bit integers."""
        found = array("I", [i for word in self.words_in(part) for i in self.encode_word(word)]).tobytes()
        if len(part) <= LONG_WORD:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        out = []
        for piece in self.breaks.split(text) if "<|" in text else (text,):
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
                continue
            plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            plain = plain.lower()
            parts = _WHITE.split(plain) if any(c in plain for c in _NOT_WHITE) else plain.split()
            known = self.known
            out.extend([known.get(p) or self._encode_part(p) for p in parts])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by blanks: the vocabulary file names no other decoder."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


_ENCODERS: dict[int, WordEncoder] = {}


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit) and ``decoded`` for every row.

    ``vocabulary`` is the path of the vocabulary file on the driver; its text (a few MB whatever the
    input) is sent to the workers. Null and empty texts have no ids; repeated rows give repeated
    results.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(spec.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(spec.value)
        encoder = _ENCODERS[key]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", body().alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document of the whole table: number of tokens, and digests of the ids and decoded text."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(read_table(spark, tables_dir, DOCUMENTS), vocabulary)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
