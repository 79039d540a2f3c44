"""A byte-level vocabulary file: how it splits texts into pieces, and the ids of its encoding."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property

import regex
import tiktoken
from tokenizers import Tokenizer

from mailwatch.llm.bpe import byte_letters

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for plain ASCII texts, several times as fast.
ASCII_PIECE = (r" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^A-Za-z0-9\t-\r ]+"
               r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


class ByteVocabulary:
    """Encoder for one vocabulary file, given as its JSON text.

    Ids follow the order of the merges in such a file, so the ids are the ranks of a plain byte-pair
    encoder. Texts with characters that are newer than Python's tables go through the file's own library.
    """

    def __init__(self, text: str) -> None:
        spec, byte = json.loads(text), {letter: b for b, letter in enumerate(byte_letters())}
        self.text = text
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.ranks = {bytes(map(byte.__getitem__, name)): i for name, i in spec["model"]["vocab"].items()
                      if name not in self.special}
        # Ids of a ``known`` text or piece; special tokens are ordinary text in it.
        self.encode = tiktoken.Encoding("bytes", pat_str=PIECE, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self._ascii, self._any = re.compile(ASCII_PIECE).findall, regex.compile(PIECE).findall
        self._met: set[str] = set()

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.text)

    def known(self, text: str) -> bool:
        """Whether Python's tables know all characters of ``text``."""
        if text.isascii():
            return True
        new = set(text) - self._met
        if any(unicodedata.category(c) == "Cn" for c in new):
            return False
        self._met |= new
        return True

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that are encoded each for itself. ``text`` must be ``known``."""
        return self._ascii(text) if text.isascii() else self._any(text)

    def ids(self, text: str) -> list[int]:
        """Ids of any text; special tokens are ordinary text in it."""
        if self.known(text):
            return self.encode(text)
        self.library.encode_special_tokens = True
        return self.library.encode(text, add_special_tokens=False).ids
