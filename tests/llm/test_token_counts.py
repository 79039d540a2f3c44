"""Token counts against the tokenizer library, text by text."""

import os
import random

from tokenizers import Tokenizer

from mailwatch.llm import token_counts
from mailwatch.llm.byte_vocabulary import ByteVocabulary

TEXTS = [None, "", " ", "  \n\n  two  words \t", "It's we'll 'tis 42x7 'S", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext",
         "Ünï　cødé 日本語テキスト 😀👍🏽 é́", "a\x1cb\x85c d\x00", "new letters \U00010940\U00010941 and ࢏ signs ²³¼ ʰʲ",
         "x" * 40_000, "日本" * 30_000, "the same text", "the same text"]


def test_counts_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(4)
    letters = "ab cé'\n\t 1٣²,.😀sßſ̈​　"
    texts = [*TEXTS, *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000))]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, piece string, n_tokens int")
    want = sorted((str(i if i % 7 else None), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                  for i, t in enumerate(texts))
    for frequent in (None, {}):
        rows = token_counts.count_tokens(docs, path, frequent).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in rows) == want


def test_the_table_of_frequent_pieces_is_bounded(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.createDataFrame([("one two two three three three",)] * 50, "text string").repartition(6)
    assert set(token_counts.frequent_lengths(docs, vocabulary, 2)) == {" three", " two"}
    monkeypatch.setattr(token_counts, "LOOK_PARTITIONS", 2)
    assert len(token_counts.frequent_lengths(docs, vocabulary)) == 3
    assert token_counts.frequent_lengths(docs.limit(0), vocabulary) == {}


def test_a_full_cache_is_emptied(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        lengths = token_counts.PieceLengths(ByteVocabulary(file.read()), {})
    monkeypatch.setattr(token_counts, "CACHE_CHARS", 50)
    for i in range(100):
        assert lengths.of_text(f"word{i}") == lengths.of_text(f"word{i}") > 0
    assert len(lengths.met) < 40
