"""Token alignment against a plain comparison of all token ends, computed by the libraries on whole texts."""

import os
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mailwatch.llm import alignment
from mailwatch.llm.bpe import byte_letters
from mailwatch.llm.common import settled

TEXTS = [None, "", " ", "a", "two  words\n\n and\r\nmore;\r\n\t end \t", "it's a <s> or </s> <|endoftext|> <0x41> text", "\x00nul",
         "Ünï　cødé 日本語テキスト 😀👍🏽", "has ▁ inside", "a\x1cb\x85c d", "new letter \U00010940 here", "x" * 700,
         "日本" * 200, "the same text", "the same text"]


def plain(a, b, a_bytes, text):
    """Groups and links of one text, from every pair of token ends."""
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
    parts_a = [a_bytes[i] for i in ids_a]
    if not text or b"".join(parts_a) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return 0, 0, "", []
    ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, b_bytes)))
    links = [(x, y) for x, end in zip(ids_a, ends_a) for y in ([ids_b[ends_b.index(end)]] if end in ends_b else [])]
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        start = end
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_alignment_equals_a_comparison_of_all_ends(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(6)
    files = [os.path.join(folder, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte = {letter: n for n, letter in enumerate(byte_letters())}
    a_bytes = {i: bytes(map(byte.__getitem__, name)) for name, i in a.get_vocab(with_added_tokens=False).items()}
    letters = " ab cé'\n\t\r; 1٣²,.😀sß​　()"
    words = "the of and river runs past 42 mills. unbelievable; Tokenisation".split()
    texts = [*TEXTS, *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)),
             *(" ".join(rng.choices(words, k=40)) for _ in range(100))]
    want = [plain(a, b, a_bytes, text) for text in texts]
    total = Counter(link for *_, links in want for link in links)
    highest = {}
    for (_, y), n in total.items():
        highest[y] = max(n, highest.get(y, 0))
    wanted = sorted((i, n_a, n_b, groups, sum(total[p] == highest[p[1]] for p in links), sum(total[p] for p in links))
                    for i, (n_a, n_b, groups, links) in enumerate(want))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, groups string, n_a int")
    rows = settled(alignment.align_texts(docs, *files).withColumn("row", F.monotonically_increasing_id()))
    for common_pairs in (1, 50, alignment.COMMON_PAIRS):  # all pairs joined, some, none
        found = alignment.weigh_links(rows, common_pairs).collect()
        assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in found) == wanted


def test_an_empty_table_and_rows_without_id(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, None)], "doc_id bigint, text string")
    for table, n in ((docs, 3), (docs.limit(0), 0)):
        rows = settled(alignment.align_texts(table, *files).withColumn("row", F.monotonically_increasing_id()))
        assert sorted(r.count_sum for r in alignment.weigh_links(rows).collect()) == [0, 4, 4][:n]
