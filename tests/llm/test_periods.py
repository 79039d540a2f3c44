"""Repeated stretches against a search of every period, word by word."""

import random
import re

from mailwatch.llm import periods

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words, least=24, rounds=3):
    found = []
    for q in range(1, len(words) // rounds + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(least, rounds * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q) if q % p == 0):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    rng = random.Random(12)
    texts = [None, "", " \n", "a " * 24, "a " * 23, "a b\n" * 12 + "a", "a b c d e f g h i " * 3, "a b c d e f g h i " * 2]
    for _ in range(300):
        words = []
        while len(words) < rng.choice((30, 100, 400)):
            part = [rng.choice("abcdé") for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 40)))]
            words += part * rng.choice((1, 1, 2, 3, 4, 9)) + part[:rng.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    return [*texts, texts[-1], "x y z " * 40_000]


def test_runs_equal_those_of_a_plain_search(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, start int, runs string").coalesce(2)
    words = [WORD.findall(t or "") for t in texts]
    runs = [plain_runs(w) if len(w) < 5000 else [(0, 120_000, 3)] for w in words]
    want = sorted((str(i if i % 9 else None), len(w), r, collapsed(w, r)) for i, (w, r) in enumerate(zip(words, runs)))
    assert sum(map(len, runs)) > 200
    for part_bytes in (periods.PART_BYTES, 1):
        monkeypatch.setattr(periods, "PART_BYTES", part_bytes)
        rows = periods.collapse_runs(docs).collect()
        assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == want


def test_the_run_with_most_rounds_is_reported(spark):
    texts = ["a b " * 12 + "c " * 24 + "d " * 24, "one two", None, "a b c d e f g h i j " * 3 + "a b c"]
    rows = periods.run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows}
    assert found == {0: (3, 24, 24, 1, 24_000), 1: (0, *[None] * 4), 2: (0, *[None] * 4), 3: (1, 0, 33, 10, 3300)}
    assert len({r.runs_sha256 for r in rows}) == 3 and all(r.collapsed_sha256 for r in rows)
    assert periods.run_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
