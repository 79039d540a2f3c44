"""Find stretches of text in which the same words come again and again, and keep one round of each.

A run is a stretch of words that repeats itself with a smallest period of ``q`` words, at least three
times over, and that no further word on either side continues. Boilerplate loops, stuck generators
and padded lists look like this.

Runs are found by the dictionary of basic factors. For lengths 1, 2, 4, ... every place gets a number
that names the words from there on, so that equal stretches have equal names; the name of a stretch is
the pair of names of its halves. Within twice that length, the next place with the same name lies one
period further on, and such places follow each other without a gap for as long as the run lasts: they
form an arithmetic progression whose first and last member give the run's borders. A period is taken
only at the smallest length that is no shorter, so each run is found once, with its whole extent.

A place whose name occurs nowhere else in its text can't begin a repeated stretch of any length, so most
places leave the search after a few lengths. All texts of a batch of rows are searched together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwatch.llm.common import WORD, body
from mailwatch.llm.words import text_bytes

LEAST_WORDS, LEAST_ROUNDS = 24, 3
# A worker searches rows together up to so many bytes of text; a longer text is searched by itself.
PART_BYTES = 8_000_000


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS) -> np.ndarray:
    """Runs in a sequence of word numbers, as rows (start, length, period) by start, then period.

    Several texts can follow each other if none of their word numbers is in two of them.
    """
    found = [np.zeros((0, 3), np.int64)]
    n, size = len(words), 1
    names = np.full(n + 1, -1, np.int64)  # -1: this stretch occurs once, or doesn't fit
    places, now = np.arange(n), words
    while len(places) and least_rounds * (size // 2 + 1) <= n:
        # Number the stretches of this length, and drop those that occur only once.
        order = np.argsort(now, kind="stable")
        places, now = places[order], now[order]
        same = now[1:] == now[:-1]
        steps = np.diff(places)
        near = np.flatnonzero(same & (steps <= size) & (steps > size // 2))
        if len(near):
            starts, periods = places[near], steps[near]
            by_run = np.lexsort((starts, periods))
            starts, periods = starts[by_run], periods[by_run]
            first = np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(periods) != 0)])
            last = np.concatenate([first[1:], [True]])
            begin, period = starts[first], periods[first]
            length = starts[last] - begin + period + size
            long = length >= np.maximum(least_words, least_rounds * period)
            found.append(np.column_stack([begin, length, period])[long])
        again = np.zeros(len(places), bool)
        again[1:] |= same
        again[:-1] |= same
        named = np.cumsum(np.concatenate([[True], ~same]))[again]
        places = places[again]
        names[:] = -1
        names[places] = named
        # The next length: a stretch is named by its two halves.
        after = places + size
        fits = after < n
        places = places[fits]
        halves = names[places], names[after[fits]]
        fits = halves[1] >= 0
        places = places[fits]
        now = halves[0][fits] * (n + 1) + halves[1][fits]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """For each of ``n`` words: whether no run holds it after the run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


RUNS = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_WORDS = re.compile(WORD).findall


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` are ordered by start, then period; ``start`` counts words from 0. ``collapsed`` holds the words
    that remain when each run keeps its first period only, joined by single blanks. Null, empty and blank
    texts have no words; repeated rows are searched each for itself.
    """
    def search(texts: list[str]) -> list[pa.Array]:
        words = [_WORDS(text) for text in texts]
        at = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        flat = pa.array([word for text in words for word in text], pa.large_string())
        numbers = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        text_no = np.repeat(np.arange(len(words)), np.diff(at))
        runs = periodic_runs(numbers * len(words) + text_no if len(words) > 1 else numbers)
        cuts = np.searchsorted(runs[:, 0], at)
        collapsed = [" ".join(text) for text in words]
        for i in np.flatnonzero(np.diff(cuts)):
            own = runs[cuts[i]:cuts[i + 1]] - [at[i], 0, 0]
            keep = kept_words(len(words[i]), own)
            collapsed[i] = " ".join([words[i][k] for k in np.flatnonzero(keep)])
        starts = runs[:, 0] - at[:-1][np.searchsorted(at, runs[:, 0], "right") - 1] if len(runs) else runs[:, 0]
        structs = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                             ["start", "length", "period"])
        return [pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), structs),
                pa.array(collapsed, pa.string())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, start = text_bytes(batch.column("text"))[1], 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(at, at[start] + PART_BYTES, "right")) - 1)
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *search(part.column("text").to_pylist())],
                                                 ["doc_id", "n_words", "runs", "collapsed"])
                start = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", body().alias("text")).mapInArrow(run, f"doc_id {kind}, {RUNS}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one with most rounds, and digests of all of them.

    Of runs with equally many rounds (length by period) the first counts, then the one with the smaller
    period; a text without runs has nulls there. ``exponent_milli`` is the number of rounds in
    thousandths. ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the collapsed text.
    """
    # Runs compare by length / period. Two different ratios of texts below a hundred million words differ as doubles too.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return (collapse_runs(docs).select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
