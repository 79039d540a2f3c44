"""Language of web pages, from several kinds of evidence weighed together.

The letters of a page give a likelihood for each language, learned from all labelled documents: runs
of four bytes, counted in a table of fixed size. The language that the markup declares and the country
suffix of the address add evidence of their own. The prior is the share of each language among the
other pages of the host, smoothed towards that of its domain, which is smoothed towards that of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body, settled
from mailwatch.llm.web_text import readable_text
from mailwatch.llm.words import mix
from mailwatch.sources.tables import DOCUMENTS, PAGES, read_table

# Country suffixes of each language; countries with several languages are left out.
SUFFIXES = {"de": ("de", "at", "li"), "en": ("uk", "us", "ie", "au", "nz"), "fr": ("fr", "mc"),
            "es": ("es", "mx", "ar", "cl", "pe", "uy", "ve", "ec", "cr", "gt", "cu")}
RUN, PLACES = 4, 1 << 15
# How much likelier a true declaration or suffix is than a false one, and how many pages a host or
# domain must have before its own share outweighs the level above.
DECLARED, SUFFIX, SMOOTHING = log(20), log(5), 10.0
_SLICE = 1 << 20

# Letters in lower case; digits, marks and white space all count as one blank.
_LETTERS = np.frombuffer(bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)), np.uint8)


def letter_runs(text: bytes) -> Iterator[np.ndarray]:
    """Table places of every run of four bytes, slice by slice."""
    for start in range(0, len(text) - RUN + 1, _SLICE):
        part = _LETTERS[np.frombuffer(text[start:start + _SLICE + RUN - 1], np.uint8)].astype(np.uint64)
        runs = sum(part[i:len(part) - RUN + 1 + i] << np.uint64(8 * i) for i in range(RUN))
        yield (mix(runs) % np.uint64(PLACES)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            table = counts.setdefault(lang, np.zeros(PLACES, np.int64))
            for runs in letter_runs(text.as_buffer().to_pybytes()):
                table += np.bincount(runs, minlength=PLACES)
    for lang, table in counts.items():
        place = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(table[place])],
                                         ["lang", "place", "n"])


def labelled_languages(docs: DataFrame) -> tuple[str, ...]:
    """Every language that ``docs`` are labelled with; without labels, those known by country suffixes."""
    found = docs.where(F.col("lang") != "").select("lang").distinct().collect()
    return tuple(sorted(row.lang for row in found)) or tuple(sorted(SUFFIXES))


def letter_model(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-likelihood of every table place (rows) in every language (columns), from all of ``docs``."""
    counted = docs.where(F.col("lang").isin(*languages)).select("lang", body().alias("text")).mapInArrow(
        _count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    table = np.full((PLACES, len(languages)), 0.5)
    for row in counted.toLocalIterator():  # at most PLACES rows a language
        table[row.place, languages.index(row.lang)] += row.n
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def _likelihoods(model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Every letter is part of four runs, so a run counts for a quarter.
            scores = [sum((model[runs].sum(axis=0, dtype=np.float64) for runs in letter_runs(t.as_buffer().to_pybytes())),
                          np.zeros(model.shape[1])) / RUN for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.list_(pa.float64()))],
                                             [*batch.schema.names[:-1], "likelihood"])
    return score


def _shares(scores: list[Column]) -> list[Column]:
    """Probabilities from log scores."""
    parts = [F.exp(s - F.greatest(*scores)) for s in scores]
    return [p / reduce(add, parts) for p in parts]


def page_languages(pages: DataFrame, docs: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """``page_id``, ``lang`` and its ``probability`` for every row of ``pages``, repeated rows included.

    A page without text goes by its declaration, address and host; without those, by the most common
    language. The languages are those that ``docs`` are labelled with, or only the given ``languages``.
    """
    languages = languages or labelled_languages(docs)
    each = range(len(languages))
    url, html = F.lower(body("url")), body("html")
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2})""", 1))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, declared string, likelihood array<double>"
    read = pages.select("page_id", F.regexp_extract(url, r"^[a-z]+://(?:[^/?#@]*@)?([^/:?#]+)", 1).alias("host"),
                        declared.alias("declared"), readable_text("html").alias("text")).mapInArrow(
        _likelihoods(letter_model(docs, languages)), schema)
    suffix = F.regexp_extract("host", r"\.([a-z]+)\.?$", 1)
    scored = settled(read.select("page_id", "host", F.substring_index("host", ".", -2).alias("domain"), *[
        (F.col("likelihood")[i] + F.when(F.col("declared") == languages[i], DECLARED).otherwise(0.0)
         + F.when(suffix.isin(*SUFFIXES.get(languages[i], (languages[i],))), SUFFIX).otherwise(0.0)).alias(f"score{i}") for i in each]))

    own = _shares([F.col(f"score{i}") for i in each])
    hosts = settled(scored.groupBy("host", "domain").agg(
        F.count("*").alias("pages"), *[F.sum(own[i]).alias(f"host{i}") for i in each]))
    domains = hosts.groupBy("domain").agg(
        F.sum("pages").alias("domain_pages"), *[F.sum(f"host{i}").alias(f"domain{i}") for i in each])
    total = hosts.agg(F.sum("pages").alias("n"), *[F.sum(f"host{i}").alias(f"all{i}") for i in each]).first()
    common = [((total[f"all{i}"] or 0.0) + 1) / ((total["n"] or 0) + len(languages)) for i in each]
    levels = hosts.join(domains, "domain").select("host", "pages", *[f"host{i}" for i in each], *[
        ((F.col(f"domain{i}") + SMOOTHING * common[i]) / (F.col("domain_pages") + SMOOTHING)).alias(f"above{i}") for i in each])
    # A page's own share is taken out of its host's, or it would confirm itself.
    fused = scored.join(levels, "host").select("page_id", *[
        (F.col(f"score{i}") + F.log((F.greatest(F.col(f"host{i}") - own[i], F.lit(0.0)) + SMOOTHING * F.col(f"above{i}"))
                                    / (F.col("pages") - 1 + SMOOTHING))).alias(f"score{i}") for i in each])
    best = F.array_max(F.array(*[F.struct(p.alias("probability"), F.lit(languages[i]).alias("lang"))
                                 for i, p in enumerate(_shares([F.col(f"score{i}") for i in each]))]))
    return fused.select("page_id", best.alias("best")).select("page_id", "best.lang", "best.probability")


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page of the ``pages`` table, learned from the whole ``documents`` table."""
    return page_languages(read_table(spark, tables_dir, PAGES), read_table(spark, tables_dir, DOCUMENTS))
