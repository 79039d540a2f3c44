"""Find credentials in texts: known shapes, and strings whose characters look random.

Known shapes are password-like assignments, access-key ids and long hexadecimal strings. Beyond
those, every long token-like string is scanned with a sliding window: the Shannon entropy of the
window, kept up to date from the counts of the character that enters and the one that leaves, is
held against the threshold of the string's character class. Known shapes and allow-listed words are
cut out first, and what remains around them is scanned. So are long runs of a single case, which have
a class of their own in whatever path they stand.

Everything is column expressions over one row at a time: no shuffle, so no key can be hot.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body
from mailwatch.sources.tables import DOCUMENTS, read_table

_KEY = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
ASSIGN = _KEY + r"([A-Za-z0-9+/_.=-]+)"
ASSIGN_LONG = _KEY + r"[A-Za-z0-9+/_.=-]{12}"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WINDOW = 20
# Characters of a long string that are scanned together.
PIECE = 200
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ONE_CASE = r"(?<![A-Za-z0-9])(?:[a-z0-9]{20,}|[A-Z0-9]{20,})(?![A-Za-z0-9])"
# Bits per character of a window by character class; of random strings as long as one window, one to
# three in a hundred stay below. Digits count to every class; what fits none of the first three is mixed.
CLASS_BITS = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Z0-9]+$": 3.34, r"^[a-z0-9]+$": 3.4}
MIXED_BITS = 3.7
# Plain words, and one character or pair repeated over and over.
ALLOWED = (r"^[A-Z]?[a-z]+$", r"^[A-Z]+$", r"^(..?)\1+.?$")
# Placeholders anywhere in a string, the first of them a secret key that manuals print as a sample.
PLACEHOLDER = r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|(?i:example|placeholder|changeme)"

SPAN = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string,value:string>>"


def matches(text: Column, pattern: str, kind_no: int, kind: str, present: str | None = None) -> Column:
    """Every leftmost non-overlapping match with its place, counted in code points.

    The texts between the matches give the places. ``present`` is a cheaper pattern that every
    wanted match contains; a text without it is searched once only.
    """
    none = F.array().cast(SPAN)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        found = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                         F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.when(piece["value"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.array_append(so_far["found"], found).alias("found")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found"))
    return F.when(text.rlike(present or pattern),
                  F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(none)


def without(text: Column, pattern: str, cut: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """``text`` with blanks in place of the matches that ``cut`` picks, so that all else keeps its place."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.when(text.rlike(pattern), F.array_join(F.transform(pieces, lambda p: F.concat(
        p["gap"], F.coalesce(F.when(cut(p["value"]), F.repeat(F.lit(" "), F.length(p["value"]))).otherwise(p["value"]),
                             F.lit("")))), "")).otherwise(text)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _times(character: Column, text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, character, F.lit("")))


def _piece_part(piece: Column, bits: Column) -> Column:
    """``random_part`` of one short piece.

    With ``n`` the count of each character in the window, the entropy is
    ``log2(WINDOW) - sum(n * log2(n)) / WINDOW``. A step changes at most two of the counts, those of the
    characters that enter and leave, so the sum is kept up to date and never formed anew.
    """
    def step(state: Column, at: Column) -> Column:
        stays = F.substr(piece, F.greatest(at - WINDOW + 1, F.lit(1)), F.least(at, F.lit(WINDOW)) - 1)
        entered = _times(F.substr(piece, at, F.lit(1)), stays)
        left = _times(F.substr(piece, at - WINDOW, F.lit(1)), stays)
        total = state["total"] + (_weight(entered + 1) - _weight(entered) + F.when(
            at > WINDOW, _weight(left) - _weight(left + 1)).otherwise(F.lit(0.0)))

        def marked(now: Column) -> Column:
            hot = (at >= WINDOW) & (F.lit(log2(WINDOW)) - now / WINDOW >= bits)
            return F.struct(now.alias("total"),
                            F.when(hot & (state["first"] == 0), at - WINDOW + 1).otherwise(state["first"]).alias("first"),
                            F.when(hot, at).otherwise(state["last"]).alias("last"))

        return F.transform(F.array(total), marked)[0]

    empty = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(piece)), empty, step)


def random_part(value: Column, bits: Column) -> Column:
    """First and last character (1-based) of the windows with at least ``bits`` of entropy.

    The string is scanned in pieces, each with the characters after it that its last windows reach into,
    so that the time grows with the string's length and not with its square.
    """
    cut = F.lit(f"(.{{1,{PIECE}}})(?=(.{{0,{WINDOW - 1}}}))")
    pieces = F.arrays_zip(F.regexp_extract_all(value, cut, F.lit(1)).alias("own"),
                          F.regexp_extract_all(value, cut, F.lit(2)).alias("after"))
    parts = F.transform(pieces, lambda p, i: F.struct(
        (i * PIECE).alias("offset"), F.transform(F.array(F.concat(p["own"], p["after"])),
                                                 lambda piece: _piece_part(piece, bits))[0].alias("part")))

    def join(so_far: Column, p: Column) -> Column:
        found = p["part"]["last"] > 0
        return F.struct(
            F.when(found & (so_far["first"] == 0), p["offset"] + p["part"]["first"]).otherwise(so_far["first"]).alias("first"),
            F.when(found, p["offset"] + p["part"]["last"]).otherwise(so_far["last"]).alias("last"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("first"), F.lit(0).alias("last")), join)


def entropy_spans(text: Column, pattern: str) -> Column:
    """The random-looking parts of the strings that match ``pattern`` and are not on the allow-list."""
    def allowed(value: Column) -> Column:
        hit = F.lit(False)
        for pattern in ALLOWED:
            hit = hit | value.rlike(pattern)
        return hit

    def bits(value: Column) -> Column:
        return F.coalesce(*[F.when(value.rlike(pattern), F.lit(least)) for pattern, least in CLASS_BITS.items()],
                          F.lit(MIXED_BITS))

    strings = F.filter(matches(text, pattern, 3, "entropy"), lambda s: ~allowed(s["value"]))
    # The threshold is a field of its own: within the scan, it would be worked out anew for every character.
    rated = F.transform(strings, lambda s: F.struct(s.alias("string"), bits(s["value"]).alias("bits")))
    parts = F.transform(rated, lambda r: F.struct(
        r["string"].alias("string"), random_part(r["string"]["value"], r["bits"]).alias("part")))
    return F.transform(F.filter(parts, lambda p: p["part"]["last"] > 0), lambda p: F.struct(
        (p["string"]["start"] + p["part"]["first"] - 1).alias("start"), p["string"]["kind_no"].alias("kind_no"),
        (p["string"]["start"] + p["part"]["last"]).alias("end"), p["string"]["kind"].alias("kind"),
        F.substr(p["string"]["value"], p["part"]["first"],
                 p["part"]["last"] - p["part"]["first"] + 1).alias("value"))).cast(SPAN)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``known`` and ``random``: the spans found in each text, in order of place.

    ``known`` holds the kinds assign, access and hex, which may overlap each other; ``random`` holds
    the entropy spans in what remains without them. Null and empty texts have none. Repeated rows are
    scanned each for itself.
    """
    def long_value(value: Column) -> Column:
        return F.length(F.regexp_extract(value, ASSIGN, 2)) >= 12

    text, rest = F.col("text"), F.col("rest")
    found = docs.select("doc_id", body().alias("text")).select("doc_id", "text", F.filter(
        matches(text, ASSIGN, 0, "assign", ASSIGN_LONG), lambda s: long_value(s["value"])).alias("assign"))
    # Each cut is a column of its own, so that the next step doesn't repeat it.
    return (found.select("doc_id", F.array_sort(F.concat(
                "assign", matches(text, ACCESS, 1, "access"), matches(text, HEX, 2, "hex"))).alias("known"),
                F.when(F.size("assign") > 0, without(text, ASSIGN, long_value)).otherwise(text).alias("rest"))
            .select("doc_id", "known", without(rest, f"{ACCESS}|{HEX}|{PLACEHOLDER}").alias("rest"))
            .select("doc_id", "known", entropy_spans(rest, ONE_CASE).alias("one_case"), without(rest, ONE_CASE).alias("rest"))
            .select("doc_id", "known", F.array_sort(F.concat("one_case", entropy_spans(rest, CANDIDATE))).alias("random")))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the known ones, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, DOCUMENTS))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
