"""Text patterns, exact decimal rounding and number formatting as column expressions.

Every function has a Spark form (returns a ``Column``) and, where the reports are checked against
SQL, a DuckDB form (returns SQL text) built from the same pattern constants, so both engines state
one rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sender domain suffix of the hosted accounts; every job takes it as a parameter with this default.
SENDER_SUFFIX = "gov.test"

# Local part and domain characters of a mail address, as the log exporter writes them.
LOCAL_PART = r"[a-zA-Z0-9._%+-]+"
DOMAIN_CHARS = r"[a-zA-Z0-9.-]+"

# General address: local part, '@', domain characters, '.', a top-level label of two or more letters.
ADDRESS_PATTERN = LOCAL_PART + "@" + DOMAIN_CHARS + r"\.[a-zA-Z]{2,}"

# Send-time text of the delivery screen: "7 de mar. de 2026 09:30:00" (day, month word, year, time).
SEND_TIME_PATTERN = r"\d{1,2}\s+de\s+\p{L}+\.\s+de\s+\d{4}\s+\d{2}:\d{2}:\d{2}"

# Portuguese month names, short and long, as they appear in the send-time text.
MONTHS = {
    "jan": 1, "fev": 2, "mar": 3, "abr": 4, "mai": 5, "jun": 6,
    "jul": 7, "ago": 8, "set": 9, "out": 10, "nov": 11, "dez": 12,
    "janeiro": 1, "fevereiro": 2, "março": 3, "abril": 4, "maio": 5, "junho": 6,
    "julho": 7, "agosto": 8, "setembro": 9, "outubro": 10, "novembro": 11, "dezembro": 12,
}

# The mail server writes send times in its local time, UTC-3 all year.
SERVER_UTC_OFFSET_HOURS = -3


def sender_pattern(suffix: str = SENDER_SUFFIX, anchored: bool = False) -> str:
    """Sender address of a hosted account: local part '@' domain characters ending in ``.suffix``."""
    body = LOCAL_PART + "@" + DOMAIN_CHARS + re.escape("." + suffix)
    return "^" + body + "$" if anchored else body


def first_match(col: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in ``col``; NULL when there is none or ``col`` is NULL."""
    return F.regexp_substr(col, F.lit(pattern))


def nonempty(col: Column) -> Column:
    """NULL for NULL and '' so that distinct counts and lists ignore empty values."""
    return F.nullif(col, F.lit(""))


def py_round(x: Column, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` decimals, ties to even on its exact binary value.

    ``x * 10^d`` is formed in double arithmetic; its rounding error is recovered exactly with a
    Veltkamp split (both partial products fit in 53 bits), so a product that lands on .5 only by
    rounding is sent the right way. This is the rounding of Python's ``round(x, d)`` and of
    ``format(x, '.1f')``, which a plain decimal cast does not give (it rounds the shortest decimal
    text instead of the binary value).
    """
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    t = x * F.lit(134217729.0)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    base = F.floor(p).cast("double")
    tie = (p - base) == F.lit(0.5)
    rounded = (F.when(tie & (err > 0), base + F.lit(1.0))
               .when(tie & (err < 0), base)
               .otherwise(F.rint(p)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))


def py_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` with exactly ``digits`` decimals, as Python's ``f"{x:.{digits}f}"`` writes it."""
    return py_round(x, digits).cast(f"decimal(38,{digits})").cast("string")


# ---------------------------------------------------------------------------------------------
# DuckDB forms of the same rules, for the SQL statements the reports are checked against.

def sql_lit(text: str) -> str:
    """A SQL string literal (standard SQL: quotes doubled, backslashes literal)."""
    return "'" + text.replace("'", "''") + "'"


def py_round_sql(x: str, digits: int) -> str:
    """DuckDB text of :func:`py_round`."""
    s = f"{float(10 ** digits)!r}"
    p = f"(({x}) * {s})"
    t = f"(({x}) * 134217729.0)"
    hi = f"({t} - ({t} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    base = f"floor({p})"
    even = f"(CASE WHEN {base} % 2 = 0 THEN {base} ELSE {base} + 1 END)"
    tie = f"({p} - {base} = 0.5)"
    return (f"(CASE WHEN ({x}) IS NULL THEN NULL "
            f"WHEN {tie} AND {err} > 0 THEN {base} + 1 "
            f"WHEN {tie} AND {err} < 0 THEN {base} "
            f"WHEN {tie} THEN {even} "
            f"ELSE round({p}) END / {s})")


def py_fixed_sql(x: str, digits: int) -> str:
    """DuckDB text of :func:`py_fixed`."""
    return f"CAST(CAST({py_round_sql(x, digits)} AS DECIMAL(38,{digits})) AS VARCHAR)"


def first_match_sql(x: str, pattern: str) -> str:
    """DuckDB text of :func:`first_match`."""
    return f"nullif(regexp_extract({x}, {sql_lit(pattern)}, 0), '')"


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object: parsers stop at its end and overlook what follows.

    In an array with one more element behind it, anything after the object breaks the count.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",7]")), "array<string>")
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(pair) == 2), F.lit(False))


def whole_number(text: Column) -> Column:
    """A number as BIGINT, also when it is written with decimals (``85.0``); else NULL."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
