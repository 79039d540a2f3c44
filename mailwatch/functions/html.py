"""HTML row and cell extraction with regular expressions only, as column expressions.

A saved delivery screen is a flat table: one ``<tr>`` per delivery, one ``<td headers="...">`` per
field, a ``<div>`` inside each cell. These expressions isolate a cell in two steps (the cell, then its
first div), take the visible text the way a DOM ``get_text(strip=True)`` does (each text piece
trimmed, empty pieces dropped, pieces joined with nothing) and decode the common entities. They run
inside whole-stage code generation; no Python touches a row.

Limits, by design of a regex extractor: nested tables, nested divs inside a cell, attribute values
containing ``>`` are not parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwatch.functions.text import SEND_TIME_PATTERN, sql_lit

# Unicode white space (the White_Space property): trimmed around every text piece.
WHITE_SPACE = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

TAG_WITH_SPACE = f"[{WHITE_SPACE}]*<[^>]*>[{WHITE_SPACE}]*"
EDGE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# Entities decoded in the visible text, in this order; '&amp;' last so '&amp;lt;' reads '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"),
            ("&amp;", "&")]

FIRST_IMG = r"(?is)<img\b[^>]*>"
ALT_ATTR = r"""(?is)\salt\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
# What stands around the value in a match of ALT_ATTR.
ALT_FRAME = r"""(?is)^\salt\s*=\s*["']?|["']\z"""
DIV_BLOCK = r"(?is)<div\b[^>]*>(.*?)</div\s*>"


def _up_to_end(pattern: str, tag: str) -> str:
    """``pattern`` with its ``(.*?)`` before the end tag written without a try at every character.

    Both match the same text; this form runs from one ``<`` to the next, several times as fast. DuckDB's
    expressions have no lookahead, so the statements keep the plain form.
    """
    return pattern.replace("(.*?)", rf"([^<]*+(?:<(?!/{tag}\s*>)[^<]*+)*+)")


ANY_DIV = _up_to_end(DIV_BLOCK, "div")

# Header tokens of the delivery screen's cells.
HEADER_EMAIL = "yui-dt1-th-email"
HEADER_SENDER_IP = "yui-dt1-th-senderip"
HEADER_RECIPIENT = "yui-dt1-th-recipient"
HEADER_SEND_TIME = "yui-dt1-th-sendunixtime"
HEADER_MESSAGE = "yui-dt1-th-message"


def cell_pattern(header: str) -> str:
    """A ``<td>`` whose ``headers`` attribute holds ``header`` as one of its space-separated tokens."""
    return (r'(?is)<td\b[^>]*?\sheaders\s*=\s*"(?:[^"]*\s)?' + header
            + r'(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>')


def decode_entities(col: Column) -> Column:
    for entity, char in ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def element_text(inner_html: Column) -> Column:
    """Visible text of an HTML snippet: tags removed, pieces trimmed and joined, entities decoded."""
    joined = F.regexp_replace(inner_html, TAG_WITH_SPACE, "")
    trimmed = F.regexp_replace(joined, EDGE_SPACE, "")
    return decode_entities(trimmed)


def first_piece(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost match of ``pattern`` in ``text`` (or one of its groups); NULL without a match.

    The text stands once in the expression. ``regexp_substr`` compares its result with an empty text, so
    each use of it doubles the work of everything inside, and these expressions are nested.
    """
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.lit(1))


def first_img_alt(html: Column) -> Column:
    """``alt`` of the first ``<img>``; NULL when there is no image or the image has no alt."""
    return F.regexp_replace(first_piece(first_piece(html, FIRST_IMG), ALT_ATTR), ALT_FRAME, "")


def cell_text(html: Column, header: str) -> Column:
    """Text of the first div of the first cell with ``header``; NULL without that cell or div."""
    return element_text(first_piece(first_piece(html, _up_to_end(cell_pattern(header), "td"), 1), ANY_DIV, 1))


# Any cell with a ``headers`` attribute: group 1 goes from the attribute's value to the end of the cell's body.
ANY_CELL = _up_to_end(r"""(?is)<td\b[^>]*?\sheaders\s*=\s*["']([^"']*["'][^>]*>(.*?))</td\s*>""", "td")


def row_cells(html: Column) -> Column:
    """All cells of a row fragment that carry ``headers``, as ``array<struct<h, b>>``: header tokens in lower case, body.

    One scan of the fragment finds every cell, instead of one scan per wanted header. The cells are
    the non-overlapping matches of one cell pattern in document order; each is then cut where the value
    of ``headers`` ends (at a quote) and where the tag ends (at the next ``>``).
    """
    def cut(cell: Column) -> Column:
        value = F.substring_index(F.substring_index(cell, '"', 1), "'", 1)
        rest = F.substr(cell, F.length(value) + 1)
        return F.struct(F.lower(value).alias("h"), F.substr(rest, F.instr(rest, ">") + 1).alias("b"))

    return F.transform(F.regexp_extract_all(html, F.lit(ANY_CELL), F.lit(1)), cut)


def _short_text(inner_html: Column) -> Column:
    """:func:`element_text` for a lambda's variable, mostly plain: tags are only looked for if there is a ``<``."""
    joined = F.when(inner_html.contains("<"), F.regexp_replace(inner_html, TAG_WITH_SPACE, "")).otherwise(inner_html)
    return decode_entities(F.regexp_replace(joined, EDGE_SPACE, ""))


def cell_text_of(cells: Column, header: str) -> Column:
    """:func:`cell_text` over cells found by :func:`row_cells`.

    The first cell whose ``headers`` tokens include ``header`` (ASCII case ignored) is taken; its
    first div gives the text, NULL without such a cell or div.
    """
    token = header.lower()
    # Splitting is slow and seldom needed: most values are one token.
    hits = F.filter(cells, lambda c: (c["h"] == token) | (
        c["h"].contains(token) & F.array_contains(F.split(c["h"], r"\s+"), token)))
    divs = F.regexp_extract_all(F.try_element_at(hits, F.lit(1))["b"], F.lit(ANY_DIV), F.lit(1))
    return F.try_element_at(F.transform(F.slice(divs, 1, 1), _short_text), F.lit(1))


def send_time_text(html: Column) -> Column:
    """Whole text of the first div (document order) whose text holds a send time."""
    # Text without tags and entities can only hold a send time if it holds its "de"; most divs don't.
    divs = F.filter(F.regexp_extract_all(html, F.lit(ANY_DIV), F.lit(1)),
                    lambda d: d.contains("de") | d.contains("<") | d.contains("&"))
    texts = F.transform(divs, _short_text)
    hits = F.filter(texts, lambda t: t.rlike(SEND_TIME_PATTERN))
    return F.try_element_at(hits, F.lit(1))


def escape_html(col: Column) -> Column:
    """Escape '&', '<' and '>' for placing text inside an element."""
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    return F.replace(col, F.lit(">"), F.lit("&gt;"))


# ---------------------------------------------------------------------------------------------
# DuckDB forms.

def element_text_sql(x: str) -> str:
    s = f"regexp_replace({x}, {sql_lit(TAG_WITH_SPACE)}, '', 'g')"
    s = f"regexp_replace({s}, {sql_lit(EDGE_SPACE)}, '', 'g')"
    for entity, char in ENTITIES:
        s = f"replace({s}, {sql_lit(entity)}, {sql_lit(char)})"
    return s


def first_img_alt_sql(x: str) -> str:
    img = f"regexp_extract({x}, {sql_lit(FIRST_IMG)}, 0)"
    alt = f"regexp_extract({img}, {sql_lit(ALT_ATTR)}, 0)"
    value = " || ".join(f"regexp_extract({alt}, {sql_lit(ALT_ATTR)}, {g})" for g in (1, 2, 3))
    return f"(CASE WHEN {alt} <> '' THEN {value} END)"


def cell_text_sql(x: str, header: str) -> str:
    pattern = cell_pattern(header)
    cell = f"regexp_extract({x}, {sql_lit(pattern)}, 1)"
    has_cell = f"regexp_matches({x}, {sql_lit(pattern)})"
    div = f"regexp_extract({cell}, {sql_lit(DIV_BLOCK)}, 0)"
    inner = f"regexp_extract({div}, {sql_lit(DIV_BLOCK)}, 1)"
    return f"(CASE WHEN {has_cell} AND {div} <> '' THEN {element_text_sql(inner)} END)"


def send_time_text_sql(x: str) -> str:
    divs = f"regexp_extract_all({x}, {sql_lit(DIV_BLOCK)}, 1)"
    texts = f"list_transform({divs}, lambda d: {element_text_sql('d')})"
    hits = f"list_filter({texts}, lambda t: regexp_matches(t, {sql_lit(SEND_TIME_PATTERN)}))"
    return f"{hits}[1]"
