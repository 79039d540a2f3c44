"""Readable text of whole web pages."""

from __future__ import annotations

import html as entities

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mailwatch.functions.html import WHITE_SPACE
from mailwatch.llm.common import body

# Parts that no reader sees; one that is never closed reaches to the end of the page, as in browsers.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*>|\z)"
# Tags that begin a new line on the screen.
LINE_TAG = (r"(?i)</?(?:address|article|aside|blockquote|body|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|"
            r"h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)(?=[\s/>])[^>]*>")
OTHER_TAG = r"<[A-Za-z/!?][^>]*>"
# White space other than a single blank, which is most of it and needs no change.
SPACE_RUN = f"[{WHITE_SPACE}&&[^ ]][{WHITE_SPACE}]*| [{WHITE_SPACE}]+"


@F.pandas_udf(StringType())
def _decoded(text: pd.Series) -> pd.Series:
    return text.map(entities.unescape)


def readable_text(html: str) -> Column:
    """What a reader sees of the page in column ``html``, one line per block; empty for null.

    Scripts, styles and comments go, with all tags. White space runs shrink to one blank or one line
    break. Entities are decoded last, so that an escaped ``&lt;`` is never taken for a tag.
    """
    space = F.lit(" ")
    # A line break in the source is a blank on the screen; U+0001 stands for real line breaks until then.
    text = F.regexp_replace(F.replace(body(html), F.lit("\x01"), space), HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, LINE_TAG, "\x01"), OTHER_TAG, "")
    text = F.regexp_replace(F.regexp_replace(text, SPACE_RUN, " "), "[ \x01]*\x01[ \x01]*", "\n")
    return _decoded(F.regexp_replace(text, r"\A[ \n]+|[ \n]+\z", ""))
