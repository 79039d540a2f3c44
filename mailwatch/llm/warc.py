"""Derived web-archive records: metadata and plain text for each archived response.

Every response gives two new records that refer to its id. The metadata record keeps the response's
digest, length and HTTP headers; the conversion record holds its readable text. Ids are made from the
response's id, so a second run writes the same records.

Archive files are read and written with Spark's text source, one record per row: a file is cut where
a record ends and the next begins, so large uncompressed files are split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwatch.llm.common import body
from mailwatch.llm.web_text import readable_text
from mailwatch.sources.tables import PAGES, read_table

VERSION = "WARC/1.1"
NO_DATE = "1970-01-01T00:00:00Z"
_BREAK, _GAP = "\r\n", "\r\n\r\n"


def record_id(*parts: Column) -> Column:
    """An id that depends on ``parts`` alone, written as a UUID."""
    digits = F.sha2(F.concat_ws("|", *parts), 256)
    return F.regexp_replace(F.substring(digits, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def page_responses(pages: DataFrame) -> DataFrame:
    """Stored pages as responses; their capture time and HTTP headers are unknown."""
    return pages.select(
        "page_id", record_id(F.lit("response"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), body("url")).alias("record_id"),
        body("url").alias("target_uri"), F.lit(NO_DATE).alias("date"), digest(body("html")).alias("digest"),
        F.lit("").alias("http_headers"), body("html").alias("payload"))


def read_responses(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The responses of the archive files under ``path``, plain or compressed, of any version 1.x.

    ``complete`` is false where a record isn't as long as it says: the file ends early, or a page itself
    holds the border between two records. That border is an empty line and ``WARC/1.``; where all records
    have one ``version`` ("WARC/1.0"), naming it makes the border longer, so that fewer pages hold it. A
    stated payload digest is kept.
    """
    border = f"{version}{_BREAK}" if version else "WARC/1."
    whole = spark.read.text(path, lineSep=_GAP + border).select(
        F.substring_index("value", _GAP, 1).alias("header"), "value")

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)

    length = F.coalesce(field("Content-Length").try_cast("bigint"), F.lit(0))
    after = F.expr("substring(value, length(header) + 5)")
    found = whole.where(F.lower(field("WARC-Type")) == "response").select(
        field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Date").alias("date"), field("WARC-Payload-Digest").alias("stated"), length.alias("length"),
        # The last record of a file still has the empty lines that end it.
        F.when(F.octet_length(after) > length, F.regexp_replace(after, r"(?:\r\n){1,2}\z", "")).otherwise(after).alias("block"))
    http = F.substring_index("block", _GAP, 1)
    return found.select("record_id", "target_uri", "date", "stated", http.alias("http_headers"),
                        F.expr(f"substring(block, length(substring_index(block, '{_GAP}', 1)) + 5)").alias("payload"),
                        (F.octet_length("block") == F.col("length")).alias("complete")).select(
        "record_id", "target_uri", "date", F.coalesce(F.nullif("stated", F.lit("")), digest(F.col("payload"))).alias("digest"),
        "http_headers", "payload", "complete")


def derived_records(responses: DataFrame, *keep: str) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response, with the columns ``keep``.

    ``header`` and ``block`` are the record as it stands in a file. A page without text gives an empty
    conversion; equal responses give equal records.
    """
    http = F.regexp_replace(F.regexp_replace("http_headers", r"\AHTTP/\S+[ \t]*", "status: "), r"(?m)^(?=\S)", "http-")
    facts = F.concat(F.lit("source-digest: "), F.col("digest"), F.lit(f"{_BREAK}source-length: "),
                     F.octet_length("payload").cast("string"), F.lit(_BREAK),
                     F.when(F.trim("http_headers") != "", F.concat(http, F.lit(_BREAK))).otherwise(""))
    texts = responses.select(*keep, F.col("record_id").alias("refers_to"), "date", F.col("digest").alias("source_digest"),
                             F.regexp_replace("target_uri", r"[\x00-\x20\x7F]+", "%20").alias("url"),
                             facts.alias("facts"), readable_text("payload").alias("text"))
    made = texts.select(*keep, "refers_to", "url", "date", "source_digest", F.inline(F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content_type"), F.col("facts").alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("text").alias("block")))))
    named = made.select("*", record_id(F.col("type"), F.col("refers_to")).alias("record_id"),
                        F.octet_length("block").cast("bigint").alias("content_length"), digest(F.col("block")).alias("block_digest"))
    lines = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "url",
             "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
             "Content-Length": "content_length"}
    header = F.concat_ws(_BREAK, F.lit(VERSION), *[F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in lines.items()])
    return named.select(*keep, "type", "record_id", "refers_to", "url", "source_digest", "content_length", "block_digest",
                        header.alias("header"), "block")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Records with ``header`` and ``block`` as archive files in the new folder ``path``."""
    lines = records.select(F.concat("header", F.lit(_GAP), "block", F.lit(_BREAK)))
    lines.write.text(path, compression=compression, lineSep=_BREAK)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived records of the whole ``pages`` table."""
    return derived_records(page_responses(read_table(spark, tables_dir, PAGES)), "page_id")
