"""Archive records and page languages on small made-up pages, odd rows included."""

import hashlib
import random

import pytest

from mailwatch.llm import languages, warc
from mailwatch.llm.web_text import readable_text

PAGES = "page_id bigint, url string, html string, type string, date int"
# Made-up pages.
HTML = {
    1: "<html><head><title>A &amp; B</title><script>if (a<b) x('</p>')</script></head><body><p>one\n two<b>3</b></p>"
       "<!-- <p>no --><ul><li>x</li><li>&lt;b&gt; &eacute;&#8364;</li></ul>1 < 2</body></html>",
    2: None, 3: "", 4: "no tags", 5: "<p>shown<script>never closed <p>hidden", 6: "<style-x>kept</style-x>\x01<br/><br>end",
}
TEXT = {1: "A & B\none two3\nx\n<b> é€\n1 < 2", 2: "", 3: "", 4: "no tags", 5: "shown", 6: "kept\nend"}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, None if i == 4 else f"http://a.test/{i}\r\nX: y", html, "t", 7) for i, html in HTML.items()]
    return spark.createDataFrame([*rows, rows[0], (None, None, "<p>no id", None, None)], PAGES)


def test_readable_text_is_what_a_reader_sees(pages):
    got = {r.page_id: r.text for r in pages.select("page_id", readable_text("html").alias("text")).collect()}
    assert got == TEXT | {None: "no id"}


def test_each_page_gives_linked_metadata_and_text(pages):
    rows = warc.derived_records(warc.page_responses(pages), "page_id").collect()
    assert len(rows) == 2 * (len(HTML) + 2)
    for r in rows:
        block = r.block.encode()
        assert r.content_length == len(block) and r.block_digest == "sha256:" + hashlib.sha256(block).hexdigest()
        assert r.header.split("\r\n")[0] == "WARC/1.1" and f"WARC-Refers-To: {r.refers_to}" in r.header.split("\r\n")
        assert "\r\nX: y" not in r.header
        source = "sha256:" + hashlib.sha256((HTML.get(r.page_id, "<p>no id") or "").encode()).hexdigest()
        assert r.source_digest == source
        assert r.block == TEXT.get(r.page_id, "no id") if r.type == "conversion" else f"source-digest: {source}\r\n" in r.block
    assert len({r.record_id for r in rows}) == 2 * (len(HTML) + 1)  # the repeated page repeats its ids
    assert warc.derived_records(warc.page_responses(pages.limit(0))).count() == 0


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_files_are_read_and_written_whole(spark, tmp_path, compression):
    def record(kind, number, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:{number}>\r\nWARC-Target-URI: http://a.test/{number}\r\n"
                f"WARC-Date: 2024-01-0{number}T00:00:00Z\r\n" + ("WARC-Payload-Digest: sha1:ABC\r\n" if number == 2 else "")
                + f"Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n")

    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Made-Up: é\r\n\r\n"
    bodies = {2: "<p>über\r\n\r\nuns</p>\r\n", 3: "", 4: "<p>WARC/1.0 is a format</p>"}
    content = record("warcinfo", 1, "software: made up") + "".join(record("response", n, http + b) for n, b in bodies.items())
    source = tmp_path / "in.warc"
    source.write_bytes(content.encode())
    found = warc.read_responses(spark, str(source))
    rows = {int(r.record_id[10:-1]): r for r in found.collect()}
    assert {n: r.payload for n, r in rows.items()} == bodies and all(r.complete for r in rows.values())
    assert rows[2].digest == "sha1:ABC" and rows[3].digest == "sha256:" + hashlib.sha256(b"").hexdigest()

    records = warc.derived_records(found)
    facts = {r.refers_to: r.block for r in records.where("type = 'metadata'").collect()}
    assert facts["<urn:uuid:2>"] == ("source-digest: sha1:ABC\r\nsource-length: 21\r\nhttp-status: 200 OK\r\n"
                                     "http-Content-Type: text/html\r\nhttp-X-Made-Up: é\r\n")
    out = str(tmp_path / "out")
    warc.write_records(records, out, compression)
    text = sorted(r.value for r in spark.read.text(out, lineSep="\r\n\r\nWARC/1.1\r\n").collect())
    assert len(text) == 6 and sum("\r\n\r\nüber uns" in t for t in text) == 1


def test_archive_files_of_every_version_are_read(spark, tmp_path):
    # Made-up records: one file of version 1.1, one that mixes versions.
    def record(version, kind, number):
        return (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\nContent-Length: 22\r\n\r\n"
                f"HTTP/1.1 200 OK\r\n\r\np{number:02}\r\n\r\n")

    (tmp_path / "new.warc").write_bytes("".join(record("1.1", "response" if n else "warcinfo", n) for n in range(3)).encode())
    (tmp_path / "both.warc").write_bytes((record("1.0", "response", 3) + record("1.1", "response", 4) + record("1.0", "response", 5)).encode())
    rows = warc.read_responses(spark, str(tmp_path)).collect()
    assert sorted((r.record_id, r.payload, r.complete) for r in rows) == [(f"<{n}>", f"p{n:02}", True) for n in range(1, 6)]


# A few made-up words for each language.
WORDS = {"de": "und der nicht straße über schön wird", "en": "the and which thing would through there",
         "es": "que los señor está muy también donde", "fr": "les où très être cette dans voilà"}


def test_languages_fuse_text_markup_address_and_host(spark):
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    docs = spark.createDataFrame([(text(lang, 60), lang) for lang in WORDS for _ in range(20)] + [(None, "de"), ("x", None), ("y", "zz")],
                                 "text string, lang string")
    rows = [(n, f"http://{lang}{n % 3}.test/", f"<html lang=en><p>{text(lang, 40)}", lang) for n, lang in enumerate(list(WORDS) * 10)]
    rows += [(100, "http://fr1.test/x", None, "fr"), (101, "http://new.test/", '<html class="a" lang="es-MX">', "es"),
             (102, "https://me@shop.de:80/", "", "de"), (103, None, "<p>" + text("fr", 300_000), "fr")]
    pages = spark.createDataFrame([*rows, (None, None, None, None)], "page_id bigint, url string, html string, host string")
    got = languages.page_languages(pages, docs).collect()
    assert len(got) == len(rows) + 1 and all(0 < r.probability <= 1 for r in got)
    found = {r.page_id: r.lang for r in got}
    assert {n: found[n] for n, *_ in rows} == {n: lang for n, _, _, lang in rows}
    assert languages.page_languages(pages.limit(0), docs).count() == 0
    assert languages.page_languages(pages, docs.limit(0)).count() == len(got)


def test_country_suffixes_speak_for_a_language(spark):
    hosts = {"a.co.uk": "en", "b.us": "en", "c.ie": "en", "d.at": "de", "e.de": "de", "f.com.mx": "es", "g.com.ar": "es", "h.fr": "fr"}
    pages = spark.createDataFrame([(host, f"http://{host}/", "") for host in hosts], "page_id string, url string, html string")
    docs = spark.createDataFrame([], "text string, lang string")
    assert {r.page_id: r.lang for r in languages.page_languages(pages, docs).collect()} == hosts


def test_languages_come_from_the_labels(spark):
    words = {**WORDS, "pt": "não você então também isso uma são"}
    docs = spark.createDataFrame([(f"{text} {text}", lang) for lang, text in words.items()] * 9, "text string, lang string")
    pages = [(lang, f"http://{lang}.test/", f"<p>{text} {text}") for lang, text in words.items()]
    got = languages.page_languages(spark.createDataFrame(pages * 2, "page_id string, url string, html string"), docs).collect()
    assert len(got) == 2 * len(words) and all(r.page_id == r.lang for r in got)
