"""All records, URLs and corrupt inputs in these tests are synthetic."""

import gzip
import io
import json
import time
import zlib
from html.parser import HTMLParser

import pytest

from tests.llm.corpora import read_parquet_rows
from wardflow import cli
from wardflow.llm import jobs
from wardflow.llm.derivatives import build_derivatives
from wardflow.llm.warc import (
    Message,
    digest,
    format_record,
    list_archives,
    iter_gzip_records,
    read_archives,
    split_records,
    write_archives,
)
from wardflow.llm.web_pages import (
    BLOCK_TAGS,
    decompress_payload,
    parse_html,
    decode_chunked,
)

HTML = """<!DOCTYPE html><html lang="fr"><head><title>Caf&eacute;  &amp; co</title><meta name=robots content='none'>
<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>hidden --><h1>Un <b>titre</b></h1>
<p>1 < 2,
   déjà<br>vu <a title="a>b" HREF="/x?a=1&amp;b=2">ici</a><td>fin"""
TEXT = "Un titre\n1 < 2, déjà\nvu ici fin"
MALFORMED_HTML_FRAGMENTS = [
    "<",
    "<a ",
    '<a b="',
    "<!--",
    "<script>",
    "<a b= ",
    "&",
    "<title></title ",
    "<style/>",
    "<pre>",
]


def make_response_record(name, body, *headers, kind="response", extra=()):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", name and f"<urn:{name}>"),
        ("WARC-Date", "2025-01-02T03:04:05Z"),
    ]
    return format_record(
        [*fields, ("WARC-Target-URI", f"https://example.org/{name}"), *extra], block
    )


def make_records_df(spark, records):
    return spark.createDataFrame(
        [(record, "clash") for record in records], "record binary, problem string"
    )


def get_content_block(record):
    message = Message.parse(bytes(record))
    return message.body[: int(message.by_name()["content-length"])]


class VisibleTextParser(HTMLParser):
    """Reference visible-text extractor built on the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.hidden = None
        self.verbatim = 0
        self.blocks = [[False, ""]]
        self.feed(html)
        self.close()
        lines = (
            text.strip("\n") if verbatim else " ".join(text.split())
            for verbatim, text in self.blocks
        )
        self.text = "\n".join(filter(None, lines))

    def handle_starttag(self, tag, attributes):
        self.hidden = self.hidden or (
            tag if tag in ("script", "style", "noscript", "template", "title") else None
        )
        self.verbatim += tag == "pre"
        self.handle_data(" " * (tag in ("td", "th")))
        self.blocks += [[self.verbatim, ""]] * (tag in BLOCK_TAGS and not self.hidden)

    def handle_endtag(self, tag):
        self.hidden = None if tag == self.hidden else self.hidden
        self.verbatim -= tag == "pre"
        self.blocks += [[self.verbatim, ""]] * (tag in BLOCK_TAGS and not self.hidden)

    def handle_data(self, data):
        self.blocks[-1][1] += "" if self.hidden else data


@pytest.mark.parametrize(
    "html, text",
    [
        ('<script src="a.js"/><p>stays</p><script>gone()</script>', "stays"),
        ("<p>before<svg><title/></svg><p>after", "before\nafter"),
        (
            "<p>a  b<pre>\nif x:\n    <b>y</b> &lt; 1\n\nz\n</pre>c\n d",
            "a b\nif x:\n    y < 1\n\nz\nc d",
        ),
        ("<pre/>a  b", "a b"),
    ],
)
def test_parses_self_closing_tags_and_preformatted_text(html, text):
    assert parse_html(html).text == VisibleTextParser(html).text == text


def test_excludes_content_of_self_closing_script_with_end_tag():
    assert parse_html("<script/>gone()</script>stays").text == "stays"


def test_decode_chunked_only_decodes_chunked_bodies():
    for body in (
        b"10\nreasons why this text is longer than sixteen bytes",
        b"10\nshort",
        b"0\nand more",
        b"a b\nc",
    ):
        assert decode_chunked(body) == body
    assert (
        decode_chunked(b"2\r\nab\r\n1\r\nc\r\n0\r\nExpires: 0\r\n\r\n")
        == decode_chunked(b"2\r\nab\r\n9\r\nc")
        == b"abc"
    )


@pytest.mark.side_by_side
def test_extracted_text_matches_stdlib_parser(spark, medium):
    pages = {
        f"p{page_id}": html
        for page_id, html in read_parquet_rows(medium, "pages", "page_id", "html")
    }
    records = [
        make_response_record(
            name, html.encode(), "Content-Type: text/html; charset=utf-8"
        )
        for name, html in pages.items()
    ]
    rows = (
        build_derivatives(make_records_df(spark, records))
        .where("record_type = 'conversion'")
        .collect()
    )
    texts = {
        row.refers_to[5:-1]: get_content_block(row.record).decode() for row in rows
    }
    assert texts == {name: VisibleTextParser(html).text for name, html in pages.items()}


@pytest.mark.side_by_side
def test_converts_large_compressed_page_without_truncation(spark):
    text = b"a line of plain text\n" * 3_500_000
    record = make_response_record(
        "huge",
        gzip.compress(text, 1),
        "Content-Type: text/plain",
        "Content-Encoding: gzip",
    )
    conversions_df = build_derivatives(make_records_df(spark, [record])).where(
        "record_type = 'conversion'"
    )
    assert conversions_df.select("block_digest", "problem").collect() == [
        (digest(text), None)
    ]


@pytest.mark.parametrize("place", [0, 12, 60, -6, -1])
def test_corrupt_gzip_member_affects_only_its_record(place):
    records = [make_response_record(f"r{n}", bytes(range(200)) * n) for n in range(100)]
    members = [bytearray(gzip.compress(record)) for record in records]
    members[2][place] ^= 0x55
    actual = list(iter_gzip_records(io.BytesIO(b"".join(members))))
    assert (
        actual[:2] + actual[3:] == records[:2] + records[3:] and actual[2] != records[2]
    )


def test_parse_html_extracts_visible_text_metadata_and_links():
    assert parse_html(HTML) == (
        TEXT,
        "Café & co",
        "fr",
        (("robots", "none"),),
        (("a", "/x?a=1&b=2"),),
    )


@pytest.mark.parametrize("piece", MALFORMED_HTML_FRAGMENTS)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html(piece * 200_000)
    assert time.process_time() - start_time < 5


@pytest.mark.side_by_side
def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    extra = [
        ("WARC-Payload-Digest", digest(HTML.encode())),
        ("X-Note", "one"),
        ("X-Note", "two\r\n folded"),
    ]
    source = make_response_record(
        "a",
        HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        extra=extra,
    )
    rows = sorted(build_derivatives(make_records_df(spark, [source, source])).collect())
    conversion, _, metadata, _ = rows
    assert rows == [conversion, conversion, metadata, metadata]
    assert get_content_block(conversion.record).decode() == TEXT
    assert (
        Message.parse(bytes(metadata.record)).by_name()["warc-concurrent-to"]
        == conversion.record_id
    )
    for row in (conversion, metadata):
        fields = Message.parse(bytes(row.record)).by_name()
        assert (fields["warc-type"], fields["warc-record-id"]) == (
            row.record_type,
            row.record_id,
        )
        assert (fields["warc-refers-to"], fields["warc-target-uri"]) == (
            "<urn:a>",
            "https://example.org/a",
        )
        assert (
            fields["warc-block-digest"]
            == row.block_digest
            == digest(get_content_block(row.record))
        )
        assert (fields["source-payload-digest"], row.source_block_digest) == (
            extra[0][1],
            digest(get_content_block(source)),
        )
    metadata_json = json.loads(get_content_block(metadata.record))
    assert metadata_json["warc_headers"][5:7] == [
        ["X-Note", "one"],
        ["X-Note", "two folded"],
    ]
    assert metadata_json["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert metadata_json["page"]["links"] == [["a", "/x?a=1&b=2"]]


@pytest.mark.side_by_side
def test_handles_encodings_and_corrupt_records(spark):
    compressed = gzip.compress(b"<p>packed")
    plain_text_header = "Content-Type: text/plain"
    chunks = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        make_response_record(
            "chunked", chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            "latin", b"caf\xe9", f"{plain_text_header}; charset=ISO-8859-1"
        ),
        make_response_record(
            "charset", b"caf\xe9", f"{plain_text_header}; charset=base64"
        ),
        make_response_record("empty", b"", "Content-Type: text/html"),
        make_response_record("long", b"<p>word " * 300_000),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record(
            "bomb",
            gzip.compress(bytes(2000)),
            plain_text_header,
            "Content-Encoding: gzip",
        ),
        make_response_record(
            "altered",
            b"text",
            plain_text_header,
            extra=[("WARC-Block-Digest", digest(b"other"))],
        ),
        make_response_record("request", b"", kind="request"),
        make_response_record("cut", b"a long body")[:-9],
        make_response_record(None, b""),
        None,
    ]
    rows = build_derivatives(
        make_records_df(spark, records), max_unpacked_bytes=1000
    ).collect()
    texts = {
        row.refers_to[5:-1]: get_content_block(row.record).decode()
        for row in rows
        if row.record_type == "conversion"
    }
    assert texts.pop("long").split("\n") == ["word"] * 300_000
    assert texts == {
        "chunked": "packed",
        "latin": "café",
        "charset": "caf�",
        "empty": "",
        "altered": "text",
    }
    assert sum(row.record_type == "metadata" for row in rows) == 8
    assert {(row.problem, row.refers_to) for row in rows if row.problem} == {
        ("too_large", "<urn:bomb>"),
        ("digest_mismatch", "<urn:altered>"),
        ("incomplete", "<urn:cut>"),
        ("no_record_id", None),
        ("not_warc", None),
    }


@pytest.mark.side_by_side
def test_archives_round_trip_records(spark, tmp_path):
    records = [
        make_response_record(f"r{n}", b"WARC/1.1\r\n\r\n" * n + bytes(range(n)))
        for n in range(60)
    ]
    archive_dir = str(tmp_path / "crawl one")
    archives_df = write_archives(
        make_records_df(spark, [*records, None]).repartition(2),
        archive_dir,
        archive_bytes=2000,
    )
    assert archives_df.count() == list_archives(spark, archive_dir).count() > 2
    assert sorted(
        bytes(row.record)
        for row in read_archives(list_archives(spark, archive_dir)).collect()
    ) == sorted(records)
    with pytest.raises(FileExistsError):
        write_archives(make_records_df(spark, records), archive_dir)

    (tmp_path / "plain.warc").write_bytes(b"stray line\n".join(records))
    assert [
        bytes(row.record)
        for row in sorted(read_archives(list_archives(spark, str(tmp_path))).collect())
    ] == records


def test_cli_writes_derived_archives(spark, tmp_path, output, capsys):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(make_response_record("a", HTML.encode()))
    )
    cli.main(["derive_archives", str(tmp_path), "--output", output], modules=[jobs])
    assert "<urn:a>" in capsys.readouterr().out
    (conversion,) = read_archives(
        list_archives(spark, f"{output}/conversion")
    ).collect()
    assert get_content_block(conversion.record).decode() == TEXT


def test_truncated_archive_ends_with_incomplete_record():
    records = [make_response_record(f"r{n}", bytes(range(200))) for n in range(3)]
    actual = list(
        split_records(
            gzip.GzipFile(
                fileobj=io.BytesIO(b"".join(map(gzip.compress, records))[:-60])
            )
        )
    )
    assert (
        actual[:2] == records[:2]
        and len(actual) == 3
        and records[2][:-4].startswith(actual[2])
    )


@pytest.mark.side_by_side
def test_empty_input_produces_no_archives_or_derivatives(spark, output):
    assert (
        build_derivatives(
            read_archives(write_archives(make_records_df(spark, []), output))
        ).collect()
        == []
    )


def test_decompress_payload_handles_multiple_members_and_encodings():
    parts = [f"<p>part {i}".encode() for i in range(5000)]
    payload = b"".join(parts)
    members = b"".join(map(gzip.compress, parts))
    assert (
        decompress_payload(members, "gzip")
        == decompress_payload(members + b"\r\n", "x-gzip")
        == payload
    )
    assert (
        decompress_payload(zlib.compress(members), "gzip, identity, deflate") == payload
    )
    assert (
        decompress_payload(zlib.compress(payload, wbits=-zlib.MAX_WBITS), "deflate")
        == payload
    )
    assert decompress_payload(gzip.compress(b""), "gzip") == b""
    for limit in (0, len(parts[0]), 20_000, len(payload)):
        assert decompress_payload(members, "gzip", limit) == payload[: limit + 1]
    assert decompress_payload(members[:-3], "gzip") is None
    assert decompress_payload(members, "br, gzip") is None


@pytest.mark.side_by_side
def test_converts_multi_member_gzip_page_completely(spark):
    body = gzip.compress(b"<p>one") + gzip.compress(b"<p>two")
    record = make_response_record(
        "members", body, "Content-Type: text/html", "Content-Encoding: gzip"
    )
    conversion = (
        build_derivatives(make_records_df(spark, [record]))
        .where("record_type = 'conversion'")
        .first()
    )
    assert (get_content_block(conversion.record), conversion.problem) == (
        b"one\ntwo",
        None,
    )
