"""Tests for WARC processing. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import time
import uuid
import zlib
from collections import Counter
from html.parser import HTMLParser

import pytest
import zstandard

from tests.llm.support import (
    get_executed_plan,
    generate_text,
    table,
    with_clashing_columns,
)
from wardcast.llm import warc
from wardcast.llm.payloads import read_payload

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute; \n list</title><meta name="a" content="b > c">'
    '<script>var p = "</p>";</script><style>p {}</style><!-- <p>gone</p> -->'
    "<p>Thé <b>bo</b>ld 1 < 2<br>next &lt;p&gt;<A class=x HREF='/to?a=1&amp;b'>a <i>link</i></a>"
)
EXPECTED_TEXT = "Café list\nThé bold 1 < 2\nnext <p>a link"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    **overrides,
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode("latin-1") + payload
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": f"http://example.org/é/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(payload),
        "content-length": len(block),
    } | {key.replace("_", "-"): value for key, value in overrides.items()}
    lines = "".join(
        f"{key}: {value}\r\n"
        for key, value in warc_headers.items()
        if value is not None
    )
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def encode_chunked(data: bytes) -> bytes:
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (data[:11], data[11:], b"")
    )


RECORDS = [
    record(
        "plain",
        SAMPLE_HTML.encode(),
        "Set-Cookie: a=1\r\nSet-Cookie: b=2;\r\n  path=/\r\nX: caf\xe9",
    ),
    record(
        "latin",
        SAMPLE_HTML.encode("latin-1"),
        "Content-Type: TEXT/HTML; charset=ISO-8859-1",
    ),
    record(
        "packed",
        encode_chunked(gzip.compress(SAMPLE_HTML.encode())),
        "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
    ),
    record("text", b"as\r\n\r\nWARC/1.0\r\nit <is>", "Content-Type: text/plain"),
    record("empty", b"", WARC_Block_Digest=None, WARC_Target_URI=None),
    record("long", b"<p>word " * 200_000),
    record("image", b"\x89PNG\xff\r\n\r\n", "Content-Type: image/png"),
    record("unreadable", b"not gzip", "Content-Encoding: gzip"),
    record("forged", b"<p>x", WARC_Payload_Digest=sha1(b"other")),
    record("request", b"", WARC_Type="request"),
]


@pytest.fixture(scope="module")
def derived(spark):
    edge_cases = [
        record("cut", b"<p>cut off here")[:-9],
        RECORDS[3],
        None,
        b"",
        b"\xff no record",
    ]
    records_df = table(
        spark, "record binary", [(value,) for value in RECORDS + edge_cases]
    )
    return warc.derive_records(with_clashing_columns(records_df))


@pytest.fixture(scope="module")
def by_name(derived):
    return {(row.refers_to[10:-1], row.warc_type): row for row in derived.collect()}


def test_extracts_text_from_responses(by_name):
    texts = {
        name: row.content
        for (name, warc_type), row in by_name.items()
        if warc_type == "conversion"
    }
    assert texts == {
        **dict.fromkeys(["plain", "latin", "packed"], EXPECTED_TEXT),
        "text": "as\r\n\r\nWARC/1.0\r\nit <is>",
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
        "forged": "x",
        "cut": "cut off",
    }
    names_with_metadata = {
        name for name, warc_type in by_name if warc_type == "metadata"
    }
    assert names_with_metadata == {*texts, "image", "unreadable"}


def test_metadata_preserves_response_headers(by_name):
    metadata = json.loads(by_name["plain", "metadata"].content)
    lines = [f"{field['name']}: {field['value']}" for field in metadata["warc_headers"]]
    assert lines == RECORDS[0].split(b"\r\n\r\n")[0].decode().splitlines()[1:]
    values = [field["value"] for field in metadata["http_headers"]]
    assert values == ["a=1", "b=2; path=/", "caf\ufffd"]
    assert metadata["http_status"] == 200
    assert metadata["page"] == {
        "title": "Café list",
        "metas": [{"name": "a", "content": "b > c"}],
        "links": [{"url": "/to?a=1&b", "text": "a link"}],
    }
    assert "error" in json.loads(by_name["unreadable", "metadata"].content)["page"]


def test_derived_records_have_valid_references_and_digests(by_name):
    for (name, warc_type), row in by_name.items():
        fields = dict(line.split(": ", 1) for line in row.header.splitlines()[1:-1])
        assert fields["WARC-Refers-To"] == f"<urn:test:{name}>"
        assert fields["WARC-Block-Digest"] == sha1(row.content.encode())
        assert int(fields["Content-Length"]) == len(row.content.encode())
        assert uuid.UUID(fields["WARC-Record-ID"][1:-1]).version == 8
        assert row.is_intact == (name not in ("forged", "cut"))
        if warc_type == "conversion":
            assert by_name[name, "metadata"].concurrent_to == row.record_id
    assert by_name["plain", "conversion"].source_payload_digest == sha1(
        SAMPLE_HTML.encode()
    )
    assert by_name["forged", "conversion"].source_payload_digest == sha1(b"other")


def test_only_duplicate_responses_share_ids_and_plan_has_no_shuffle(derived):
    id_counts = Counter(row.record_id for row in derived.collect())
    assert Counter(id_counts.values()) == {1: 16, 2: 2}
    assert (
        "Exchange" not in get_executed_plan(derived)
        and get_executed_plan(derived).count("ArrowEvalPython") == 1
    )
    assert (
        warc.derive_records(table(derived.sparkSession, "record binary", [])).collect()
        == []
    )


def test_warc_files_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(RECORDS[:4]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS[4:])))
    records_df = warc.read_records(spark, str(tmp_path / "in"))
    assert sorted(row.record for row in records_df.collect()) == sorted(
        r[:-4] for r in RECORDS
    )

    derived_df = warc.derive_records(records_df)
    warc.write_records(derived_df, str(tmp_path / "out"))
    written_rows = warc.read_records(spark, str(tmp_path / "out")).collect()
    expected = [(row.header + row.content).encode() for row in derived_df.collect()]
    assert sorted(row.record for row in written_rows) == sorted(expected)


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a href="', "<!--", "<script ", "<a href=x>", "&#9"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start = time.process_time()
    assert "text" in read_payload(unit.encode() * 100_000, None, None)
    assert time.process_time() - start < 10


def extract_texts_and_errors(
    spark, records: list[bytes], **options
) -> dict[str, tuple]:
    derived_df = warc.derive_records(
        table(spark, "record binary", list(zip(records))), **options
    )
    contents = {
        (row.refers_to[10:-1], row.warc_type): row.content
        for row in derived_df.collect()
    }
    return {
        name: (
            contents.get((name, "conversion")),
            json.loads(content)["page"].get("error"),
        )
        for (name, warc_type), content in contents.items()
        if warc_type == "metadata"
    }


def test_malformed_responses_return_text_or_error(spark):
    text = generate_text(0, 2_000)
    gzip_headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    bare_lf_record = record("bare", b"<p>a\r\n\r\nb", content_length=None).replace(
        b"\r\n", b"\n", 11
    )
    records = [
        bare_lf_record,
        record("endless", b"", content_length=None).rstrip(),
        record("half", gzip.compress(text.encode())[:2_000], gzip_headers),
        record("bomb", gzip.compress(bytes(10**6)), gzip_headers),
        record(
            "chunk",
            encode_chunked(b"<p>first, second")[:16],
            "Transfer-Encoding: chunked",
        ),
        record("xhtml", b'<script src="a.js"/><p>seen<script>hidden</script>'),
    ]
    actual = extract_texts_and_errors(spark, records, max_inflated_bytes=100_000)
    truncated_text, error = actual.pop("half")
    assert (
        len(truncated_text) > 5_000
        and text.startswith(truncated_text)
        and "cut off" in error
    )
    assert actual == {
        "bare": ("a b", None),
        "endless": (None, "the HTTP header does not end"),
        "bomb": (None, "the payload inflates beyond the limit"),
        "chunk": ("first, s", "the chunked payload is cut off"),
        "xhtml": ("seen", None),
    }


def test_extracted_words_match_stdlib_parser_across_encodings_and_charsets(spark):
    class ReferenceTextExtractor(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.cdata_elem else data

    encodings = [
        ("identity", bytes),
        ("gzip", lambda data: gzip.compress(data[:99]) + gzip.compress(data[99:])),
        ("deflate", zlib.compress),
        ("deflate", lambda data: zlib.compress(data, wbits=-15)),
        ("zstd, chunked", lambda data: encode_chunked(zstandard.compress(data))),
    ]
    templates = [
        "<p>{}</p>",
        "<b title='>'>{} é</b>",
        "<!-- {} -->",
        "<style>{}</style>",
        "{} &amp;",
    ]
    rng, records, expected = random.Random(0), [], {}
    for n in range(60):
        page = " ".join(
            rng.choice(templates).format(generate_text(rng.random(), 40))
            for _ in range(30)
        )
        (encoding, compress), charset = (
            encodings[n % 5],
            ["utf-8", "utf-8-sig", "utf-16"][n % 3],
        )
        records.append(
            record(
                str(n), compress(page.encode(charset)), f"Content-Encoding: {encoding}"
            )
        )
        (parser := ReferenceTextExtractor()).feed(f"{page} ")
        expected[str(n)] = (parser.text.split(), None)
    actual = extract_texts_and_errors(spark, records)
    assert {
        name: (text.split(), error) for name, (text, error) in actual.items()
    } == expected


def test_corrupt_file_is_reported_without_affecting_other_files(spark, tmp_path):
    gzip_members = list(map(gzip.compress, RECORDS[:3]))
    (tmp_path / "good.warc.gz").write_bytes(gzip_members[0])
    (tmp_path / "bad.warc.gz").write_bytes(gzip_members[1] + gzip_members[2][:50])
    rows = warc.read_records(spark, str(tmp_path)).collect()
    assert {row.record for row in rows if not row.error} == {
        r[:-4] for r in RECORDS[:2]
    }
    assert [row.path.rpartition("/")[2] for row in rows if row.error] == ["bad.warc.gz"]


def test_large_payload_is_fully_decompressed_when_no_limit_is_set():
    compressed = zstandard.compress(b"a" * (129 << 20))
    assert len(read_payload(compressed, "text/plain", "zstd")["text"]) == 129 << 20


def test_read_payload_handles_untrusted_input():
    assert (
        "limit"
        in read_payload(gzip.compress(bytes(10**6)), None, "gzip", 1_000)["error"]
    )
    assert "unsupported" in read_payload(b"x", None, "br")["error"]
    assert read_payload(b"x", "text/plain; charset=no-such", None) == {"text": "x"}
    assert read_payload(b"+2AA-", "text/plain; charset=utf-7", None) == {"text": "?"}
