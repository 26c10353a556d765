"""Derive metadata and plain-text records from web archive responses (WARC, ISO 28500).

Each response produces a JSON ``metadata`` record with all its WARC and HTTP headers, its digests,
and the page's title, meta tags and links. HTML and plain-text payloads also produce a
``conversion`` record with the text, which the metadata references in ``WARC-Concurrent-To``. Both
reference the response in ``WARC-Refers-To``. Ids and dates are derived from the response, so reruns
produce byte-identical records.

Records are parsed, hashed and assembled with built-in Spark functions, without a shuffle. Only the
payload is processed in Python.
"""

import gzip
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    instr,
    isnotnull,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha1,
    sha2,
    stack,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from wardcast.llm.payloads import PAGE_SCHEMA, read_payload

END_OF_LINE = "\r\n"
BLANK_LINE = 2 * END_OF_LINE

# Base32 alphabets: Spark's conv() output, then RFC 4648.
_BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:\s*([0-9]{1,10})\s", re.I)
_RECORDS_PER_BATCH = 64
_FILE_ROW = pa.struct(
    {"record": pa.binary(), "path": pa.string(), "error": pa.string()}
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per binary ``record``, with its ``path``.

    Each task holds one raw file in memory and decompresses a few records at a time. A corrupt gzip
    stream yields the records before the corruption, then one row with an ``error`` and no record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for rows in batched(
                    _iter_file_rows(name, content.as_buffer()), _RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, _FILE_ROW))

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(
        split_files, from_arrow_type(_FILE_ROW)
    )


def derive_records(
    records: DataFrame, max_inflated_bytes: float = math.inf
) -> DataFrame:
    """Return one row per derived record, given one complete WARC ``record`` per input row.

    ``header`` and ``content`` form the new record; the other columns expose its fields.
    ``is_intact`` indicates whether the response matches its declared length and SHA-1 digests.
    Corrupt responses are still converted, and their declared digests are passed through unchanged.

    Null rows, non-response records and non-WARC data are dropped. Duplicate responses produce
    duplicate records. An empty page produces empty text, and an unreadable payload produces only a
    metadata record with the error. Fields missing from the response are omitted. Empty input
    produces no records.

    Payloads are never truncated. Set ``max_inflated_bytes`` to guard against decompression bombs;
    a payload whose decompressed size exceeds it is treated as unreadable.
    """
    responses = _parse_responses(
        records.select(col("record").cast("binary")), max_inflated_bytes
    )
    source_cols = {
        "refers_to": _get_header_field("warc", "WARC-Record-ID"),
        "target_uri": _get_header_field("warc", "WARC-Target-URI"),
        "warc_date": _get_header_field("warc", "WARC-Date"),
        "source_block_digest": coalesce(_declared_digest("Block"), "block_digest"),
        "source_payload_digest": coalesce(
            _declared_digest("Payload"), "payload_digest"
        ),
        "is_intact": col("is_whole")
        & _digest_matches("Block")
        & _digest_matches("Payload"),
    }
    id_seed = concat_ws(" ", "refers_to", "target_uri", "warc_date", "block_digest")
    id_cols = {
        "metadata_id": record_id(concat(lit("metadata "), id_seed)),
        "text_id": when(
            isnotnull("page.text"), record_id(concat(lit("text "), id_seed))
        ),
    }
    sources = responses.withColumns(source_cols).withColumns(id_cols)
    stacked_records = stack(
        lit(2),
        *(
            lit("metadata"),
            "metadata_id",
            "text_id",
            lit("application/json"),
            _metadata(),
        ),
        *(lit("conversion"), "text_id", lit(None), lit("text/plain"), "page.text"),
    ).alias("warc_type", "record_id", "concurrent_to", "content_type", "content")
    header = record_header(
        {
            "WARC-Type": "warc_type",
            "WARC-Record-ID": "record_id",
            "WARC-Date": "warc_date",
            "WARC-Target-URI": "target_uri",
            "WARC-Refers-To": "refers_to",
            "WARC-Concurrent-To": "concurrent_to",
            "WARC-Source-Block-Digest": "source_block_digest",
            "WARC-Source-Payload-Digest": "source_payload_digest",
            "WARC-Block-Digest": "block_digest",
            "Content-Type": "content_type",
            "Content-Length": octet_length("content"),
        }
    )
    derived = sources.select(stacked_records, *source_cols).where(isnotnull("content"))
    return derived.withColumn("block_digest", digest("content")).withColumn(
        "header", header
    )


def write_records(derived: DataFrame, path: str) -> None:
    """Write the output of :func:`derive_records` as gzipped WARC files, partitioned by type."""
    records = derived.select("warc_type", concat("header", "content"))
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def record_header(fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC header from the non-null ``fields``, including the trailing blank line."""
    lines = (
        concat(lit(f"{name}: "), translate(value, END_OF_LINE, "  "))
        for name, value in fields.items()
    )
    return concat(concat_ws(END_OF_LINE, lit("WARC/1.1"), *lines), lit(BLANK_LINE))


def digest(data: Column | str) -> Column:
    """Compute the conventional WARC digest: a Base32 SHA-1, encoded 40 bits at a time."""
    groups = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    digits = array_join(transform(groups, lambda g: lpad(conv(g, 16, 32), 8, "0")), "")
    return concat(lit("sha1:"), translate(digits, *_BASE_32))


def record_id(name: Column) -> Column:
    """Build a deterministic UUID from the hash of ``name`` (RFC 9562, version 8)."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _parse_responses(records: DataFrame, max_inflated_bytes: float) -> DataFrame:
    page_type = to_arrow_type(StructType.fromDDL(PAGE_SCHEMA))

    @arrow_udf(PAGE_SCHEMA)
    def read_payloads(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (payloads, content_types, encodings)
        )
        return pa.array(
            map(read_payload, *columns, repeat(max_inflated_bytes)), page_type
        )

    is_response = col("warc_head").rlike(
        r"(?is)\AWARC/.*\nWARC-Type:[ \t]*response(?!\S)"
    )
    length = _get_header_field("warc", "Content-Length").try_cast("int")
    block = _extract_body("record", "warc_head", coalesce(length, F.length("record")))
    payload = _extract_body("block", "http_head", F.length("block"))
    is_http = startswith(col("block"), lit(b"HTTP/"))
    encodings = (
        _get_header_field("http", f"{kind}-Encoding")
        for kind in ("Content", "Transfer")
    )
    content_type = when(is_http, _get_header_field("http", "Content-Type")).otherwise(
        _get_header_field("warc", "Content-Type")
    )
    return (
        records.withColumn("warc_head", _extract_header("record"))
        .where(is_response)
        .withColumn("warc", _parse_header_fields("warc_head"))
        .withColumn("block", coalesce(block, lit(b"")))
        .withColumn("http_head", when(is_http, _extract_header("block")))
        .withColumn("http", _parse_header_fields("http_head"))
        .withColumn("payload", when(is_http, payload).otherwise(col("block")))
        .select(
            "warc",
            "http",
            regexp_extract("http_head", r"\A\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            length.eqNullSafe(F.length("block")).alias("is_whole"),
            digest("block").alias("block_digest"),
            digest("payload").alias("payload_digest"),
            read_payloads("payload", content_type, concat_ws(",", *encodings)).alias(
                "page"
            ),
        )
    )


def _extract_header(message: str) -> Column:
    """Return everything before the first blank line, with either CRLF or LF line endings.

    Spark searches the raw bytes, so this works regardless of the character encoding.
    """
    before_crlf = substring_index(col(message).cast("string"), "\n\r\n", 1)
    return substring_index(before_crlf, "\n\n", 1)


def _extract_body(message: str, header: str, length: Column) -> Column:
    """Return the body after the header's blank line, or null if there is no blank line."""
    offset = octet_length(header)
    sep_len = when(substring(message, offset + 2, 1) == lit(b"\r"), 3).otherwise(2)
    return when(
        offset < F.length(message), substring(message, offset + sep_len + 1, length)
    )


def _parse_header_fields(header: str) -> Column:
    """Parse header lines into ``name``/``value`` structs, preserving order and duplicates."""
    unfolded = regexp_replace(make_valid_utf8(header), r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")),
        lambda line: struct(
            substring_index(line, ":", 1).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )


def _get_header_field(fields: str, name: str) -> Column:
    return get(
        F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0
    ).value


def _declared_digest(part: str) -> Column:
    return _get_header_field("warc", f"WARC-{part}-Digest")


def _digest_matches(part: str) -> Column:
    """Check the declared digest against the computed one. True if no Base32 SHA-1 is declared."""
    declared = lower(regexp_substr(_declared_digest(part), lit(r"(?i)\Asha1:.{32}\z")))
    return coalesce(declared == lower(f"{part.lower()}_digest"), lit(True))


def _metadata() -> Column:
    fields = {
        "warc_headers": col("warc"),
        "http_status": col("status"),
        "http_headers": col("http"),
        "measured": struct("block_digest", "payload_digest", "is_intact"),
        "page": col("page").dropFields("text"),
    }
    return to_json(struct(*(value.alias(name) for name, value in fields.items())))


def _iter_file_rows(path: str, content: pa.Buffer) -> Iterator[tuple]:
    try:
        for record in _split_records(content):
            yield record, path, None
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        yield None, path, str(error)


def _split_records(content: pa.Buffer) -> Iterator[bytes]:
    """Yield each WARC record, skipping data between records. Raises on a corrupt gzip stream."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip(b"\r\n"):
                header_lines.append(stream.readline())
            header = b"".join(header_lines)
            length_match = _CONTENT_LENGTH.search(header)
            yield header + stream.read(int(length_match[1]) if length_match else 0)
