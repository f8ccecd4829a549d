"""Read and write WARC 1.1 web archives in which each record is a separate gzip member."""

import base64
import gzip
import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    sha2,
    struct,
    substring_index,
    unhex,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft.llm.words import batch_by_bytes
from tablecraft.operators.joins import Lookup

# Matches both third-party archives and the part files written by ``write_archives``.
ARCHIVE_GLOB = "{*.warc.gz,part-*}"
# Archives are read and written whole, so the archive size bounds task memory usage.
ARCHIVE_BYTES = 32 << 20
MIN_REVISIT_BYTES = 1000
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_FIELDS = """
    page_id bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, archive string, offset bigint, length bigint"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response, and the rest as revisits that refer to it. Rows tied for the highest ID are all
    responses, and null IDs sort lowest. Null HTML becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and a missing ``fetched_at`` defaults to the Unix epoch. Pages are never split across
    records, extra columns are ignored, and empty input produces no archives.

    Archives keep the ``part-*.txt`` file names committed by their tasks, and the capture index uses those
    names. Renaming them to ``.warc.gz`` would copy every file on an object store.
    """
    fetch_time = lit(None) if fetched_at is None else fetched_at
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit(UNKNOWN_URL)).cast("binary").alias("url"),
        zeroifnull(unix_seconds(fetch_time.cast("timestamp"))).alias("seconds"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "seconds")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )

    def serialize_archives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        for members in batch_by_bytes(
            (_build_capture_record(**row) for row in rows), archive_bytes
        ):
            yield pa.record_batch(
                {"content": pa.array([_build_archive(members)[:-1]], pa.binary())}
            )

    # Spark's text writer supports every file system and commits each task exactly once. It appends a line
    # separator to each row, so each archive's trailing zero byte is dropped above and restored by ``lineSep``.
    archives = (
        Lookup.of(originals, "digest")
        .attach(captures)
        .drop("digest")
        .mapInArrow(serialize_archives, "content binary")
    )
    archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, lineSep="\0")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in ``input_dir`` as ``RECORD_FIELDS`` plus a ``payload`` column.

    A revisit has a null payload but reports the size and digest of the original. A truncated archive
    or a payload digest mismatch raises an error.
    """
    schema = StructType.fromDDL(f"{RECORD_FIELDS}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive_name, content in iter_archive_contents(batches):
            for record, payload in read_captures(archive_name, content):
                records.append(record | {"payload": payload})
                buffered_bytes += 1000 + len(payload or b"")
                if buffered_bytes >= 1 << 22:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return scan_archives(spark, input_dir).mapInArrow(parse_archives, schema)


def scan_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the file ``name`` and binary ``content`` of each archive in ``input_dir``."""
    archives = spark.read.load(input_dir, "binaryFile", pathGlobFilter=ARCHIVE_GLOB)
    return archives.select(substring_index("path", "/", -1).alias("name"), "content")


def iter_archive_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    """Yield each archive's name and a zero-copy view of its content from ``scan_archives`` batches."""
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            yield name.as_py(), memoryview(content.as_buffer())


def read_captures(
    archive_name: str, content: bytes | memoryview
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield the ``RECORD_FIELDS`` metadata and payload of each response and revisit record in an archive."""
    for offset, length, record in _members(archive_name, content):
        warc_headers, body = _split_header(record)
        if warc_headers.get("warc-type") not in ("response", "revisit"):
            continue
        block = body[: int(warc_headers["content-length"])]
        if len(body) != len(block) + len(_BLANK_LINE):
            raise ValueError(
                f"{archive_name} at {offset}: a gzip member must hold exactly one record"
            )
        http_headers, payload = (
            _split_header(block) if block.startswith(b"HTTP/") else ({}, block)
        )
        declared_digest = _parse_sha1_digest(
            warc_headers.get("warc-payload-digest", "")
        )
        if warc_headers["warc-type"] == "revisit":
            payload_bytes = _parse_int(http_headers.get("content-length"))
            digest = declared_digest
            payload = None
        else:
            payload_bytes = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
            if declared_digest not in (None, digest):
                raise ValueError(
                    f"{archive_name} at {offset}: the payload does not match its digest"
                )
        metadata = {
            "page_id": _parse_int(warc_headers.get("page-id")),
            "url": warc_headers.get("warc-target-uri", UNKNOWN_URL).strip("<>"),
            "date": warc_headers.get("warc-date", UNKNOWN_DATE),
            "record_type": warc_headers["warc-type"],
            "payload_bytes": payload_bytes,
            "payload_digest": digest,
            "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        }
        yield metadata | {
            "archive": archive_name,
            "offset": offset,
            "length": length,
        }, payload


def _build_capture_record(
    page_id: int | None, url: bytes, seconds: int, payload: bytes, original: dict | None
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, seconds, digest),
        "WARC-Date": _format_warc_date(seconds),
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original is None or original["page_id"] == page_id:
        return _build_record(warc_headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], original["seconds"], digest
        ),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
        "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record(warc_headers | revisit_headers, http_header)


def _build_archive(members: list[bytes]) -> bytes:
    """Build a complete archive that is guaranteed to end in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, so an empty padding member
    is only needed when the last record is 16 MB or larger.
    """
    padding = gzip.compress(b"", mtime=0) if members[-1][-1] else b""
    return b"".join([_build_warcinfo_record(members[0]), *members, padding])


def _build_warcinfo_record(first_member: bytes) -> bytes:
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(hashlib.sha256(first_member).digest()),
        "WARC-Date": _format_warc_date(time.time()),
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        warc_headers, b"software: tablecraft\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(warc_headers: Mapping, block: bytes) -> bytes:
    header = _build_header("WARC/1.1", {**warc_headers, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=1, mtime=0)


def _build_header(start_line: str, fields: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _record_id(*key_parts) -> str:
    """Build a deterministic record ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_warc_date(seconds: float) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(seconds))


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None


def _parse_sha1_digest(digest_field: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest field to hex. Return ``None`` for other algorithms."""
    algorithm, _, value = digest_field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _members(
    archive_name: str, content: bytes | memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    position = 0
    while position < len(content):
        start = position
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        decompressed_chunks = []
        while not decompressor.eof:
            chunk = content[position : position + (1 << 14)]
            if not chunk:
                raise ValueError(f"{archive_name} is cut off in the record at {start}")
            decompressed_chunks.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield start, position - start, b"".join(decompressed_chunks)
