import gzip
import hashlib
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sha1

from tablecraft.llm import jobs, sql
from tablecraft.llm.capture_index import (
    FAN_IN,
    build_capture_index,
    loser_tree_merge,
    url_key,
    write_index,
)
from tablecraft.llm.warc import read_archives, read_captures, write_archives
from tests.llm.support import assert_leading_columns_match_sql, with_conflicting_columns
from tests.support import assert_rows, collect_with_shuffle_loss, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
AT_THE_LIMIT = "é" * 500
BELOW_THE_LIMIT = "x" * 999
# Synthetic text that mimics a WARC record header, used in both a page body and a URL.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00"


def test_pages_round_trip_through_archives(spark, tmp_path, any_size):
    pages = [
        (1, "http://a.example/1", AT_THE_LIMIT, "revisit", 3),
        (None, "http://a.example/2", AT_THE_LIMIT, "revisit", 3),
        *[(3, "http://a.example/3", AT_THE_LIMIT, "response", None)] * 2,
        (4, None, BELOW_THE_LIMIT, "response", None),
        (5, "", BELOW_THE_LIMIT, "response", None),
        (
            -6,
            f"http://é.example/{FAKE_RECORD_HEADER}",
            FAKE_RECORD_HEADER,
            "response",
            None,
        ),
        (7, "http://a.example/7", None, "response", None),
    ]
    write_archives(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)),
        str(tmp_path / "out"),
    )
    expected = [
        (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload if record_type == "response" else None,
        )
        for page_id, _, html, record_type, refers_to in pages
        for payload in [(html or "").encode()]
    ]
    records = read_archives(spark, str(tmp_path / "out"))
    assert_rows(
        records[
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ],
        expected,
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
    assert len(referenced_ids) == 1 and referenced_ids < set(
        re.findall(rb"response\r\nWARC-Record-ID: (\S+)", decompressed)
    )


def test_stores_large_page_without_truncation(spark, tmp_path):
    pages = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('page ', 4000000) AS html"
    )
    write_archives(pages, str(tmp_path / "out"))
    assert_rows(
        read_archives(spark, str(tmp_path / "out")).select(sha1("payload")),
        pages.select(sha1("html")),
    )


def test_index_lists_all_archives_by_committed_file_name(spark, tmp_path):
    pages = spark.range(60, numPartitions=3).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_archives(pages, str(tmp_path / "out"), archive_bytes=1)
    file_names = [(path.name,) for path in (tmp_path / "out").glob("part-*")]
    assert len(file_names) == 60
    assert_rows(
        build_capture_index(spark, str(tmp_path / "out")).select("archive"), file_names
    )


def test_reads_third_party_archives_and_ignores_non_warc_files(spark, tmp_path):
    # Synthetic WARC record.
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert_rows(
        read_archives(spark, str(tmp_path)).select("archive", "payload"),
        [("crawl.warc.gz", b"ok")],
    )


def test_rejects_corrupt_archives():
    # Synthetic WARC record whose digest does not match its payload.
    digest = hashlib.sha1(b"no").hexdigest()
    header = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 2\r\n\r\n"
    gzip_member = gzip.compress(f"{header}ok\r\n\r\n".encode())
    for content, expected_error in (
        (gzip_member, "does not match its digest"),
        (gzip_member[:-3], "cut off"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            list(read_captures("damaged", content))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(list(map(iter, runs)))) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("https://someone@example.org:443/A/", "org,example)/a"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("not an address", "not%20an%20address"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("fan_in", [FAN_IN, 3], ids=["one pass", "several passes"])
def test_index_sorts_all_captures_and_splits_hot_url_across_partitions(
    spark, tmp_path, fan_in, as_if_large
):
    rng = random.Random(1)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    rows = [
        (
            page_id,
            f"http://example.org/{page_id % 3 and rng.randrange(90)}",
            str(page_id),
            start + timedelta(rng.randrange(400)),
        )
        for page_id in range(6000)
    ]
    archive_dir = str(tmp_path / "out")
    write_archives(
        make_df(spark, rows, f"{PAGE_SCHEMA}, at timestamp"),
        archive_dir,
        col("at"),
        archive_bytes=200_000,
    )
    index = build_capture_index(spark, archive_dir, fan_in)
    captures = sorted(collect_with_shuffle_loss(index, after_rows=100))

    expected = sorted(
        (url_key(url), f"{timestamp:%Y%m%d%H%M%S}") for _, url, _, timestamp in rows
    )
    assert [(capture.url_key, capture.timestamp) for capture in captures] == expected
    assert (
        len({capture.page_id for capture in captures})
        == len({capture[:2] for capture in captures})
        == 6000
    )
    assert (
        len(
            {
                capture.part
                for capture in captures
                if capture.url_key == "org,example)/0"
            }
        )
        > 1
    )
    for capture in captures[::500]:
        gzip_member = (tmp_path / "out" / capture.archive).read_bytes()[
            capture.offset : capture.offset + capture.length
        ]
        assert gzip.decompress(gzip_member).endswith(
            f"\r\n\r\n{capture.page_id}\r\n\r\n".encode()
        )

    write_index(index, str(tmp_path / "index"))
    index_text = "".join(
        path.read_text() for path in sorted((tmp_path / "index").glob("*/part-*"))
    )
    assert index_text.splitlines() == [capture.line for capture in captures]


def test_empty_input_returns_no_records_or_captures(spark, tmp_path):
    archive_dir = str(tmp_path / "out")
    write_archives(make_df(spark, [], PAGE_SCHEMA), archive_dir)
    assert (
        read_archives(spark, archive_dir).collect()
        == build_capture_index(spark, archive_dir).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.archive_pages(spark, sample_dir), sample_dir, sql.ARCHIVED_PAGES
    )
