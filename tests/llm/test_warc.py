import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from rowproof.llm import queries, warc
from tests.helpers import make_df, sort_rows, rows
from tests.llm.helpers import make_pages_df, generate_text, with_conflicting_columns

NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_CONTENT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    (7, "https://a.example/copy", WARC_LIKE_CONTENT),
    (3, "https://a.example/first", WARC_LIKE_CONTENT),
    (None, None, WARC_LIKE_CONTENT),
    (7, "https://a.example/copy", WARC_LIKE_CONTENT),
    (10, "https://b.example/a b\r\nWARC-Type: x", "x" * 99),
    (11, None, "x" * 99),
    (12, "", "é" * 50),
    (-13, "", "é" * 50),
    (14, "https://c.example/", None),
    (15, "https://c.example/", ""),
    (16, "https://d.example/", generate_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    responses_df = warc.build_response_records(
        with_conflicting_columns(make_pages_df(spark, PAGES), "payload", "record_id"),
        NOON,
    )
    return folder, warc.read_archives(
        warc.write_archives(warc.deduplicate(responses_df), folder), folder
    )


def test_deduplicates_payloads_of_at_least_100_bytes_keeping_smallest_id(archived):
    resolved_df = warc.resolve_revisits(archived[1])
    size = len(WARC_LIKE_CONTENT.encode())
    assert rows(
        resolved_df, "page_id", "record_type", "payload_bytes", "original.page_id"
    ) == [
        (-13, "response", 100, None),
        (3, "response", size, None),
        (7, "revisit", size, 3),
        (7, "revisit", size, 3),
        (10, "response", 99, None),
        (11, "response", 99, None),
        (12, "revisit", 100, -13),
        (14, "response", 0, None),
        (15, "response", 0, None),
        (16, "response", len(PAGES[-1][2].encode()), None),
        (None, "revisit", size, 3),
    ]


def test_payloads_round_trip_through_revisit_references(archived):
    records = archived[1].collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = [
        (record.page_id, bytes(payloads[record.refers_to_record or record.record_id]))
        for record in records
    ]
    assert sort_rows(restored) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    assert "https://b.example/a%20b%0D%0AWARC-Type:%20x" in {
        record.url for record in records
    }


def test_revisit_record_has_own_headers_and_no_payload(archived):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archived[0]).iterdir()
    ).decode()
    revisit = re.search(
        r"WARC/1.1\r\n(WARC-Type: revisit\r\n(?:.+\r\n)*?WARC-Page-ID: 7\r\n(?:.+\r\n)+?)\r\n",
        content,
    )
    headers = dict(line.split(": ", 1) for line in revisit[1].splitlines())
    block = content[revisit.end() :][: int(headers["Content-Length"])]
    assert re.fullmatch(r"HTTP/1.1 200 OK\r\n(.+\r\n)+\r\n", block)
    assert (
        headers["WARC-Block-Digest"]
        == f"sha256:{hashlib.sha256(block.encode()).hexdigest()}"
    )
    assert (
        headers["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(WARC_LIKE_CONTENT.encode()).hexdigest()}"
    )
    assert headers["WARC-Profile"] == warc.REVISIT_PROFILE
    assert headers["WARC-Refers-To-Target-URI"] == "https://a.example/first"
    assert headers["WARC-Refers-To-Date"] == "2026-05-01T12:00:00Z"
    assert content.count(WARC_LIKE_CONTENT) == 1


def test_merging_crawls_points_existing_revisits_to_new_original(spark, archived):
    crawl_df = warc.build_response_records(
        make_pages_df(spark, [(1, "https://e.example/", WARC_LIKE_CONTENT)]), NOON
    )
    merged_df = warc.deduplicate(archived[1].unionByName(crawl_df)).filter(
        "page_id BETWEEN 1 AND 7"
    )
    assert rows(merged_df, "page_id", "refers_to_url") == [
        (1, None),
        *[(n, "https://e.example/") for n in (3, 7, 7)],
    ]


def test_orphaned_revisit_stays_unresolved(archived):
    orphans_df = warc.resolve_revisits(
        warc.deduplicate(archived[1].filter("page_id IN (7, 12)"))
    )
    assert (
        rows(orphans_df, "record_type", "payload_bytes", "original")
        == [("revisit", None, None)] * 3
    )


def test_reads_uncompressed_archive_and_raises_if_truncated(spark, folder):
    # Both archives are synthetic; the second is deliberately truncated.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    Path(folder, "whole.warc").write_bytes(info + response)
    Path(folder, "cut.warc").write_bytes(info + response[:-6])
    complete_df, truncated_df = (
        make_df(spark, "archive STRING", [(name,)])
        for name in ("whole.warc", "cut.warc")
    )
    assert rows(warc.read_archives(complete_df, folder), "payload") == [(b"body",)]
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(truncated_df, folder).collect()


@pytest.mark.parametrize("records", [PAGES, []], ids=["odd pages", "no pages"])
def test_archived_pages_matches_reference_sql(spread_spark, folder, records):
    pages_df = make_pages_df(spread_spark, records)
    pages_df.write.parquet(f"{folder}/pages.parquet")
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert rows(queries.archived_pages(spread_spark, folder)) == sort_rows(expected)
