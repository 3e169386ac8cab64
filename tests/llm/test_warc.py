"""Tests for WARC reading and writing. The pages and records are synthetic, and some are intentionally corrupted."""

import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from stagetrace.llm.queries import archived_pages
from stagetrace.llm.warc import (
    assemble_captures,
    metadata_field,
    read_records,
    resolve_payloads,
    write_archives,
)
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import assert_matches_statement, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"


def record(
    record_type: str, record_id: str | None, *concurrent_to: str, block: str = ""
) -> bytes:
    fields = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To:\r\n <{related_id}>" for related_id in concurrent_to),
    ]
    fields += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    return "\r\n".join(
        ["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_edge_case_pages_round_trip_through_archives(spark, tmp_path, broadcast_bytes):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    responses = [
        (900, "http://a.example/", at_threshold),
        (1, None, below_threshold),
        (2, "", below_threshold),
        (3, "no url", None),
    ]
    responses += [
        (4, f"http://é.example/{FORGED_RECORD}", FORGED_RECORD),
        (None, "u", ""),
        (6, "u", "\0🙂" * 600_000),
    ]
    revisits = [
        (page_id, f"http://a.example/{page_id}", at_threshold)
        for page_id in (None, *range(10, 300))
    ]
    pages_df = with_extra_columns(
        create_literal_df(spark, [*responses, *revisits, *responses[:2]], PAGES_SCHEMA),
        "payload",
        "key",
    )
    archive_dir = tmp_path / "web archives"
    assert (
        write_archives(
            pages_df, str(archive_dir), NOON, broadcast_bytes=broadcast_bytes
        )
        == 300
    )

    def get_size_and_digest(html: str | None) -> tuple[int, str]:
        return len((html or "").encode()), sha1((html or "").encode()).hexdigest()

    captures_df = assemble_captures(read_records(spark, str(archive_dir)))
    expected = [
        (page_id, *get_size_and_digest(html), "response", None)
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, *get_size_and_digest(html), "revisit", 900)
        for page_id, _, html in revisits
    ]
    assert_same_rows(
        resolve_payloads(captures_df, broadcast_bytes).drop("url"), expected
    )

    capture_rows = captures_df.withColumn(
        "page_id", metadata_field("page-id").cast("long")
    ).collect()
    response_captures = {
        row.page_id: row
        for row in capture_rows
        if row.response.record_type == "response"
    }
    assert all(
        response_captures[page_id].response.payload.decode() == (html or "")
        for page_id, _, html in responses
    )
    assert {(len(row.requests), len(row.metadata)) for row in capture_rows} == {(1, 1)}
    assert {row.response.date for row in capture_rows} == {"2025-03-01T12:00:00Z"}
    assert (
        response_captures[900].requests[0].http_head
        == "GET / HTTP/1.1\r\nHost: a.example"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir), NOON)


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    write_archives(
        create_literal_df(
            spark, [(1, "http://a.example/p?q#f", "<p>é</p>")], PAGES_SCHEMA
        ),
        str(tmp_path),
        NOON,
    )
    (archive,) = tmp_path.iterdir()
    remaining_bytes = archive.read_bytes()
    record_types = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining_bytes).partition(
            b"\r\n\r\n"
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        remaining_bytes = decompressor.unused_data
        record_types = [*record_types, fields["WARC-Type"]]
    assert record_types == ["warcinfo", "response", "request", "metadata"]


def test_concurrent_records_are_linked_in_both_directions_and_across_files(
    spark, tmp_path
):
    records_a = [
        record("warcinfo", "info"),
        record("response", "r1", "q1"),
        b"stray\r\n",
        record("request", "q2", "r2"),
    ]
    records_a += [
        record("metadata", "m3", "r1", "r2"),
        record("request", "lost", "gone"),
        record("resource", None),
    ]
    records_b = [
        record("request", "q1"),
        record("metadata", "m1", "q1"),
        record("request", "q2", "r2"),
    ]
    records_b += [
        record("metadata", "m2", "r2", "q2"),
        record("revisit", "r2", "q2", block="cut off here")[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records_a)))
    (tmp_path / "b.warc").write_bytes(b"".join(records_b))
    records_df = with_extra_columns(
        read_records(spark, str(tmp_path), keep_content=False), "capture_id", "record"
    )
    captures_df = assemble_captures(records_df).selectExpr(
        "substring_index(capture_id, '/', -1)",
        "response.truncated",
        "requests.record_id",
        "metadata.record_id",
    )
    expected = [
        ("<r1>", False, ["<q1>"], ["<m1>", "<m3>"]),
        ("<r2>", True, ["<q2>"], ["<m2>", "<m3>"]),
        ("<gone>", None, ["<lost>"], []),
        ("a.warc.gz#5", False, [], []),
    ]
    assert_same_rows(captures_df, expected)


def test_empty_input_round_trips_through_archives(spark, tmp_path):
    assert (
        write_archives(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)
        == 0
    )
    assert (
        resolve_payloads(
            assemble_captures(read_records(spark, str(tmp_path)))
        ).collect()
        == []
    )


def test_archived_pages_match_reference_sql_on_corpus(spark, corpus_dir):
    assert_matches_statement(
        archived_pages(spark, corpus_dir), "archived_pages", corpus_dir
    )
