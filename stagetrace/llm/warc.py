"""Web archives (WARC): write pages as captures, read records, and assemble them into one row per capture.

Archives are streamed on the executors through Arrow's file systems (shared mounts, S3, GCS and HDFS),
so they do not have to fit in memory.
"""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagetrace.llm.joins import lookup_join
from stagetrace.llm.warc_records import (
    RECORD_COLUMNS,
    encode_record,
    parse_records,
    escape_field_value,
)
from stagetrace.llm.workers import prepare_workers
from stagetrace.operators.frames import BROADCAST_LIMIT_BYTES, broadcast_if_small
from stagetrace.storage.files import Files
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "page-id"

# The standard WARC profile for a revisit whose payload is identical to that of an earlier response.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ANCHOR_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_HOST_AND_TARGET = re.compile(r"(?:.*?://([^/?#]*)/?([^#]*))?")
_PAGES_PER_BATCH = 64
_BUFFER_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 2048


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> int:
    """Write `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in the empty `folder` and return the page count.

    Each page is written as a response with concurrent request and metadata records. The metadata holds the page id.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest (id, URL) stores
    the payload and the others become revisits of it. Each task writes a temporary file and renames it to a
    deterministic name, so partial output is never published and retries are idempotent.

    Null html is written as empty, and long html is never truncated. A null URL becomes `about:blank`, and spaces
    and control characters in URLs are percent-encoded. A null id is omitted and sorts lowest. Duplicate rows get
    the same record ids, so they assemble into one capture. Other columns are ignored. Empty input writes no files.
    """
    files = Files(pages.sparkSession)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.ensure_folder(folder)
    output_uri = files.uri(folder)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    prepare_workers(pages.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = FileSystem.from_uri(output_uri)
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        page_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            archive.write(_encode_warcinfo(filename, warc_date))
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), _PAGES_PER_BATCH):
                    archive.writelines(
                        _encode_capture(page, warc_date)
                        for page in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
                    )
                page_count += len(batch)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"pages": [page_count]})

    marked_pages = _mark_revisits(pages, min_revisit_bytes, broadcast_bytes)
    return (
        marked_pages.mapInArrow(write_partition, "pages long")
        .agg(F.sum("pages"))
        .first()[0]
        or 0
    )


def read_records(
    spark: SparkSession, folder: str, keep_content: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder` into one row per record, with schema `RECORD_COLUMNS`.

    `payload_bytes` and `payload_sha1` are computed from the bytes read. If `keep_content` is false, the captured
    content is omitted. Incomplete records are marked `truncated`; corrupt compressed data raises an error.
    """
    prepare_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive_uri in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, path = FileSystem.from_uri(archive_uri)
            with io.BufferedReader(fs.open_input_stream(path), _BUFFER_BYTES) as stream:
                for record in parse_records(stream, archive_uri, keep_content):
                    records.append(record)
                    buffered_bytes += _RECORD_OVERHEAD_BYTES + len(
                        record["payload"] or b""
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(folder)
        .selectExpr("_metadata.file_path AS path")
        .mapInArrow(read_partition, RECORD_COLUMNS)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of `read_records` into `capture_id`, `response`, and arrays of `requests` and `metadata`.

    A response, revisit or resource record is the anchor of a capture. A companion (request or metadata) record
    belongs to the capture if either record references the other as concurrent, even across files, or if it
    references another companion linked that way. If the anchor is missing, the companions form a capture with a
    null `response`. Full records are shuffled only once.

    Records are deduplicated by id. A record without an id is identified by its archive and position. Other record
    types are dropped, other columns are ignored, and empty input returns no rows.
    """
    record_location = concat_ws("#", "archive", "record_no")
    records = records.select(*StructType.fromDDL(RECORD_COLUMNS).names)
    records = checkpoint_to_parquet(
        records.withColumn("record_id", coalesce("record_id", record_location)),
        "records",
    )
    records = records.where(
        col("record_type").isin(*_ANCHOR_TYPES, *_COMPANION_TYPES)
    ).select(
        "record_id",
        "concurrent_to",
        col("record_type").isin(*_ANCHOR_TYPES).alias("anchors"),
        xxhash64(record_location).alias("place"),
        struct("*").alias("record"),
    )
    flagged_ids = checkpoint(_find_duplicate_and_intermediate_ids(records))
    duplicate_ids = flagged_ids.where("copies > 1").select("record_id", "chosen_place")
    members = lookup_join(records, duplicate_ids, "record_id", "place").where(
        "coalesce(chosen_place, place) = place"
    )

    anchor_links = records.where("anchors").selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS named"
    )
    anchors_by_record = anchor_links.groupBy("record_id").agg(
        collect_set("named").alias("claimed_by")
    )
    linked_ids_expr = "IF(anchors, NULL, array_union(coalesce(concurrent_to, array()), coalesce(claimed_by, array())))"
    members = lookup_join(members, anchors_by_record, "record_id", "place").selectExpr(
        "record", f"explode_outer({linked_ids_expr}) named"
    )
    indirect_links = broadcast_if_small(
        checkpoint(
            _resolve_indirect_links(
                records, anchor_links, flagged_ids.where("goes_between")
            )
        )
    )
    members = members.join(indirect_links, "named", "left")
    captures = members.groupBy(
        coalesce("onward", "named", "record.record_id").alias("capture_id")
    )
    return captures.agg(collect_list("record").alias("records")).select(
        "capture_id",
        get(_records_of_type(*_ANCHOR_TYPES), 0).alias("response"),
        _records_of_type("request").alias("requests"),
        _records_of_type("metadata").alias("metadata"),
    )


def metadata_field(name: str) -> Column:
    """Extract the first value of field `name` from a capture's metadata records, or null if there is none."""
    lines = array_join(
        transform("metadata", lambda record: record.payload.cast("string")), "\n"
    )
    return nullif(
        regexp_extract(lines, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), lit("")
    )


def resolve_payloads(
    captures: DataFrame, broadcast_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per page capture.

    For a revisit, the size, digest and `refers_to` page id come from the original response, or are null if it
    is missing.
    """
    responses = captures.where("response IS NOT NULL").select(
        "capture_id",
        metadata_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        *(
            f"response.{name}"
            for name in (
                "record_type",
                "target_uri",
                "refers_to",
                "payload_bytes",
                "payload_sha1",
            )
        ),
    )
    responses = checkpoint_to_parquet(responses, "captures")
    originals = responses.select(
        "capture_id", "page_id", "payload_bytes", "payload_sha1"
    )
    originals = originals.toDF(
        "refers_to", "original_page", "original_bytes", "original_sha1"
    )
    originals = originals.join(
        responses.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    return lookup_join(
        responses, originals, "refers_to", "capture_id", broadcast_bytes
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original_sha1, payload_sha1) AS payload_digest",
        "record_type",
        "original_page AS refers_to",
        "target_uri AS url",
    )


def _find_duplicate_and_intermediate_ids(records: DataFrame) -> DataFrame:
    """Find duplicate record ids and the ids of intermediates: companions referenced by other companions."""
    own_and_linked_ids_expr = "array_prepend(IF(anchors, array(), coalesce(concurrent_to, array())), record_id)"
    id_occurrences = records.selectExpr(
        "anchors", "place", f"posexplode({own_and_linked_ids_expr}) AS (at, record_id)"
    )
    id_stats = id_occurrences.groupBy("record_id").agg(
        expr("count_if(at = 0) AS copies"),
        expr("min(place) FILTER (WHERE at = 0) AS chosen_place"),
        expr("any(at > 0) AND any(at = 0 AND NOT anchors) AS goes_between"),
    )
    return id_stats.where("copies > 1 OR goes_between")


def _resolve_indirect_links(
    records: DataFrame, anchor_links: DataFrame, intermediates: DataFrame
) -> DataFrame:
    """Map each intermediate record id (`named`) to the ids of the anchors it is linked to (`onward`)."""
    intermediate_ids = broadcast_if_small(
        intermediates.selectExpr("record_id AS go_between")
    )
    links = (
        records.where("NOT anchors")
        .selectExpr("record_id", "explode(concurrent_to) AS named")
        .union(anchor_links)
    )
    links = links.join(intermediate_ids, expr("record_id = go_between"), "left_semi")
    return (
        links.join(intermediate_ids, expr("named = go_between"), "left_anti")
        .distinct()
        .toDF("named", "onward")
    )


def _records_of_type(*record_types: str) -> Column:
    """Return a capture's `records` of the given types, deduplicated and sorted by id."""
    matching_records = F.filter(
        "records", lambda record: record.record_type.isin(*record_types)
    )
    ids = sort_array(array_distinct(matching_records["record_id"]))
    return transform(
        ids,
        lambda record_id: get(
            "records", array_position("records.record_id", record_id).cast("int") - 1
        ),
    )


def _mark_revisits(
    pages: DataFrame, min_revisit_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Mark each revisit with the `original_id` and `original_url` of the page that stores its payload."""
    hashed_pages = pages.select("page_id", "url", "html").selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
        "unhex(sha2(payload, 256)) AS content",
    )
    payload_groups = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = payload_groups.agg(
        F.max(struct("page_id", "url")).alias("stored"), count("*").alias("pages")
    )
    originals = originals.where("pages > 1").selectExpr(
        "content", "stored.page_id AS original_id", "stored.url AS at"
    )
    return lookup_join(
        hashed_pages, originals, "content", "page_id", broadcast_bytes
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "original_id",
        "IF(page_id <=> original_id AND url = at, NULL, at) AS original_url",
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic UUID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_warcinfo(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
    }
    headers |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return encode_record(
        headers, b"software: stagetrace\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_capture(page: dict, warc_date: str) -> bytes:
    """Encode one page as a response or revisit record, followed by its request and metadata records."""
    url = escape_field_value(page["url"])
    payload = page["payload"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    capture_id = _record_id(page["page_id"], page["url"], digest, warc_date)

    def encode_page_record(
        record_type: str,
        record_id: str,
        content_type: str,
        headers: dict[str, str],
        block: bytes,
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
        }
        return encode_record(
            common_headers | headers | {"Content-Type": content_type}, block
        )

    def encode_companion(record_type: str, content_type: str, block: str) -> bytes:
        record_id = _record_id(capture_id, record_type)
        return encode_page_record(
            record_type,
            record_id,
            content_type,
            {"WARC-Concurrent-To": capture_id},
            block.encode(),
        )

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {"WARC-Payload-Digest": f"sha1:{digest}"}
    record_type = "response"
    if page["original_url"] is not None:
        record_type, payload = "revisit", b""
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD
        headers["WARC-Refers-To"] = _record_id(
            page["original_id"], page["original_url"], digest, warc_date
        )
        headers["WARC-Refers-To-Target-URI"] = escape_field_value(page["original_url"])
        headers["WARC-Refers-To-Date"] = warc_date
    host, target = _HOST_AND_TARGET.match(url).groups("")
    metadata = (
        ""
        if page["page_id"] is None
        else f"{PAGE_ID_FIELD}: {escape_field_value(str(page['page_id']))}\r\n"
    )
    return (
        encode_page_record(
            record_type,
            capture_id,
            "application/http;msgtype=response",
            headers,
            http_headers.encode() + payload,
        )
        + encode_companion(
            "request",
            "application/http;msgtype=request",
            f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + encode_companion("metadata", "application/warc-fields", metadata)
    )
