"""Read, write and deduplicate web archives (WARC 1.1), storing duplicate captures as revisit records.

Record DataFrames follow ``RECORD_SCHEMA``. A response holds its ``payload``; a revisit holds only the
payload digest and references the original in the ``refers_to`` columns. Duplicates are found by
shuffling headers by digest, without shuffling the payloads.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowproof.llm.files import create_output_folder, whole_file
from rowproof.llm.texts import iter_chunks
from rowproof.operators.skew import join_lookup, with_group_aggregates
from rowproof.sources.objects import open_store
from rowproof.sources.scratch import materialize

# Maps record columns to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = (
    "record_type STRING, record_id STRING, date STRING, url STRING, page_id BIGINT, payload_digest STRING, "
    "refers_to_record STRING, refers_to_url STRING, refers_to_date STRING, http_head BINARY, payload BINARY"
)
# Maps a revisit's reference columns to their source columns in the original record.
REFERENCES = {
    "refers_to_record": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ESCAPED_IN_HEADERS = {code: quote(chr(code)) for code in range(ord(" ") + 1)}
BLANK_LINE = b"\r\n\r\n"
RECORDS_PER_BATCH = 256


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build one response record per page, with the UTF-8 encoded HTML as its payload (empty for null).

    The header for a null id or URL is omitted. The record id is derived deterministically from the
    capture, so task retries and duplicate rows produce the same id.
    """
    payload = coalesce("html", lit("")).cast("binary")
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    captures = pages.select(
        lit("response").alias("record_type"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "url",
        col("page_id").cast("long"),
        _digest(payload).alias("payload_digest"),
        *[lit(None).cast("string").alias(name) for name in REFERENCES],
        format_string(head_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return captures.withColumn(
        "record_id", _record_id("page_id", "url", "date", "payload_digest")
    )


def deduplicate(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_bytes`` into revisit records.

    The original is the response with the smallest ``page_id`` (nulls last), with ties broken by earliest
    date. A duplicate row of the original record itself remains a response. Existing revisits are
    updated to reference that original too, or left unchanged if it is missing.
    """
    is_response = col("record_type") == "response"
    is_candidate = ~is_response | (F.length("payload") >= min_bytes)
    headers = materialize(
        records.where(is_candidate & col("payload_digest").isNotNull()).drop("payload")
    )
    aggregates = {"original": F.min(when(is_response, _precedence_key()))}
    revisits = materialize(
        with_group_aggregates(
            headers, ["payload_digest"], "record_id", aggregates, how="inner"
        )
        .where(col("record_id") != col("original.record_id"))
        .withColumns(
            {name: col("original")[source] for name, source in REFERENCES.items()}
        )
        .drop("original")
    )
    revisit_columns = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "refers_to_record"),
    }
    unchanged = records.join(revisits.select("record_id"), "record_id", "left_anti")
    return unchanged.unionByName(
        revisits.withColumns(revisit_columns), allowMissingColumns=True
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's headers and payload size, resolving revisits to their ``original`` response.

    ``original`` is a struct of the response's ``page_id``, ``date``, ``record_id`` and ``url``. For a
    revisit with no matching response, both ``original`` and ``payload_bytes`` are null.
    """
    is_response = col("record_type") == "response"
    payload_size = when(is_response, F.length("payload").cast("long"))
    headers = materialize(records.select(*HEADERS, payload_size.alias("payload_bytes")))
    originals = (
        headers.where(is_response)
        .groupBy("payload_digest")
        .agg(
            F.min(_precedence_key()).dropFields("unnumbered").alias("original"),
            F.min("payload_bytes").alias("size"),
        )
    )
    resolved = join_lookup(headers.where(~is_response), originals, ["payload_digest"])
    resolved = resolved.withColumn("payload_bytes", col("size")).drop("size")
    return headers.where(is_response).unionByName(resolved, allowMissingColumns=True)


def write_archives(
    records: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Write one ``.warc.gz`` file per non-empty partition to a new folder and return the ``archive`` names.

    Each record is a separate gzip member, with its length and block digest recomputed.
    Spaces and control characters in header values are percent-encoded.
    """
    file_system, path = create_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            with whole_file(file_system, f"{path}/{name}") as file:
                for row in chain([first_row], rows):
                    file.write(
                        gzip.compress(_serialise(row), compression_level, mtime=0)
                    )
            yield pa.record_batch({"archive": [name]})

    return materialize(
        records.select(*HEADERS, "http_head", "payload").mapInArrow(
            write_partition, "archive STRING"
        )
    )


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read responses and revisits from the files listed in the ``archive`` column, streaming each in one task.

    Files may be gzipped or uncompressed. A response's digest is recomputed from its payload unless
    its header uses an algorithm other than SHA-256. A corrupt or truncated file raises an error.
    """
    file_system, path = open_store(archives.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with file_system.open_input_stream(f"{path}/{name}") as file:
                for rows in batched(
                    _parse(io.BufferedReader(file, 1 << 20), name), RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(rows), schema)

    records = (
        archives.select("archive")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )
    uses_other_algorithm = ~coalesce("payload_digest", lit("sha256:")).startswith(
        "sha256:"
    )
    header_digest = when(
        (col("record_type") == "revisit") | uses_other_algorithm, col("payload_digest")
    )
    return records.withColumn(
        "payload_digest", header_digest.otherwise(_digest(col("payload")))
    )


def _digest(payload: Column) -> Column:
    return concat(lit("sha256:"), sha2(payload, 256))


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID from the given columns."""
    hex_digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _precedence_key() -> Column:
    """Return the sort key for responses with the same payload. The minimum identifies the original."""
    return struct(
        col("page_id").isNull().alias("unnumbered"),
        "page_id",
        "date",
        "record_id",
        "url",
    )


def _serialise(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        header: str(record[name]).translate(ESCAPED_IN_HEADERS)
        for name, header in HEADERS.items()
        if record[name] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{header}: {value}" for header, value in fields.items())]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def _parse(stream: BinaryIO, archive_name: str) -> Iterator[dict]:
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        fields = {}
        while line := stream.readline().strip():
            header, _, value = line.partition(b":")
            fields[header.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        length = fields.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if (
            not version.startswith(b"WARC/")
            or block is None
            or len(block) != int(length)
        ):
            raise ValueError(f"The archive {archive_name} is damaged or cut off")
        record = {
            column: fields.get(header.lower()) for column, header in HEADERS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            head, separator, payload = (
                block.partition(BLANK_LINE)
                if block.startswith(b"HTTP/")
                else (b"", b"", block)
            )
            page_id = record["page_id"] or ""
            yield record | {
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "http_head": head + separator,
                "payload": payload if record["record_type"] == "response" else None,
            }
