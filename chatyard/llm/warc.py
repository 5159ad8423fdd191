"""Write web pages to WARC archives with payload deduplication, and extract them again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    sha2,
    struct,
    substr,
    substring_index,
    unhex,
    when,
)

from chatyard.llm.batches import text_column
from chatyard.llm.joins import skew_aware_join
from chatyard.llm.warc_format import BLANK_LINE, serialize_record
from chatyard.llm.warc_reader import resolve_filesystem
from chatyard.staging import Staging

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Placeholder for a null URL, since WARC requires a target URI.
NO_URL = "about:blank"

_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}
_BATCH_ROWS = 256


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compression_level: int | None = 1,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new, shared ``folder``.

    Returns a manifest with the ``path``, ``length`` and number of ``records`` of each archive, one
    per task. Archives are uncompressed if ``compression_level`` is None. Other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. If that id is duplicated, all its
    rows are responses. A null id counts as the lowest only if there is no non-null id. Null html is
    written as an empty payload. Spaces and control characters in URLs are percent-encoded. Empty
    input produces no archives.
    """
    spark = pages.sparkSession
    payload = text_column("html").cast("binary")
    page_key = struct("page_id", unhex(sha2(payload, 256)).alias("digest")).alias(
        "page"
    )
    captures = pages.select(page_key, "url", payload.alias("payload"))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    with Staging(spark) as staging:
        dedup_candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
        revisits = staging.keep(
            _find_revisits(staging.keep(dedup_candidates.select("page.*")))
        )
        manifest = captures.join(revisits, "page", "left").mapInArrow(
            partial(_write_archive, folder, date, compression_level),
            "path string, length long, records long",
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the output of :func:`~chatyard.llm.warc_reader.read_records`.

    Returns ``page_id``, ``url``, ``record_type``, ``payload``, its size as ``payload_bytes`` and
    its SHA-256 as ``payload_digest``. For a revisit, the payload is null, the size and digest come
    from its headers, and ``refers_to`` is the page id of the original response. Other record types
    are dropped. Third-party archives have null page ids, and their payloads are returned as
    transferred, without decoding.
    """
    fields, block = col("fields"), col("block")
    is_response = fields["warc-type"] == "response"
    # ISO-8859-1 decodes one character per byte, so string positions match byte positions.
    http_header = substring_index(decode(block, "ISO-8859-1"), BLANK_LINE.decode(), 1)
    body = substr(block, F.length("head") + len(BLANK_LINE) + 1)
    content_length = regexp_extract(
        "head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")

    def parse_long_field(name: str) -> Column:
        return fields[name].try_cast("long")

    return (
        records.filter(fields["warc-type"].isin("response", "revisit"))
        .select("fields", "block", http_header.alias("head"))
        .withColumn("payload", when(is_response, body))
        .select(
            parse_long_field("page-id").alias("page_id"),
            nullif(fields["warc-target-uri"], lit(NO_URL)).alias("url"),
            fields["warc-type"].alias("record_type"),
            "payload",
            coalesce(F.length("payload").cast("long"), content_length).alias(
                "payload_bytes"
            ),
            coalesce(sha2("payload", 256), _declared_digest(fields)).alias(
                "payload_digest"
            ),
            parse_long_field("refers-to-page-id").alias("refers_to"),
        )
    )


def _declared_digest(fields: Column) -> Column:
    digest_header = lower(fields["warc-payload-digest"])
    return regexp_substr(digest_header, lit("(?<=^sha256:)[0-9a-f]{64}$"))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return each duplicate ``page``, with the lowest id sharing its payload as ``original``."""
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    return (
        skew_aware_join(digests, originals.filter("copies > 1"), "digest", "copies")
        .filter(
            col("original").isNotNull() & ~col("page_id").eqNullSafe(col("original"))
        )
        .select(struct("page_id", "digest").alias("page"), "original")
        .distinct()
    )


def _write_archive(
    folder: str,
    date: str,
    compression_level: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so a retried task leaves one complete archive."""
    slices = (
        b.slice(start, _BATCH_ROWS)
        for b in batches
        for start in range(0, len(b), _BATCH_ROWS)
    )
    captures = chain.from_iterable(batch.to_pylist() for batch in slices)
    if (first := next(captures, None)) is None:
        return
    suffix = "warc" if compression_level is None else "warc.gz"
    filename = f"pages-{TaskContext.get().partitionId():05}.{suffix}"
    fs, output_dir = resolve_filesystem(folder)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.unfinished"
    length = 0
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for capture in chain([first], captures):
            length += archive.write(
                serialize_record(*_build_record(capture, date), compression_level)
            )
            num_records += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch(
        {"path": [f"{folder}/{filename}"], "length": [length], "records": [num_records]}
    )


def _build_record(
    capture: dict[str, Any], date: str
) -> tuple[dict[str, object], bytes]:
    page_id = capture["page"]["page_id"]
    digest = capture["page"]["digest"].hex()
    url = capture["url"]
    original_id = capture["original"]
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": NO_URL if url is None else url.translate(_ESCAPED_CONTROLS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(capture['payload'])}\r\n\r\n"
    ).encode()
    if original_id is None:
        return fields, http_header + capture["payload"]
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, digest, date),
        "Refers-To-Page-ID": original_id,
    }
    return fields | revisit_fields, http_header


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"
