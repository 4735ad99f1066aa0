"""Derive metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.batches import Batches, map_batches, iter_slices, text_bytes
from wardflow.llm.warc import (
    Message,
    parse_content_length,
    digest,
    digest_matches,
    format_record,
)
from wardflow.llm.web_pages import (
    Page,
    decompress_payload,
    parse_html,
    decode_payload,
    decode_chunked,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "content_length": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(
    records: DataFrame, max_unpacked_bytes: int | None = None
) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` for HTML or plain text.

    The metadata block is JSON containing all of the source's WARC and HTTP headers in their original order,
    and the page's title, language, meta elements and links. The conversion block is the full visible text
    in UTF-8. Both reference the response's id and copy its URI, date and digests, and the metadata
    record references its conversion. Digests missing from the source are computed. Ids are derived from the
    source's id and content, so reruns and duplicate rows produce identical records. The main headers are
    also exposed as columns, alongside the new ``record`` column that ``write_archives`` expects.

    Other record types are skipped. Invalid rows are returned with type ``rejected``, a null ``record``, and
    a ``problem`` of ``not_warc`` (including nulls), ``incomplete`` or ``no_record_id``. Derived records may
    be flagged ``digest_mismatch``, or ``undecodable`` if the content encoding is unknown or corrupt. Pages are
    converted in full regardless of size or compression, and an empty page produces empty text. Set
    ``max_unpacked_bytes`` to guard against decompression bombs: pages that decompress to more than this get no
    conversion and are flagged ``too_large``. Empty input gives empty output. Other columns are ignored,
    regardless of name.
    """
    raw_df = records.select(text_bytes("record").alias("record"))
    return map_batches(
        raw_df, partial(_derive_batches, limit=max_unpacked_bytes), _DERIVED_SCHEMA
    )


def _derive_batches(batches: Batches, limit: int | None) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["record"]):
            rows = [
                row
                for record in batch["record"][row_slice].to_pylist()
                for row in _derive_records(record, limit)
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)


def _derive_records(record: bytes, limit: int | None) -> Iterator[dict]:
    source = Message.parse(record)
    warc_headers = source.by_name()
    content_length = parse_content_length(warc_headers)
    lineage = {
        "refers_to": warc_headers.get("warc-record-id"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "warc_date": warc_headers.get("warc-date"),
    }
    if not source.first_line.startswith("WARC/"):
        yield {"record_type": "rejected", "problem": "not_warc"}
    elif content_length is None or len(source.body) < content_length:
        yield {"record_type": "rejected", "problem": "incomplete", **lineage}
    elif warc_headers.get("warc-type", "").lower() != "response":
        return
    elif not lineage["refers_to"]:
        yield {"record_type": "rejected", "problem": "no_record_id", **lineage}
    else:
        yield from _derive_from_response(
            source, warc_headers, source.body[:content_length], lineage, limit
        )


def _derive_from_response(
    source: Message,
    warc_headers: dict[str, str],
    block: bytes,
    lineage: dict,
    limit: int | None,
) -> Iterator[dict]:
    is_http = block.startswith(b"HTTP/")
    response = Message.parse(block) if is_http else Message("", [], block)
    headers = response.by_name() if is_http else warc_headers
    payload = (
        decode_chunked(response.body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.body
    )
    content = decompress_payload(
        payload, headers.get("content-encoding", "").lower(), limit
    )
    too_large = (
        limit is not None and content is not payload and len(content or b"") > limit
    )
    content_error = (
        "undecodable" if content is None else "too_large" if too_large else None
    )
    page = None if content_error else _read(content, headers.get("content-type", ""))

    block_digest = warc_headers.get("warc-block-digest")
    payload_digest = warc_headers.get("warc-payload-digest")
    # Crawlers differ on whether the payload digest is computed before or after de-chunking, so accept either.
    payload_mismatch = all(
        digest_matches(payload_digest, variant) is False
        for variant in (payload, response.body)
    )
    digest_mismatch = payload_mismatch or digest_matches(block_digest, block) is False
    lineage = lineage | {
        "source_block_digest": block_digest or digest(block),
        "source_payload_digest": payload_digest or digest(payload),
        "problem": "digest_mismatch" if digest_mismatch else content_error,
    }
    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.fields,
        "http_status_line": response.first_line or None,
        "http_headers": response.fields,
        "payload_length": len(payload),
        "page": page
        and {name: value for name, value in page._asdict().items() if name != "text"},
    }
    conversion = page and _build_derived_record(
        "conversion", "text/plain; charset=utf-8", page.text.encode(), lineage
    )
    lineage["concurrent_to"] = conversion and conversion["record_id"]
    yield _build_derived_record(
        "metadata", "application/json", _to_json(metadata).encode(), lineage
    )
    if conversion:
        yield conversion


def _read(content: bytes, content_type: str) -> Page | None:
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in HTML_TYPES or not media_type and content.lstrip().startswith(b"<"):
        return parse_html(decode_payload(content, content_type))
    return (
        Page(decode_payload(content, content_type))
        if media_type == "text/plain"
        else None
    )


def _build_derived_record(
    record_type: str, content_type: str, block: bytes, lineage: dict
) -> dict:
    uuid_name = f"{record_type} {lineage['refers_to']} {lineage['source_block_digest']}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = digest(block)
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", lineage["warc_date"]),
        ("WARC-Target-URI", lineage["target_uri"]),
        ("WARC-Refers-To", lineage["refers_to"]),
        ("WARC-Concurrent-To", lineage.get("concurrent_to")),
        ("Source-Block-Digest", lineage["source_block_digest"]),
        ("Source-Payload-Digest", lineage["source_payload_digest"]),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
    ]
    record_columns = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return {
        **lineage,
        **record_columns,
        "content_length": len(block),
        "record": format_record(fields, block),
    }


_to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
