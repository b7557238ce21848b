"""Write web pages to WARC archives and read them back, reassembling segmented records.

The reader first builds an index of record locations. Spark groups segments and resolves revisits on that index before
any blocks are fetched, so payloads are never shuffled, even when a record's segments span multiple files.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain, groupby
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import materialise_lookup
from tillhouse.llm.storage import create_output_stream, open_file
from tillhouse.llm.tasks import map_rows
from tillhouse.llm.warc_format import (
    HTTP_HEAD,
    MalformedRecordError,
    chunked,
    compress_record,
    extract_http_payload,
    payload_digest,
    read_block,
    scan_records,
)
from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize, materialize_with_count

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_INDEXED_STRING_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "claimed_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "original_id": "warc-refers-to",
}
_INDEXED_NUMERIC_FIELDS = {
    "page_id": "warc-page-id",
    "segment": "warc-segment-number",
    "block_bytes": "content-length",
    "total_bytes": "warc-segment-total-length",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for file rollover, record segmentation, HTTP chunking and writing duplicates as revisits."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    min_revisit_bytes: int = 0


DEFAULT_LAYOUT = ArchiveLayout()


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``output_dir``, a new directory on shared storage.

    Returns each file's ``path``; the list is also saved in that directory as ``manifest``. Identical payloads are
    deduplicated: the page with the largest id is written as a response and the rest as revisits. Null ids rank last,
    and rows tied for the largest id are all responses. Null html is treated as empty, a null url as ``about:blank``,
    and a naive ``captured_at`` as UTC.
    """
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    writer = _WarcWriter(output_dir, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", layout)
    payload = F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= layout.min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    pages = pages.select(
        content_hash,
        pages["page_id"].cast("bigint"),
        pages["url"].cast("string"),
        payload,
    )
    pages = pages.toDF("content", "page_id", "url", "payload")

    page_metadata = materialize(pages.drop("payload")).filter("content IS NOT NULL")
    duplicate_hashes = page_metadata.groupBy("content").agg(
        F.max("page_id").alias("owner"), F.count("*").alias("copies")
    )
    duplicate_hashes = materialise_lookup(
        duplicate_hashes.filter("copies > 1").drop("copies")
    )
    canonical_pages = (
        pages.join(duplicate_hashes, "content", "left")
        .filter("owner IS NULL OR page_id = owner")
        .drop("owner")
    )
    responses = materialize(writer.write(canonical_pages, writer.response))

    originals = responses.join(duplicate_hashes, "content", "left_semi").groupBy(
        "content"
    )
    originals = originals.agg(
        F.min(F.struct("record_id", "page_id", "digest")).alias("original")
    )
    duplicate_pages = page_metadata.join(
        enable_skew_split(originals, "content"), "content"
    ).filter("NOT page_id <=> original.page_id")
    revisits = materialize(
        writer.write(
            duplicate_pages.select("content", "page_id", "url", "original"),
            writer.revisit,
        )
    )

    responses.union(revisits).select("path").distinct().write.parquet(
        f"{output_dir}/manifest"
    )
    return pages.sparkSession.read.schema("path string").parquet(
        f"{output_dir}/manifest"
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Return one row per response or revisit in the files listed in ``path``, uncompressed or gzipped per record.

    The columns are ``path``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a revisit's original
    page), ``segments``, the reassembled ``payload``, its ``payload_digest`` and ``fault``. If the payload cannot be
    restored it is null, and ``fault`` gives the reason. Unreadable byte ranges and orphaned continuation records are
    reported the same way. Duplicate paths are read once.
    """
    files, file_count = materialize_with_count(files.select("path").dropna().distinct())
    fields = [f"{name} string" for name in _INDEXED_STRING_FIELDS] + [
        f"{name} bigint" for name in _INDEXED_NUMERIC_FIELDS
    ]
    ddl = ", ".join(["path string, offset bigint, stored bigint", *fields])
    index = materialize(
        map_rows(files.repartition(max(1, file_count)), _index_records, ddl)
    )

    origin_id_expr = "CASE record_type WHEN 'revisit' THEN original_id WHEN 'continuation' THEN origin_id ELSE record_id END"
    index = index.withColumn("origin_id", F.expr(origin_id_expr))
    continuations = index.filter("record_type = 'continuation'")
    orphans = continuations.join(
        index.selectExpr("record_id AS origin_id"), "origin_id", "left_anti"
    )
    captures = index.filter(
        "record_type IN ('response', 'revisit') OR record_id IS NULL"
    ).unionByName(orphans)
    resolved_captures = captures.join(
        _reassemble_segments(index), "origin_id", "left"
    ).selectExpr(
        "parts",
        "CASE WHEN record_id IS NULL THEN 'unreadable' WHEN parts IS NULL THEN 'no original' ELSE fault END AS fault",
        "claimed_digest",
        "path",
        "record_id",
        "record_type",
        "page_id",
        "url",
        "IF(record_type = 'revisit', original_page, NULL) AS refers_to",
        "array_size(parts) AS segments",
        "offset",
    )
    sorted_captures = resolved_captures.repartitionByRange(
        max(1, file_count), "path", "offset"
    ).sortWithinPartitions("parts")
    ddl = f"{resolved_captures.schema[3:-1].toDDL()}, payload binary, payload_digest string, fault string"
    return map_rows(sorted_captures.drop("offset"), _fetch_payloads, ddl)


def _reassemble_segments(index: DataFrame) -> DataFrame:
    """Return the ordered segment locations (``parts``) per ``origin_id``, with a ``fault`` for gaps or a wrong length."""
    segments = index.filter("record_type IN ('response', 'continuation')").selectExpr(
        "origin_id",
        "coalesce(segment, 1) AS number",
        "IF(segment IS NULL, block_bytes, total_bytes) AS total_bytes",
        "block_bytes",
        "page_id",
        "struct(path, offset, stored) AS part",
    )
    fault_expr = (
        "CASE WHEN min(number) != 1 OR max(number) != count(*) OR max(total_bytes) IS NULL THEN 'missing segment'"
        " WHEN sum(block_bytes) != max(total_bytes) THEN 'wrong total length' END AS fault"
    )
    by_origin = segments.dropDuplicates(["origin_id", "number"]).groupBy("origin_id")
    parts = F.expr("sort_array(collect_list(struct(number, part))).part AS parts")
    return enable_skew_split(
        by_origin.agg(
            parts, F.expr(fault_expr), F.max("page_id").alias("original_page")
        ),
        "origin_id",
    )


def _index_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in rows:
        with open_file(path) as file:
            for offset, stored_size, fields in scan_records(file):
                get_field = (fields or {}).get
                numeric_values = (
                    _parse_int64(get_field(name, ""))
                    for name in _INDEXED_NUMERIC_FIELDS.values()
                )
                yield path, offset, stored_size, *map(
                    get_field, _INDEXED_STRING_FIELDS.values()
                ), *numeric_values


def _fetch_payloads(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Fetch each capture's payload and check it against any declared base32 SHA-1 digest.

    Rows arrive sorted by ``parts``, so files are read sequentially and revisits of the same page share one fetch.
    """
    open_cached = lru_cache(maxsize=4)(open_file)
    for (parts, fault), captures in groupby(rows, key=lambda row: row[:2]):
        payload = digest = None
        if not fault:
            try:
                payload = extract_http_payload(
                    b"".join(
                        read_block(open_cached(p["path"]), p["offset"], p["stored"])
                        for p in parts
                    )
                )
                digest = payload_digest(payload)
            except MalformedRecordError as error:
                fault = str(error)
        for _, _, claimed_digest, *capture in captures:
            algorithm, _, expected_digest = (
                (claimed_digest or "").upper().partition(":")
            )
            if (
                digest
                and algorithm == "SHA1"
                and len(expected_digest) == len(digest)
                and expected_digest != digest
            ):
                yield *capture, None, None, "wrong digest"
            else:
                yield *capture, payload, digest, fault


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if _INTEGER_PATTERN.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    layout: ArchiveLayout

    def write(
        self, pages: DataFrame, build_records: Callable[[dict, object], Iterable[bytes]]
    ) -> DataFrame:
        """Write ``pages`` to WARC files and return each page's file path and record metadata.

        Input rows hold the content hash, page id, url and the value passed to ``build_records``.
        """

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                path, file = create_output_stream(self.folder, ".warc.gz")
                with file:
                    for content_hash, page_id, url, source in chain([first_row], rows):
                        fields = self._fields(url) | {
                            "WARC-Page-ID": page_id,
                            "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
                        }
                        file.writelines(build_records(fields, source))
                        yield path, content_hash, page_id, fields[
                            "WARC-Record-ID"
                        ], fields["WARC-Payload-Digest"]
                        if file.tell() >= self.layout.file_bytes:
                            break

        ddl = "path string, content binary, page_id bigint, record_id string, digest string"
        return map_rows(pages, write_partition, ddl)

    def response(self, fields: dict, payload: bytes) -> Iterator[bytes]:
        """Add response headers to ``fields`` in place, then yield the response and any continuation records."""
        block = HTTP_HEAD + chunked(payload, self.layout.chunk_bytes)
        segment_size = self.layout.segment_bytes
        fields["WARC-Type"] = "response"
        fields["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
        fields["WARC-Segment-Number"] = 1 if len(block) > segment_size else None
        yield compress_record(fields, block[:segment_size])
        for segment_number, start in enumerate(
            range(segment_size, len(block), segment_size), start=2
        ):
            continuation = self._fields(fields["WARC-Target-URI"]) | {
                "WARC-Type": "continuation",
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + segment_size >= len(block) else None
                ),
            }
            yield compress_record(continuation, block[start : start + segment_size])

    def revisit(self, fields: dict, original: dict) -> Iterator[bytes]:
        """Add revisit headers to ``fields`` in place, then yield a revisit record that refers to ``original``."""
        fields["WARC-Type"], fields["WARC-Profile"] = (
            "revisit",
            _IDENTICAL_PAYLOAD_PROFILE,
        )
        fields["WARC-Refers-To"], fields["WARC-Payload-Digest"] = (
            original["record_id"],
            original["digest"],
        )
        yield compress_record(fields, HTTP_HEAD)

    def _fields(self, url: str | None) -> dict:
        target_uri = _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        )
        return {
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri,
        }
