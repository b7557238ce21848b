"""Tests for reading and writing WARC files. All pages and records are synthetic, and some are deliberately corrupt."""

import gzip
import re
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest

from tests.llm.corpus import documents, table_rows
from tests.support import to_multiset
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import ArchiveLayout, read_archives, write_archives
from tillhouse.llm.warc_format import (
    HTTP_HEAD,
    MalformedRecordError,
    extract_http_payload,
)
from tillhouse.session import create_small_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2026, 1, 1, 12)
RESPONSE = (
    HTTP_HEAD + b"3;note=x\r\nabc\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"abc0123\r\n6789"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_warc_record(name: str, kind: str, block: bytes, **fields) -> bytes:
    field_lines = [
        f"warc-{field.replace('_', '-')}:\r\n {value}"
        for field, value in fields.items()
    ]
    header = [
        "WARC/1.0",
        f"WARC-Record-ID: {name}",
        f"WARC-Type: {kind}",
        *field_lines,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header, "", ""]).encode() + block + b"\r\n\r\n"


def segments(name: str, total: int = len(RESPONSE), size: int = 11) -> list[bytes]:
    first_block, *continuations = (
        RESPONSE[offset : offset + size] for offset in range(0, len(RESPONSE), size)
    )
    extra_fields = [{}] * (len(continuations) - 1) + [{"segment_total_length": total}]
    return [make_warc_record(name, "response", first_block, segment_number=1)] + [
        make_warc_record(
            f"{name}{number}",
            "continuation",
            block,
            segment_origin_id=name,
            segment_number=number,
            **fields,
        )
        for number, (block, fields) in enumerate(
            zip(continuations, extra_fields), start=2
        )
    ]


def read(spark, archive_dir: Path, *contents: bytes):
    for i, content in enumerate(contents):
        (archive_dir / str(i)).write_bytes(content)
    paths = [(str(archive_dir / str(i)),) for i in range(len(contents))]
    return to_multiset(
        read_archives(create_small_dataframe(spark, paths * 2, "path string")).select(
            "record_id", "payload", "fault"
        )
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [None, "", "é\U0001f6d2\r\n\r\nWARC/1.1\r\n0\r\n\r\n", "<p>long</p>" * 3000]
    texts += ["same " * 99] * 40 + ["ab"] * 2
    rows = [
        (i, "http://a.invalid/é x\r\nWARC-Type: y" if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    rows += [rows[3], (None, None, texts[2]), (-(2**63), "", "alone")]
    layout = ArchiveLayout(
        file_bytes=2000, segment_bytes=200, chunk_bytes=7, min_revisit_bytes=3
    )
    files_df = write_archives(
        documents(spark, rows, PAGES_SCHEMA), str(tmp_path), NOON, layout
    )
    restored_df = read_archives(files_df)

    def build_expected_row(page_id, html):
        original_id = 2 if page_id is None else 43 if 4 <= page_id < 43 else None
        payload = (html or "").encode()
        return (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            payload,
            digest(payload),
            None,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_digest",
        "fault",
    )
    assert to_multiset(restored_df.select(*columns)) == to_multiset(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    assert {row.url for row in restored_df.collect()} == {
        "about:blank",
        "http://a.invalid/é%20x%0D%0AWARC-Type:%20y",
    }
    archive_bytes = b"".join(
        gzip.decompress(Path(row.path).read_bytes()) for row in files_df.collect()
    )
    record_ids = re.findall(
        rb"WARC/1.1\r\nWARC-Record-ID: (\S+)\r\nWARC-Date: 2026-01-01T12:00:00Z",
        archive_bytes,
    )
    assert files_df.count() > 5 and len(set(record_ids)) == len(record_ids) > 500


@pytest.mark.parametrize("stored", [bytes, gzip.compress], ids=["plain", "compressed"])
def test_reassembles_segments_across_files_and_reports_corrupt_records(
    spark, tmp_path, stored
):
    complete = segments("whole")
    missing_middle = segments("gapped")
    missing_first = segments("headless", size=99)
    records = [
        *reversed(complete),
        complete[4],
        *missing_middle[:3],
        *missing_middle[4:],
        *segments("endless")[:-1],
        *segments("short", total=999),
        missing_first[1],
        make_warc_record("again", "revisit", b"", refers_to="whole"),
        make_warc_record("lost", "revisit", b"", refers_to="nothing"),
        make_warc_record(
            "forged", "response", RESPONSE, payload_digest=f"sha1:{digest(b'other')}"
        ),
        make_warc_record("cut", "response", RESPONSE[:-25]),
        make_warc_record("unchunked", "response", b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc"),
        make_warc_record("about", "warcinfo", b"software: none"),
    ]
    first_file, second_file = (
        b"".join(map(stored, records[start::2])) for start in range(2)
    )
    assert len(complete) > 10
    assert read(
        spark,
        tmp_path,
        first_file,
        stored(records[0])[:30] + b"\r\n\r\n" + second_file,
        b"",
    ) == to_multiset(
        [
            ("whole", PAYLOAD, None),
            ("again", PAYLOAD, None),
            ("unchunked", b"3\r\nabc", None),
            ("gapped", None, "missing segment"),
            ("endless", None, "missing segment"),
            ("short", None, "wrong total length"),
            ("headless2", None, "missing segment"),
            ("lost", None, "no original"),
            ("forged", None, "wrong digest"),
            ("cut", None, "broken chunks"),
            (None, None, "unreadable"),
        ]
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\n", b"-1\r\n\r\n", b"3\r\nabc\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(HTTP_HEAD + body)


def test_empty_input_writes_no_files(spark, tmp_path):
    files_df = write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)
    assert files_df.isEmpty() and read_archives(files_df).isEmpty()


def test_archived_pages_matches_source_lengths_and_digests(spark, data_root):
    rows = table_rows(data_root / "sf0.01", "pages", "page_id", "html")
    result_df = archived_pages(spark, str(data_root / "sf0.01"))
    assert to_multiset(result_df.select(result_df.columns[:3])) == to_multiset(
        (page_id, len(html.encode()), digest(html.encode())) for page_id, html in rows
    )
