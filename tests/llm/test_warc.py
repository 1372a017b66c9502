"""Test lossless WARC round trips, the byte-level format and handling of synthetically corrupted files."""

import base64
import gzip
import hashlib
import io
import itertools
import tracemalloc
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from hazeline.llm.page_archive import resolve_archived_pages, pages_to_warc_chunks
from hazeline.llm.warc import (
    deduplicate_and_sort_chunks,
    list_archives,
    read_archives,
    write_archives,
)
from hazeline.llm.warc_format import RecordWriter, read_records
from tests.comparing import assert_same_rows, sorted_column_values
from tests.llm.corpus import create_dataframe, with_conflicting_columns

RECORD = b"WARC/1.0\r\nwarc-record-id: <urn:a>\r\nNote: one\r\n two\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"


def pages(spark, rows):
    return create_dataframe(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    either_session, tmp_path
):
    long_html = "<p>é😀</p>" * 100_000
    embedded_record = RECORD.decode()
    rows = [
        (9, "same"),
        (3, "same"),
        (None, "same"),
        (4, None),
        (5, ""),
        (6, long_html),
        (7, embedded_record),
        (7, embedded_record),
        (8, long_html),
    ]
    original_ids = [3, None, 3, None, 4, None, None, None, 6]
    input_df = pages(
        either_session,
        [
            (page_id, f"u\r\n{page_id}" if page_id != 4 else None, html)
            for page_id, html in rows
        ],
    )
    chunks = read_archives(
        write_archives(
            pages_to_warc_chunks(with_conflicting_columns(input_df)),
            f"file://{tmp_path}/with space",
        )
    )
    payloads = [(html or "").encode() for _, html in rows]
    assert_same_rows(
        resolve_archived_pages(chunks).drop("url", "n_chunks"),
        [
            (
                page_id,
                len(payload),
                digest(payload),
                "revisit" if original_id else "response",
                original_id,
                None,
            )
            for (page_id, _), payload, original_id in zip(rows, payloads, original_ids)
        ],
    )
    assert chunks.selectExpr("sum(length(data))").first()[0] == len(
        f"same{long_html}{embedded_record}{embedded_record}".encode()
    )


def test_chunks_include_running_digest_and_can_be_rewritten(spark, tmp_path):
    payload = "aé😀" * 30
    input_chunks = pages_to_warc_chunks(
        pages(spark, [(1, "u", payload), (2, "v", "other")]), chunk_bytes=11
    )
    chunks = read_archives(
        write_archives(input_chunks, str(tmp_path / "first"), file_bytes=1),
        chunk_bytes=64,
    )
    payload_chunks = sorted(
        chunks.filter("data != 'other'").collect(), key=lambda chunk: chunk.chunk_no
    )
    prefixes = list(itertools.accumulate(bytes(chunk.data) for chunk in payload_chunks))
    assert [(chunk.bytes_so_far, chunk.digest_so_far) for chunk in payload_chunks] == [
        (len(prefix), digest(prefix)) for prefix in prefixes
    ]
    assert prefixes[-1] == payload.encode() and [
        chunk.is_last for chunk in payload_chunks
    ] == [False, False, False, True]

    write_archives(
        deduplicate_and_sort_chunks(chunks.union(chunks).repartition(3)),
        str(tmp_path / "second"),
        file_bytes=1,
    )
    first, second = (
        sorted(gzip.decompress(file.read_bytes()) for file in directory.iterdir())
        for directory in tmp_path.iterdir()
    )
    assert first == second and len(first) == 2


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    input_df = pages(
        spark, [(1, "http://example.org/", "hi"), (2, "http://example.org/b", "hi")]
    )
    chunks = pages_to_warc_chunks(input_df, datetime(2025, 3, 1, tzinfo=UTC)).coalesce(
        1
    )
    remaining = Path(write_archives(chunks, str(tmp_path)).first().path).read_bytes()
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    for record, body in zip(sorted(members), (b"hi", b""), strict=True):
        raw_headers, block = record.split(b"\r\n\r\n", 1)
        version, *fields = raw_headers.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        assert version == "WARC/1.1" and headers["WARC-Date"] == "2025-03-01T00:00:00Z"
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest(b'hi')}" and (
            "WARC-Refers-To" in headers
        ) == (not body)
        assert len(block) == int(headers["Content-Length"]) + 4 and block.endswith(
            b"\r\n\r\n" + body + b"\r\n\r\n"
        )


def test_recovers_readable_records_from_third_party_and_corrupt_files(spark, tmp_path):
    wrong_digest = RECORD.replace(b"Note", b"WARC-Payload-Digest: sha1:AAAA\r\nNote")
    contents = {
        "plain.warc": RECORD + wrong_digest,
        "cut.warc.gz": gzip.compress(RECORD) + gzip.compress(RECORD)[:30],
        "garbled.warc": RECORD + b"not a record",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    chunks = read_archives(list_archives(spark, str(tmp_path)))
    assert sorted_column_values(chunks, "problem") == [
        None,
        None,
        None,
        "digest mismatch",
        "malformed",
        "truncated",
    ]
    assert chunks.filter("problem IS NULL").first().headers["Note"] == "one two"


def test_streams_large_record_with_bounded_memory():
    size = 1 << 26
    chunk_data = bytes(1 << 16)
    stream = io.BytesIO()
    tracemalloc.start()
    writer = RecordWriter(stream, level=1)
    for chunk_no in range(size // len(chunk_data)):
        chunk = {
            "record_id": "a",
            "chunk_no": chunk_no,
            "headers": {"Content-Length": size},
            "http_head": None,
        }
        writer.write(
            chunk
            | {"data": chunk_data, "is_last": (chunk_no + 1) * len(chunk_data) == size}
        )
    stream.seek(0)
    bytes_read = max(
        chunk.bytes_so_far
        for chunk in read_records(gzip.GzipFile(fileobj=stream), len(chunk_data))
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 20


@pytest.mark.parametrize(
    ("change", "message"),
    [({"chunk_no": 1}, "out of order"), ({"data": b"ab"}, "add up")],
)
def test_writer_rejects_out_of_order_or_wrong_length_chunks(change, message):
    chunk = {
        "record_id": "a",
        "chunk_no": 0,
        "is_last": True,
        "headers": {"Content-Length": "1"},
        "http_head": None,
    }
    with pytest.raises(ValueError, match=message):
        RecordWriter(io.BytesIO(), 1).write(chunk | {"data": b"a"} | change)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert resolve_archived_pages(
        read_archives(
            write_archives(pages_to_warc_chunks(pages(spark, [])), str(tmp_path))
        )
    ).isEmpty()
    assert not list(tmp_path.iterdir())
