"""Stream WARC records (ISO 28500) as chunk rows to avoid loading entire records into memory."""

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterator
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Larger header blocks are treated as corrupt, so a file without line breaks cannot exhaust memory.
_MAX_HEADER_BYTES = 1 << 24


class RecordChunk(NamedTuple):
    """A chunk of a record's payload. The first also holds the WARC ``headers`` and the HTTP header block, if any.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative through the end of this chunk, so the last
    chunk's values cover the full payload. The last chunk also reports any error in ``problem``.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str] | None
    http_head: bytes | None
    data: bytes
    bytes_so_far: int
    digest_so_far: str | None
    problem: str | None


class RecordWriter:
    """Appends records to a file chunk by chunk, compressing each record as a separate gzip member."""

    def __init__(self, stream: BinaryIO, level: int):
        self.records = 0
        self._stream, self._level = stream, level
        self._member = None
        self._expected = None
        self._missing_bytes = 0

    @property
    def is_between_records(self) -> bool:
        """Whether the last record is complete."""
        return self._member is None

    def write(self, chunk: dict) -> None:
        """Take the next chunk. Those of a record must come in order and add up to its ``Content-Length``."""
        block = chunk["data"] or b""
        if self.is_between_records and chunk["chunk_no"] == 0:
            headers = dict(chunk["headers"])
            self._member = zlib.compressobj(self._level, zlib.DEFLATED, _GZIP_WBITS)
            self._stream.write(self._member.compress(_serialize_headers(headers)))
            self._missing_bytes = int(_get_header(headers, "Content-Length"))
            block = (chunk["http_head"] or b"") + block
        elif (
            self.is_between_records
            or (chunk["record_id"], chunk["chunk_no"]) != self._expected
        ):
            raise ValueError(
                f"chunk {chunk['chunk_no']} of {chunk['record_id']} is out of order"
            )
        self._expected = chunk["record_id"], chunk["chunk_no"] + 1
        self._missing_bytes -= len(block)
        self._stream.write(self._member.compress(block))
        if chunk["is_last"]:
            if self._missing_bytes:
                raise ValueError(
                    f"the chunks of {chunk['record_id']} don't add up to its Content-Length"
                )
            self._stream.write(
                self._member.compress(_END_OF_RECORD) + self._member.flush()
            )
            self._member = None
            self.records += 1


def _serialize_headers(headers: dict[str, str]) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    escaped = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    return "\r\n".join([_VERSION, *escaped, "", ""]).encode()


def _get_header(headers: dict[str, str], name: str) -> str:
    """Look up a header case-insensitively, returning an empty string if it is missing."""
    return headers.get(name) or next(
        (value for key, value in headers.items() if key.lower() == name.lower()), ""
    )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[RecordChunk]:
    """Yield all record chunks. On corrupt input, stop with a chunk whose ``problem`` is 'truncated' or 'malformed'."""
    last_chunk = None
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if not line.isspace():
                for last_chunk in _read_record(line, stream, chunk_bytes):
                    yield last_chunk
    except (EOFError, ValueError, zlib.error, BadGzipFile) as error:
        problem = "truncated" if isinstance(error, EOFError) else "malformed"
        if last_chunk is None or last_chunk.is_last:
            last_chunk = RecordChunk(None, -1, False, None, None, b"", 0, None, None)
        error_chunk = RecordChunk(
            last_chunk.record_id,
            last_chunk.chunk_no + 1,
            True,
            None,
            None,
            b"",
            0,
            None,
            problem,
        )
        yield error_chunk._replace(
            bytes_so_far=last_chunk.bytes_so_far, digest_so_far=last_chunk.digest_so_far
        )


def _read_record(
    version_line: bytes, stream: BinaryIO, chunk_bytes: int
) -> Iterator[RecordChunk]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record begins here")
    headers = _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES))
    expected_bytes = int(_get_header(headers, "Content-Length"))
    if expected_bytes < 0:
        raise ValueError("a record has a negative length")
    is_http = (
        _get_header(headers, "Content-Type").lower().startswith("application/http")
    )
    http_head = (
        _read_header_block(stream, min(expected_bytes, _MAX_HEADER_BYTES))
        if is_http
        else None
    )
    expected_bytes -= len(http_head or b"")

    record_id = _get_header(headers, "WARC-Record-ID")
    hasher = hashlib.sha1()
    bytes_read = 0
    for chunk_no in itertools.count():
        data = stream.read(read_size := min(chunk_bytes, expected_bytes - bytes_read))
        if len(data) < read_size:
            raise EOFError
        hasher.update(data)
        bytes_read += len(data)
        is_last = bytes_read == expected_bytes
        running_digest = base64.b32encode(hasher.digest()).decode()
        header_fields = (headers, http_head) if chunk_no == 0 else (None, None)
        problem = (
            "digest mismatch"
            if is_last
            and _has_digest_mismatch(headers, running_digest, hasher.hexdigest())
            else None
        )
        yield RecordChunk(
            record_id,
            chunk_no,
            is_last,
            *header_fields,
            data,
            bytes_read,
            running_digest,
            problem,
        )
        if is_last:
            return


def _has_digest_mismatch(headers: dict[str, str], *encoded_digests: str) -> bool:
    """Check for a payload SHA-1 mismatch. Revisit records are exempt, as their digest covers the referenced payload."""
    algorithm, _, declared_digest = (
        _get_header(headers, "WARC-Payload-Digest").upper().partition(":")
    )
    is_verifiable = (
        algorithm == "SHA1" and _get_header(headers, "WARC-Type") != "revisit"
    )
    return is_verifiable and declared_digest not in map(str.upper, encoded_digests)


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while limit and lines[-1:] not in ([b"\r\n"], [b"\n"]):
        lines.append(stream.readline(limit))
        if not lines[-1]:
            raise EOFError
        limit -= len(lines[-1])
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers into a dict, unfolding continuation lines and joining repeated headers with commas."""
    headers, name = {}, None
    for line in header_block.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name:
            headers[name] += f" {line.strip()}"
        elif line.strip():
            name, value = (part.strip() for part in line.split(":", 1))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
