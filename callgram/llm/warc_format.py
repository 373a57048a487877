"""Streaming WARC 1.1 records (ISO 28500) to and from a file, a chunk at a time."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from callgram.errors import DataQualityError

MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload. ``n_bytes`` and ``digest`` cover the payload up to and including this chunk."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    number: int
    is_last: bool
    data: bytes
    n_bytes: int
    digest: str


def encode_base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def format_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a version or status line, the headers that are not ``None``, and the terminating blank line."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def write_record(
    file: BinaryIO, headers: Mapping, block: Iterable[bytes], n_bytes: int, level: int
) -> None:
    """Append a record as a single gzip member. The chunks of its content ``block`` must total ``n_bytes``."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    file.write(
        compressor.compress(
            format_header_block("WARC/1.1", {**headers, "Content-Length": n_bytes})
        )
    )
    for chunk in block:
        n_bytes -= len(chunk)
        file.write(compressor.compress(chunk))
    if n_bytes:
        raise DataQualityError(
            f"The chunks of record {headers['WARC-Record-ID']} don't add up to its length."
        )
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from a plain or gzipped archive, at least one per record. Header names are lowercased.

    For HTTP records, the payload is the body after the HTTP headers. For other records, it is the whole content block.
    """
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline(MAX_HEADER_BYTES):
        if version.isspace():
            continue
        headers, _ = _read_headers(stream, MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise DataQualityError(
                f"Expected a WARC record with a length, but found {version[:40]!r}."
            )
        remaining = int(headers["content-length"])
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, bytes_read = _read_headers(
                stream, min(remaining, MAX_HEADER_BYTES)
            )
            remaining -= bytes_read

        digest = hashlib.sha1()
        offsets = range(0, max(remaining, 1), chunk_bytes)
        for chunk_no, start in enumerate(offsets):
            stop = min(start + chunk_bytes, remaining)
            data = stream.read(stop - start)
            if len(data) < stop - start:
                raise DataQualityError(
                    f"Record {headers.get('warc-record-id')} is cut off."
                )
            digest.update(data)
            yield Chunk(
                headers,
                http_headers,
                chunk_no,
                stop == remaining,
                data,
                stop,
                encode_base32(digest.digest()),
            )


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line, joining folded lines. Returns the headers and the number of bytes read."""
    headers, bytes_read, name = {}, 0, None
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name in headers:
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        if colon and " " not in name:
            headers[name] = value.strip(" \t\r\n")
    return headers, bytes_read
