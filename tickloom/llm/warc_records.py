"""WARC 1.1 records, each stored as a separate gzip member to allow random access by offset."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**16


class Record(NamedTuple):
    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return base32(hashlib.sha1(payload).digest())


def encode_record(
    headers: Mapping[str, object], payload: bytes, content_length: int
) -> bytes:
    """Encode an HTTP response as a gzipped WARC record, omitting headers whose value is None.

    A revisit record has no payload, but its HTTP headers still report the original `content_length`.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + payload
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = (
        _encode_headers("WARC/1.1", {**headers, **content_headers})
        + block
        + _HEADER_TERMINATOR
    )
    return gzip.compress(record, compresslevel=2, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records, holding one in memory at a time. Header names are lowercased.

    Raises an error if the archive is truncated or corrupt.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(_READ_CHUNK_BYTES)
            if not buffer:
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        headers, body = _split_headers_and_body(b"".join(chunks))
        if len(body) != int(headers["content-length"]) + len(_HEADER_TERMINATOR):
            raise ValueError(f"the record at byte {offset} has the wrong length")
        yield Record(
            offset,
            length,
            headers,
            *_split_headers_and_body(body[: -len(_HEADER_TERMINATOR)]),
        )
        offset += length


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _HEADER_TERMINATOR


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
