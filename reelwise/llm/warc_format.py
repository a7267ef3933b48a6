"""The byte layout of WARC records (ISO 28500), and archive files as tasks read and write them."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1F\x7F]")


class DamagedArchiveError(ValueError):
    """The bytes are not the WARC record that they should be."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """A whole record. Null headers are left out, and control characters are percent-encoded."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda found: quote(found[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + END_OF_RECORD


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-case names; None at the end."""
    line = b"\n"
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchiveError(f"expected a record, found {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line:
            raise DamagedArchiveError("a record's header does not end")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            label, _, value = text.partition(":")
            name = label.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchiveError("a record has no Content-Length")
    return bytes(raw + line), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """The block that follows a header, in chunks."""
    left = int(fields["content-length"])
    while left:
        chunk = stream.read(min(left, _CHUNK_BYTES))
        if not chunk:
            raise DamagedArchiveError("a record is cut short")
        left -= len(chunk)
        yield chunk


def extract_payload(block: bytes, fields: Mapping[str, str]) -> bytes:
    """What follows the HTTP headers if the block is an HTTP message, else the whole block."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    end = re.search(rb"\r?\n\r?\n", block)
    return block[end.end() :] if end else b""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(path: str) -> BinaryIO:
    """A file for reading at any offset."""
    system, location = _resolve_filesystem(path)
    return system.open_input_file(location)


@contextmanager
def inflated(path: str) -> Iterator[BinaryIO]:
    """An archive's records as one stream, whether it has one gzip member, many or none."""
    with io.BufferedReader(open_file(path), _CHUNK_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


@contextmanager
def published(path: str) -> Iterator[BinaryIO]:
    """A new file that gets its name only when complete, so that a task can safely run again."""
    system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    system.create_dir(folder)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    system.move(draft, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of a path as Hadoop writes it, which is not percent-encoded."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
