"""Read and write the records of a single WARC file (ISO 28500), uncompressed or gzipped.

Header field names map to snake_case column names: ``WARC-Target-URI`` becomes ``warc_target_uri``.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the "skip lengths" extra field, which some crawlers also write. It stores the
# member's compressed and uncompressed sizes, so readers can skip a record without decompressing it.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_LENGTHS = "<II"
_MEMBER_HEADER = len(_MEMBER_START) + len(_SKIP_FIELD) + struct.calcsize(_LENGTHS)

_READ_AHEAD = 2**20
_HEADER_STEP = 1_024
_MAX_HEADER = 2**24

_ACRONYMS = {"warc", "id", "uri", "ip"}
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CHUNKED = re.compile(
    rb"(?i)(?:(\r\ntransfer-encoding:.*),|\r\ntransfer-encoding:)[ \t]*chunked *"
)


def field_name(column: str) -> str:
    parts = column.lower().split("_")
    return "-".join(
        part.upper() if part in _ACRONYMS else part.title() for part in parts
    )


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and escaping control characters in the rest."""
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields.items()
        if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_LENGTHS, zlib.crc32(record), len(record))
    lengths = struct.pack(
        _LENGTHS, _MEMBER_HEADER + len(compressed) + len(trailer), len(record)
    )
    return b"".join([_MEMBER_START, _SKIP_FIELD, lengths, compressed, trailer])


def split_block(content_type: str | None, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into HTTP headers (``None`` for non-HTTP content) and payload.

    Chunked payloads are decoded and ``chunked`` is removed from ``Transfer-Encoding``, so the
    headers and payload still form a valid message.
    """
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    headers, _, body = block.partition(_BLANK_LINE)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", headers):
        headers = _CHUNKED.sub(rb"\1", headers)
        body = _decode_chunked(body)
    return headers.decode("latin-1"), body


def http_block(headers: str | None, payload: bytes) -> bytes:
    """Build a block from HTTP headers and a non-chunked payload; the inverse of ``split_block``."""
    return (
        payload
        if headers is None
        else headers.encode("latin-1") + _BLANK_LINE + payload
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it was stored without chunk framing."""
    chunks = []
    offset = 0
    size_pattern = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")
    while size_match := size_pattern.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body


class RecordReader:
    """Iterate over record headers. To read a record's block, call ``block`` before advancing.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members with skip
    lengths; other members are decompressed incrementally and discarded. Raises ``ValueError`` if a
    record is corrupt or truncated, or if its header is still unterminated after 16 MiB.
    """

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._window = memoryview(b"")
        self._window_start = 0
        self._at = 0
        self._gzipped = self._peek(2) == _GZIP_MAGIC
        self._buffer, self._unread = b"", 0
        self._inflater = None
        self._member_start = self._member_end = self._member_left = 0

    def __iter__(self) -> Iterator[dict[str, str | int]]:
        while self._reach_record():
            offset = (
                self._member_start if self._gzipped else self._at - len(self._buffer)
            )
            fields = self._header()
            self._unread = fields["content_length"]
            yield fields | {"file": self._name, "offset": offset}
            self._skip()

    def block(self) -> bytes:
        parts = [self._buffer]
        buffered_bytes = len(self._buffer)
        while buffered_bytes < self._unread:
            parts.append(self._more(self._unread - buffered_bytes + len(_BLANK_LINE)))
            buffered_bytes += len(parts[-1])
        data = b"".join(parts)
        block, self._buffer, self._unread = (
            data[: self._unread],
            data[self._unread :],
            0,
        )
        return block

    def _reach_record(self) -> bool:
        while not (stripped := self._buffer.lstrip(b"\r\n")):
            if self._at >= self._size and self._inflater is None:
                return False
            self._buffer = self._more(_HEADER_STEP)
        self._buffer = stripped
        return True

    def _header(self) -> dict[str, str | int]:
        while _BLANK_LINE not in self._buffer:
            if len(self._buffer) >= _MAX_HEADER:
                raise self._damaged("a header without end")
            self._buffer += self._more(max(_HEADER_STEP, len(self._buffer)))
        header, _, self._buffer = self._buffer.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {
            name.lower().replace("-", "_"): value.strip(" \t")
            for name, _, value in pairs
        }
        if (
            not version.startswith("WARC/")
            or not fields.get("content_length", "").isdecimal()
        ):
            raise self._damaged("no WARC header")
        return fields | {"content_length": int(fields["content_length"])}

    def _skip(self) -> None:
        bytes_to_skip = self._unread - len(self._buffer)
        self._buffer, self._unread = self._buffer[self._unread :], 0
        if bytes_to_skip <= 0:
            return
        if not self._gzipped:
            self._at += bytes_to_skip
        elif self._member_left == bytes_to_skip + len(_BLANK_LINE):
            self._at, self._inflater = self._member_end, None
        else:
            while bytes_to_skip:
                bytes_to_skip -= len(self._more(min(bytes_to_skip, _READ_AHEAD)))
        if self._at > self._size:
            raise self._damaged("a cut-off record")

    def _more(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` of record data; empty if only gzip framing was consumed."""
        if self._gzipped and self._inflater is None:
            self._open_member()
        raw = self._peek(min(max_bytes, _READ_AHEAD))
        if not raw:
            raise self._damaged("a cut-off record")
        if not self._gzipped:
            self._at += len(raw)
            return bytes(raw)
        try:
            data = self._inflater.decompress(raw, max_bytes)
        except zlib.error as error:
            raise self._damaged("broken compression") from error
        unused = self._inflater.unused_data or self._inflater.unconsumed_tail
        self._at += len(raw) - len(unused)
        self._member_left -= len(data)
        if self._inflater.eof:
            self._inflater = None
        return data

    def _open_member(self) -> None:
        header = bytes(self._peek(_MEMBER_HEADER))
        has_extra = len(header) == _MEMBER_HEADER and header[3] & 0x04
        has_skip_lengths = has_extra and header[len(_MEMBER_START) :].startswith(
            _SKIP_FIELD
        )
        compressed_size, self._member_left = (
            struct.unpack(_LENGTHS, header[-8:]) if has_skip_lengths else (0, 0)
        )
        self._member_start, self._member_end = self._at, self._at + compressed_size
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def _peek(self, count: int) -> memoryview:
        start = self._at - self._window_start
        window_end = self._window_start + len(self._window)
        if (
            self._at + count > window_end
            and window_end < self._size
            and self._at < self._size
        ):
            self._window = memoryview(
                self._file.read_at(max(count, _READ_AHEAD), self._at)
            )
            self._window_start, start = self._at, 0
        return self._window[start : start + count]

    def _damaged(self, reason: str) -> ValueError:
        return ValueError(
            f"{self._name} has {reason} near byte {min(self._at, self._size)}"
        )
