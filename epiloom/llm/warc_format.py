"""Serialization and parsing of WARC 1.1 records and of Zstandard archives with one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers for a frame, a dictionary, any skippable frame, and the WARC dictionary frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D

_SKIPPABLE_HEADER_BYTES = 8
_MAX_DICTIONARY_BYTES = 8 << 20
# Read in small chunks, since 4 KB of a frame can decompress to 128 MB.
_READ_CHUNK_BYTES = 4096
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)", re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """The record parsed from the frame at ``offset``: ``fields`` keyed by lowercase name and content, or an ``error``."""

    offset: int
    fields: dict[str, str]
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


class BufferedFileView:
    """A file view that supports slicing and searching like ``bytes``, buffering only one window in memory."""

    def __init__(
        self, file: BinaryIO, length: int, window_bytes: int = 8 << 20
    ) -> None:
        self._file = file
        self._length = length
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._length)
        if start < self._start or end > self._start + len(self._window):
            self._file.seek(start)
            self._start, self._window = start, self._file.read(
                max(end - start, self._window_bytes)
            )
        return self._window[start - self._start : end - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        """Return the first offset of ``pattern`` at or after ``start``, or -1 if it is not found."""
        for offset in range(start, self._length, _READ_CHUNK_BYTES):
            if (
                index := self[
                    offset : offset + _READ_CHUNK_BYTES + len(pattern) - 1
                ].find(pattern)
            ) >= 0:
                return offset + index
        return -1


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete record, appending a Content-Length header after ``fields``."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def build_skippable_header(n_bytes: int, magic: int = SKIPPABLE_FRAMES[0]) -> bytes:
    """Build a frame header that tells a decompressor to skip the next ``n_bytes``."""
    return struct.pack("<II", magic, n_bytes)


def read_archive(
    archive: bytes | BufferedFileView, max_record_bytes: int
) -> Iterator[Record]:
    """Yield every record in an archive. After a corrupt frame, resume at the next frame's magic number."""
    try:
        decompressor = _create_decompressor(archive)
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(0, {}, error=f"bad dictionary: {error}")
        return
    offset = 0
    while offset < len(archive):
        try:
            if end := _find_skippable_frame_end(archive, offset):
                offset = end
                continue
            content, end = _decode_frame(
                decompressor, archive, offset, max_record_bytes
            )
        except (WarcError, zstandard.ZstdError) as error:
            yield Record(offset, {}, error=f"bad frame: {error}")
            next_offset = archive.find(FRAME_MAGIC, offset + 1)
            offset = next_offset if next_offset >= 0 else len(archive)
            continue
        try:
            yield _parse_record(offset, content)
        except WarcError as error:
            yield Record(offset, {}, error=f"bad record: {error}")
        offset = end


def _create_decompressor(
    archive: bytes | BufferedFileView,
) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the leading skippable frame's dictionary, which may be compressed or absent."""
    default_decompressor = zstandard.ZstdDecompressor()
    if int.from_bytes(archive[:4], "little") != DICTIONARY_FRAME:
        return default_decompressor
    if (
        end := _find_skippable_frame_end(archive, 0)
    ) > _SKIPPABLE_HEADER_BYTES + _MAX_DICTIONARY_BYTES:
        raise WarcError(f"it holds more than {_MAX_DICTIONARY_BYTES} bytes")
    dictionary = archive[_SKIPPABLE_HEADER_BYTES:end]
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decode_frame(
            default_decompressor, dictionary, 0, _MAX_DICTIONARY_BYTES
        )
    if not dictionary.startswith(DICTIONARY_MAGIC):
        raise WarcError("the leading frame holds no Zstandard dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _find_skippable_frame_end(
    archive: bytes | BufferedFileView, offset: int
) -> int | None:
    if int.from_bytes(archive[offset : offset + 4], "little") not in SKIPPABLE_FRAMES:
        return None
    end = (
        offset
        + _SKIPPABLE_HEADER_BYTES
        + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    )
    if end > len(archive):
        raise WarcError("the file ends inside a skippable frame")
    return end


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    data: bytes | BufferedFileView,
    offset: int,
    limit: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset``, verify its checksum, and return its content and end offset."""
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        chunk = data[offset : offset + _READ_CHUNK_BYTES]
        if not chunk:
            raise WarcError("the file ends inside the frame")
        content += frame.decompress(chunk)
        offset += len(chunk)
        if len(content) > limit:
            raise WarcError(f"it holds more than {limit} bytes")
    return bytes(content), offset - len(frame.unused_data)


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    fields = _parse_headers(header_bytes)
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise WarcError("it does not end in two line breaks")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {fields['content-length'][:20]}, but the block has {len(block)} bytes"
        )
    http_headers, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = http_header_bytes.decode("latin-1")
    _verify_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, http_headers, payload)


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"it begins with {version[:20]!r}")
    fields = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"{line[:40]!r} is not a header field")
        name = field_match[1].lower()
        if name in fields and name in _MANDATORY_FIELDS:
            raise WarcError(f"{name} is repeated")
        fields.setdefault(name, field_match[2].strip())
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"{missing[0]} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError(f"{fields['warc-date'][:40]!r} is not a date")
    return fields


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise WarcError(f"{name} does not match")
