"""The ``.warc.zst`` binary format: a dictionary followed by one Zstandard frame per WARC record.

This follows WARC 1.1 (ISO 28500) and the IIPC's "Zstandard Compression for WARC Files 1.0".
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for a regular frame, the skippable dictionary frame, and all skippable frames.
_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = "<II"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_CONTINUATION_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 2**16
_SAMPLE_BYTES = 2**21
# Decompress in small chunks so the size limit catches a decompression bomb early.
_STEP_BYTES = 2**12


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None ``fields`` and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header fields keyed by lowercase name, HTTP headers and payload."""

    fields: dict[str, str]
    http_headers: str | None
    payload: bytes

    @classmethod
    def parse(cls, content: bytes) -> Record:
        """Parse a frame's content as a single record, validating its header, length and digests."""
        header, _, rest = content.partition(_BLANK_LINE)
        fields = _parse_header(header)
        block = rest[: -len(_BLANK_LINE)]
        terminator = rest[-len(_BLANK_LINE) :]
        if terminator != _BLANK_LINE:
            raise ArchiveError("the record doesn't end with a blank line")
        if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
            raise ArchiveError(
                f"content-length is {fields['content-length']}, not {len(block)}"
            )
        _check_digest(fields, "warc-block-digest", block)

        http_headers, payload = None, block
        if fields.get("content-type", "").startswith("application/http"):
            raw_headers, _, payload = block.partition(_BLANK_LINE)
            http_headers = raw_headers.decode("latin-1")
        # The payload digest covers the full, decoded payload, which these records don't contain.
        is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
        is_encoded = "\ntransfer-encoding:" in (http_headers or "").lower()
        if not (fields["warc-type"] == "revisit" or is_partial or is_encoded):
            _check_digest(fields, "warc-payload-digest", payload)
        return cls(fields, http_headers, payload)


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = _CONTINUATION_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError(f"{version[:20]!r} is no WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise ArchiveError(f"{line[:40]!r} is no header field")
        name, value = match[1].lower(), match[2].strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (base32_digest.rstrip("="), digest.hex()):
            raise ArchiveError(f"{name} doesn't match")


def write_frames(
    stream: BinaryIO, records: Iterable[bytes], compression_level: int
) -> int:
    """Write an archive with a dictionary trained on the first records; return the record count."""
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=1024, d=8)
    except zstandard.ZstdError:
        # Too few records to train a dictionary, which is optional in this format.
        dictionary = None
    else:
        packed = zstandard.compress(dictionary.as_bytes(), compression_level)
        stream.write(
            struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME_MAGIC, len(packed))
            + packed
        )
    compressor = zstandard.ZstdCompressor(
        compression_level, dictionary, write_checksum=True
    )
    count = 0
    for count, record in enumerate(chain(sample, records), 1):
        stream.write(compressor.compress(record))
    return count


class ArchiveReader:
    """Reads a seekable stream record by record, buffering at most ``max_record_bytes``."""

    def __init__(self, stream: BinaryIO, size: int, max_record_bytes: int) -> None:
        self._stream = stream
        self._size = size
        self._limit = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[tuple[int, int, Record | ArchiveError]]:
        """Yield each frame's offset and length, along with its record or error.

        After undecodable bytes, reading resumes at the next frame's magic number.
        """
        while (offset := self._stream.tell()) < self._size:
            try:
                content = self._next_content(offset)
                result = None if content is None else Record.parse(content)
            except ArchiveError as error:
                result = error
            if result is not None:
                yield offset, self._stream.tell() - offset, result

    def _next_content(self, offset: int) -> bytes | None:
        """Consume one frame and return its decompressed content, or None if it is skippable."""
        try:
            magic, length = struct.unpack(_SKIPPABLE_HEADER, self._stream.read(8))
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                self._stream.seek(offset)
                return self._decode_frame()
            if offset + 8 + length > self._size:
                raise ArchiveError("the file ends inside a skippable frame")
            if magic == _DICTIONARY_FRAME_MAGIC:
                self._load_dictionary(length)
            self._stream.seek(offset + 8 + length)
            return None
        except (ArchiveError, zstandard.ZstdError, struct.error) as error:
            self._find_frame(offset + 1)
            raise ArchiveError(f"bad frame: {error}") from error

    def _load_dictionary(self, length: int) -> None:
        if length > self._limit:
            raise ArchiveError(f"the dictionary has over {self._limit} bytes")
        data = self._stream.read(length)
        if int.from_bytes(data[:4], "little") == _FRAME_MAGIC:
            self._stream.seek(-length, 1)
            self._decompressor = zstandard.ZstdDecompressor()
            data = self._decode_frame()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data)
        )

    def _decode_frame(self) -> bytes:
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (chunk := self._stream.read(_STEP_BYTES)):
                raise ArchiveError("the file ends inside it")
            content += decoder.decompress(chunk)
            if len(content) > self._limit:
                raise ArchiveError(f"it holds over {self._limit} bytes")
        self._stream.seek(-len(decoder.unused_data), 1)
        return bytes(content)

    def _find_frame(self, offset: int) -> None:
        magic = _FRAME_MAGIC.to_bytes(4, "little")
        for start in range(offset, self._size, _STEP_BYTES):
            self._stream.seek(start)
            if (
                index := self._stream.read(_STEP_BYTES + len(magic) - 1).find(magic)
            ) >= 0:
                self._stream.seek(start + index)
                return
        self._stream.seek(self._size)
