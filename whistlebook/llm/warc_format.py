"""The WARC file format (ISO 28500): serialize records, and recover all intact records from a corrupt file.

The reader keeps only a few pages and one record in memory, regardless of the size of the file or of a gzip member.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha1

from whistlebook.llm.paged_bytes import GZIP_WBITS, PAGE_BYTES, GzipMember, PagedBytes

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_CANDIDATE_START_PATTERN = re.compile(_GZIP_MAGIC + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TERMINATOR = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(_TERMINATOR + b"|" + _CANDIDATE_START_PATTERN.pattern)

# Inside a gap, a candidate gzip member must start a record within this many bytes, which keeps false positives cheap.
_PROBE_BYTES = 1024


@dataclass(frozen=True)
class Record:
    """A validated WARC record, with lowercase header names."""

    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class FileSegment:
    """A byte range from `start` to `end` (exclusive) that is either a `record` or a gap with a `fault`.

    A gap keeps its bytes in `unread`, decompressed if the gap is inside a gzip member.
    """

    start: int
    end: int
    record: Record | None = None
    fault: str | None = None
    unread: bytes = b""


class CorruptDataError(ValueError):
    """Raised when the bytes at an offset are not a valid record or gzip member."""


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return b32encode(sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers whose value is None and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _TERMINATOR


def gzip_member(content: bytes) -> bytes:
    """Compress `content` into a single gzip member."""
    return zlib.compress(content, 3, GZIP_WBITS)


def recover_records(
    data: bytes | PagedBytes, max_depth: int = 4
) -> Iterator[FileSegment]:
    """Yield every record in a file, uncompressed or in gzip members, and every gap between them, in file order.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks. The
    skipped bytes form one gap with the first fault; a gap spanning several pages is yielded page by page. Segments
    inside a member share that member's byte range. Nested members are decompressed up to `max_depth` levels, and
    deeper ones are reported as a gap.

    A corrupt member, such as a file that was compressed as a whole and then truncated, is also a gap. Any of its
    records that still decompress and match their digest are yielded after it, with the gap's range and fault.
    """
    data = data if isinstance(data, PagedBytes) else PagedBytes.of(data)
    offset, gap_start, fault, corrupt_member_offsets = 0, 0, None, []

    def flush_gap() -> Iterator[FileSegment]:
        for start in range(gap_start, offset, PAGE_BYTES):
            end = min(start + PAGE_BYTES, offset)
            yield FileSegment(start, end, fault=fault, unread=data.read(start, end))
        for start in corrupt_member_offsets:
            yield from (
                FileSegment(gap_start, offset, record, fault)
                for record in _recover_partial_member(data, start, offset)
            )

    while offset < data.size:
        is_member = (
            max_depth > 0
            and data.has(_GZIP_MAGIC, offset)
            and (not fault or _is_plausible_start(data, offset))
        )
        try:
            segments, end = (
                _read_member(data, offset, max_depth - 1)
                if is_member
                else _read_record(data, offset)
            )
        except CorruptDataError as error:
            fault = fault or str(error)
            if is_member:
                corrupt_member_offsets.append(offset)
            offset = data.find(_CANDIDATE_START_PATTERN, offset + 1)
            continue
        yield from flush_gap()
        yield from (
            FileSegment(offset, end, segment.record, segment.fault, segment.unread)
            for segment in segments
        )
        offset, gap_start, fault, corrupt_member_offsets = end, end, None, []
    yield from flush_gap()


def _is_plausible_start(data: PagedBytes, start: int) -> bool:
    try:
        prefix = zlib.decompressobj(GZIP_WBITS).decompress(
            data.read(start, start + _PROBE_BYTES), 2 * len(_VERSION_PREFIX)
        )
    except zlib.error:
        return False
    return prefix.lstrip(b"\r\n").startswith((_VERSION_PREFIX, _GZIP_MAGIC))


def _read_record(data: PagedBytes, start: int) -> tuple[Iterable[FileSegment], int]:
    record, end = _parse_record(data, start)
    return [FileSegment(start, end, record)], end


def _read_member(
    data: PagedBytes, start: int, max_depth: int
) -> tuple[Iterable[FileSegment], int]:
    member = GzipMember(data, start, data.size)
    if member.fault:
        raise CorruptDataError(member.fault)
    return recover_records(member.content, max_depth), member.end


def _recover_partial_member(
    data: PagedBytes, start: int, stop: int
) -> Iterator[Record]:
    records = (
        segment.record
        for segment in recover_records(GzipMember(data, start, stop).content, 0)
        if segment.record
    )
    return (record for record in records if _declared_digest(record.headers))


def _declared_digest(headers: Mapping[str, str]) -> str | None:
    match = re.fullmatch("sha1:([A-Z2-7]{32})", headers.get("warc-block-digest", ""))
    return match and match[1]


def _parse_record(data: PagedBytes, start: int) -> tuple[Record, int]:
    # A truncated header would run into the next record's header, so stop at the next candidate record start.
    header_end = (
        data.find(_HEADER_END_PATTERN, start + 1) + len(_TERMINATOR)
        if data.has(_VERSION_PREFIX, start)
        else start
    )
    if not (
        header_match := _HEADER_PATTERN.fullmatch(
            data.read(start, min(header_end, start + 8 * PAGE_BYTES))
        )
    ):
        raise CorruptDataError("no valid header")
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not all(name in headers for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise CorruptDataError("missing header field")
    end = header_end + int(headers["content-length"])
    if not data.has(_TERMINATOR, end):
        raise CorruptDataError("wrong length")
    block = data.read(header_end, end)
    if (
        expected_digest := _declared_digest(headers)
    ) and expected_digest != compute_digest(block):
        raise CorruptDataError("wrong digest")
    return Record(headers, block), end + len(_TERMINATOR)
