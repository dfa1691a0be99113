"""Write pages as WARC archives, and read archives with recovery from corruption.

Output goes through Spark's own writer, so archives can be stored on any Hadoop-compatible file system, and a failed or
duplicate task attempt leaves no partial file. Spark cannot choose output file names or read part of a file, so tasks
use PyArrow's file systems for both. The driver never accesses an archive.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whistlebook.llm.frames import text_or_empty
from whistlebook.llm.paged_bytes import PAGE_BYTES, PagedBytes
from whistlebook.llm.warc_format import (
    FileSegment,
    compute_digest,
    gzip_member,
    serialize_record,
    recover_records,
)
from whistlebook.operators.generic.sequences import with_row_number
from whistlebook.operators.generic.skew import (
    broadcast_and_measure,
    top_n_per_key,
    lookup_join,
)
from whistlebook.sources.folder import Folder
from whistlebook.sources.scratch import materialize

GAP = "gap"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = (
    "archive string, start bigint, end bigint, record_type string, record_id string, url string, date string, "
    "refers_to string, payload binary, payload_bytes bigint, payload_digest string, fault string"
)
_BYTES_PER_BATCH = 4 << 20
_LINES_PER_ARCHIVE = 1024

# Maps Hadoop URI schemes to PyArrow's, for the file systems that both support.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_SPARK_PART_FILE_GLOB = "part-*-c[0-9]*.txt"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to .warc.gz files in `folder`, which must not exist.

    Each file holds at most `archive_bytes`, excluding its last record. On file systems that PyArrow does not support,
    the files keep Spark's .txt suffix, which `read_archives` also accepts.

    The payload is the full html in UTF-8, or empty if null. Payloads are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Duplicate rows are all written, each with its own record id.
    A null id sorts lowest, and a null URL is written as about:blank. Other columns are ignored, and empty input
    produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    line_bytes = max(archive_bytes // _LINES_PER_ARCHIVE, min(archive_bytes, 1 << 16))

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip_member(_build_page_record(date, **page))
            for batch in batches
            for page in batch.to_pylist()
        )
        return (
            pa.record_batch({"line": pa.array([line], pa.binary())})
            for line in _members_to_lines(members, line_bytes)
        )

    def rename_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filesystem, path in map(_resolve_filesystem, batch["path"].to_pylist()):
                _rename_idempotent(
                    filesystem, path, path.removesuffix(".txt") + ".warc.gz"
                )
            yield batch

    lines = (
        _with_revisits(pages)
        .mapInArrow(pack_records, "line binary")
        .select(F.col("line").cast("string"))
    )
    lines.write.option("maxRecordsPerFile", archive_bytes // line_bytes).text(
        str(folder), "none", lineSep="\0"
    )
    if _is_arrow_supported(pages.sparkSession, folder):
        # Materialize the paths first, because a retried task could not list a file that has already been renamed.
        paths = materialize(
            _files(pages.sparkSession, folder, _SPARK_PART_FILE_GLOB).select("path"),
            "archives",
        )
        paths.mapInArrow(rename_archives, paths.schema).write.save(
            format="noop", mode="append"
        )


def read_archives(
    spark: SparkSession, path: str, held_bytes: int = 16 << 20
) -> DataFrame:
    """Read the .warc and .warc.gz files at `path` into one row per record and one "gap" row per unreadable segment.

    Each row has its `archive` and byte range, from `start` to `end` (exclusive). A gap has a `fault`, keeps the
    quarantined bytes as its `payload` and is logged. A record's `payload` is the raw body after its HTTP headers. A
    revisit has no payload, only the size and digest of the one it `refers_to`. A record with a `fault` was recovered
    from a corrupt gzip member: its content matches its digest, but its headers are unverified.

    Files larger than `held_bytes` are streamed and may be any size, provided that PyArrow supports the file system.
    Spark loads all other files fully into memory.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for segment in (
                recover_records(content.as_py())
                if content.is_valid
                else _recover_file_records(uri)
            ):
                fields = (
                    _record_fields(segment)
                    if segment.record
                    else _gap_fields(uri, segment)
                )
                rows.append(
                    {
                        "archive": uri,
                        "start": segment.start,
                        "end": segment.end,
                        "fault": segment.fault,
                    }
                    | fields
                )
                buffered_bytes += 500 + len(fields.get("payload", b""))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = _files(spark, path, f"{{*.warc,*.warc.gz,{_SPARK_PART_FILE_GLOB}}}")
    small = files.where(F.col("length") <= held_bytes)
    large = files.where(F.col("length") > held_bytes)
    large = (
        large.withColumn("content", F.lit(None).cast("binary"))
        if _is_arrow_supported(spark, path)
        else large
    )
    return (
        small.union(large).select("path", "content").mapInArrow(parse_archives, schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit row from `read_archives` with its response's payload, or null if the response is missing."""
    is_revisit = F.col("record_type") == "revisit"
    payloads = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to"), "payload"
    )
    responses = top_n_per_key(payloads, ["refers_to"], [F.length("payload")])
    resolved = lookup_join(
        records.where(is_revisit).drop("payload"), responses, ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_archives`. Returns null for other records."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Build the columns passed to `_build_page_record`, detecting revisits and duplicates from ids and digests only.

    The join key includes the page id, so a frequent payload does not become a hot key.
    """
    payload = text_or_empty("html").cast("binary")
    key_cols = ["page_id", "content"]
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    key_counts = rows.groupBy(*key_cols).agg(F.count("*").alias("n_rows"))
    responses = key_counts.groupBy("content").agg(F.max("page_id").alias("response"))
    response_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")
    )
    duplicate_keys = lookup_join(key_counts, responses, ["content"]).withColumn(
        "response", response_id
    )
    duplicate_keys = duplicate_keys.where("response IS NOT NULL OR n_rows > 1")
    duplicate_keys, metrics = broadcast_and_measure(
        duplicate_keys, "revisits", n=F.max("n_rows")
    )
    annotated = lookup_join(rows, duplicate_keys, key_cols, "left").withColumn(
        "copy", F.lit(1).cast("bigint")
    )
    if (metrics["n"] or 1) > 1:
        duplicates = (
            annotated.where("n_rows > 1")
            .drop("copy")
            .withColumn("arrival", F.monotonically_increasing_id())
        )
        numbered = with_row_number(
            materialize(duplicates, "repeated"), key_cols, ["url", "arrival"], "copy"
        ).drop("arrival")
        annotated = annotated.where("coalesce(n_rows, 1) = 1").unionByName(numbered)
    return annotated.drop("n_rows")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: str,
    response: int | None,
    copy: int,
) -> bytes:
    is_revisit = response is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{content[:32]}:{copy}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) if url else "about:blank",
        "WARC-Refers-To": (
            f"<urn:page:{response}:{content[:32]}:1>" if is_revisit else None
        ),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _files(spark: SparkSession, path: str, names: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", names).load(str(path))
    )


def _is_arrow_supported(spark: SparkSession, path: str) -> bool:
    return urlsplit(Folder(spark, path).uri).scheme in _ARROW_SCHEMES


def _resolve_filesystem(name: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI listed by Spark, which has a scheme but is not URL-encoded."""
    scheme, _, rest = name.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}")


def _rename_idempotent(files: FileSystem, path: str, new_path: str) -> None:
    """Rename a file, unless an earlier attempt of the same task already renamed it."""
    try:
        files.move(path, new_path)
    except OSError:
        if [info.type for info in files.get_file_info([path, new_path])] != [
            FileType.NotFound,
            FileType.File,
        ]:
            raise


def _recover_file_records(name: str) -> Iterator[FileSegment]:
    filesystem, path = _resolve_filesystem(name)
    with filesystem.open_input_file(path) as file:
        yield from recover_records(
            PagedBytes(
                file.size(), lambda page: file.read_at(PAGE_BYTES, page * PAGE_BYTES)
            )
        )


def _members_to_lines(members: Iterable[bytes], line_bytes: int) -> Iterator[bytes]:
    """Pack gzip members into lines of up to `line_bytes`, because Spark rolls output files by line count.

    An oversized member is followed by empty members, one per line, so that the line count reflects its size.
    """
    line, padding = bytearray(), gzip_member(b"")
    for member in chain(members, [None]):
        if line and (member is None or len(line) + len(member) > line_bytes):
            yield _member_to_line(bytes(line))
            n_padding_lines = (
                0
                if len(line) <= line_bytes
                else len(line) // max(line_bytes - len(padding), 1)
            )
            yield from [_member_to_line(padding)] * n_padding_lines
            line.clear()
        line += member or b""


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as the line separator.

    That byte is the high byte of the uncompressed size. From 16 MiB up it is non-zero, so an empty member is appended.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _record_fields(segment: FileSegment) -> dict[str, object]:
    headers = segment.record.headers
    http_headers = b""
    payload = segment.record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    fields = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
    }
    if fields["record_type"] != "revisit":
        return fields | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": compute_digest(payload),
        }
    length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_headers)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return fields | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": digest or None,
    }


def _gap_fields(archive: str, gap: FileSegment) -> dict[str, object]:
    logging.getLogger("whistlebook").warning(
        "%s: %s, bytes %d to %d", archive, gap.fault, gap.start, gap.end
    )
    return {"record_type": GAP, "payload": gap.unread}
