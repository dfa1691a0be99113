"""Tests for WARC archives. Corrupt inputs are constructed deliberately to test recovery."""

import gzip
import random
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate
from unittest.mock import patch

import pytest

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.texts import generate_prose, with_conflicting_columns, write_tables
from whistlebook.llm import warc
from whistlebook.llm.corpus import read_table
from whistlebook.llm.paged_bytes import PAGE_BYTES, PagedBytes
from whistlebook.llm.queries import archive_round_trip
from whistlebook.llm.warc_format import gzip_member, serialize_record, recover_records
from whistlebook.operators.generic.skew import BROADCAST_LIMIT
from whistlebook.sources.constants import create_literal_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


def record(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return serialize_record(headers, block or generate_prose(number, 20).encode())


def test_round_trip_with_revisits(spark, corpus_dir, tmp_path):
    corpus_rows = collect_rows(read_table(spark, corpus_dir, "pages"))
    edge_cases = [
        None,
        "",
        corpus_rows[0][2],
        corpus_rows[0][2],
        "é\0\r\n\r\n",
        record(0).decode(),
        "x" * (1 << 24),
    ]
    header_injection_url = "http://a.example/\r\nWARC-Type: x"
    rows = corpus_rows + [
        (1000 + i, header_injection_url if i else None, html)
        for i, html in enumerate(edge_cases)
    ]
    last_id_by_html = {html or "": page_id for page_id, _, html in sorted(rows)}

    def expected_row(page_id, html):
        type_and_ref = (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        return (
            page_id,
            len(html.encode()),
            b32encode(sha1(html.encode()).digest()).decode(),
            *type_and_ref,
        )

    result = archive_round_trip(
        spark,
        write_tables(tmp_path, pages=make_pages_df(spark, rows)),
        str(tmp_path / "archives"),
    )
    assert collect_sorted_rows(result) == sorted(
        expected_row(page_id, html or "") for page_id, _, html in rows
    )
    decompressed = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    ]
    assert sum(
        span.record is not None
        for data in decompressed
        for span in recover_records(data)
    ) == len(rows)


def test_resolves_revisit_payloads_with_duplicate_rows_and_null_ids(
    spark, tmp_path, configure
):
    configure({BROADCAST_LIMIT: "0"})
    rows = [
        (None, "a", "same"),
        (1, "b", "same"),
        (2, "c", "same"),
        (2, "c", "same"),
        (None, "d", "other"),
    ]
    warc.write_archives(
        make_pages_df(spark, rows), tmp_path / "out", archive_bytes=1000
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, tmp_path / "out"))
    record_types = ["revisit", "revisit", "response", "response", "response"]
    assert collect_sorted_rows(resolved, "url", "record_type", "payload") == [
        (url, record_type, html.encode())
        for (_, url, html), record_type in zip(rows, record_types)
    ]
    assert resolved.select("record_id").distinct().count() == len(rows)


@pytest.mark.parametrize(
    "schemes", [{"file": "file"}, {}], ids=["known file system", "unknown file system"]
)
def test_files_roll_over_by_size_and_streamed_reads_match_in_memory_reads(
    spark, tmp_path, schemes
):
    rng = random.Random(0)
    folder = tmp_path / "100% of the pages"
    max_bytes = 300_000
    rows = [
        (i, None, rng.randbytes(200_000 if i % 50 == 0 else 5000).hex())
        for i in range(300)
    ]
    with patch.object(warc, "_ARROW_SCHEMES", schemes):
        warc.write_archives(
            make_pages_df(spark, rows).coalesce(1), folder, archive_bytes=max_bytes
        )
        in_memory = warc.read_archives(spark, folder)
        streamed = warc.read_archives(spark, folder, held_bytes=0)
    assert collect_sorted_rows(streamed) == collect_sorted_rows(in_memory)
    assert collect_sorted_rows(streamed, "payload") == sorted(
        (html.encode(),) for _, _, html in rows
    )
    assert max(collect_rows(streamed, "start"))[0] < max_bytes
    assert 8 < len(list(folder.glob("*.warc.gz" if schemes else "*.txt"))) < 20


def test_round_trip_with_empty_input(spark, tmp_path):
    assert archive_round_trip(
        spark, write_tables(tmp_path, pages=make_pages_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_corruption_at_any_offset_does_not_affect_other_records(pack):
    first, middle, last = (pack(record(number)) for number in range(3))
    blocks = [generate_prose(number, 20).encode() for number in range(3)]
    for i in range(1, len(middle)):
        for corrupted in (
            middle[:i],
            middle[i:],
            middle[:i] + bytes([middle[i] ^ 0x55]) + middle[i + 1 :],
        ):
            spans = list(recover_records(data := first + corrupted + last))
            contiguous_spans = [
                span for span in spans if not (span.record and span.fault)
            ]
            assert [span.start for span in contiguous_spans] + [len(data)] == [0] + [
                span.end for span in contiguous_spans
            ]
            assert [span.record.block for span in spans if span.record] in (
                blocks,
                blocks[::2],
            )
            assert spans[-1].start == len(first + corrupted)


def test_gaps_are_reported_with_their_bytes(spark, tmp_path):
    wrong_digest = record(3, b"abc").replace(b"abc", b"abd")
    parts = [
        b"junk",
        gzip_member(record(0)),
        b"\x1f\x8b\x08" + b"\xff" * 20,
        record(2),
        wrong_digest,
        record(4),
    ]
    parts.append(gzip_member(record(5))[:-9])
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(parts))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record(6) + record(7)))
    records = warc.read_archives(spark, tmp_path)
    offsets = [0, *accumulate(map(len, parts))]
    errors = {
        0: "no valid header",
        2: "corrupt gzip member",
        4: "wrong digest",
        6: "truncated gzip member",
    }
    assert collect_sorted_rows(
        records.filter("record_type = 'gap'"), "start", "end", "fault", "payload"
    ) == [(offsets[i], offsets[i + 1], error, parts[i]) for i, error in errors.items()]
    assert collect_sorted_rows(records.filter("fault IS NULL"), "record_id") == [
        (f"<urn:test:{n}>",) for n in (0, 2, 4, 6, 7)
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_multi_record_member_yields_each_complete_record_once(level):
    blocks = [generate_prose(number, 20).encode() for number in range(201)]
    compressed = gzip.compress(b"".join(map(record, range(200))), level)
    truncated = compressed[: len(compressed) // 2]
    n_complete = zlib.decompressobj(31).decompress(truncated).count(b"\r\n\r\n") // 2
    spans = list(recover_records(truncated + gzip_member(record(200))))
    assert n_complete > 80
    assert [span.record.block for span in spans if span.record] == blocks[
        :n_complete
    ] + blocks[200:]


def test_records_recovered_from_corrupt_member_require_digest_and_are_flagged(
    spark, tmp_path
):
    no_digest = record(1).replace(b"WARC-Block-Digest", b"WARC-Other-Field")
    (tmp_path / "cut.warc.gz").write_bytes(
        truncated := gzip.compress(record(0) + no_digest + record(2) + record(3))[:-30]
    )
    records = warc.read_archives(spark, tmp_path)
    error = "truncated gzip member"
    assert collect_sorted_rows(
        records.filter("record_type = 'gap'"), "payload", "fault"
    ) == [(truncated, error)]
    recovered = collect_sorted_rows(
        records.filter("record_type = 'resource'"), "record_id", "fault"
    )
    assert recovered == [("<urn:test:0>", error), ("<urn:test:2>", error)]


def test_large_member_is_read_in_bounded_memory_and_gap_holds_only_unparsed_bytes():
    block = record(1) + b" ".join(b"%d" % number for number in range(20_000))
    compressed = gzip.compress(record(0, block) + b"junk" + record(0, block) * 600, 1)
    tracemalloc.start()
    try:
        actual = [
            span.record.block == block if span.record else span.unread
            for span in recover_records(compressed)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == [True, b"junk"] + [True] * 600
    assert peak_bytes < 600 * len(block) / 3


@pytest.mark.parametrize(
    "spoil", [lambda member: member[:-30], lambda member: member[:-60] + bytes(60)]
)
def test_single_record_recovered_from_corrupt_member_reports_the_error(spoil):
    gap, recovered = recover_records(spoil(gzip_member(record(0) + record(1))))
    assert (recovered.record.headers["warc-record-id"], recovered.fault) == (
        "<urn:test:0>",
        gap.fault,
    )


@pytest.mark.parametrize("offset", range(-10, 2))
def test_finds_record_at_page_boundary(offset):
    *gaps, span = recover_records(b"x" * (PAGE_BYTES + offset) + record(0))
    assert (
        span.record
        and span.start == sum(len(gap.unread) for gap in gaps) == PAGE_BYTES + offset
    )


def test_corrupt_gigabyte_archive_is_read_in_bounded_memory():
    page = zlib.compress(record(0, bytes(PAGE_BYTES - 1000)), 0, 31).ljust(PAGE_BYTES)
    archive = PagedBytes(
        1 << 30, lambda number: page[:9000] + bytes([number == 300]) + page[9001:]
    )
    tracemalloc.start()
    try:
        recovered_pages = [
            span.start // PAGE_BYTES for span in recover_records(archive) if span.record
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert recovered_pages == [
        number for number in range(archive.size // PAGE_BYTES) if number != 300
    ]
    assert peak_bytes < 12 * PAGE_BYTES


@pytest.mark.parametrize(
    "false_start", [b"\x1f\x8b\x08", b"\x1f\x8b\x08\x08", b"WARC/1.1\r\nA: b\r\n"]
)
def test_bytes_read_scale_linearly_with_false_headers(false_start):
    def count_bytes_read(n_headers):
        data = PagedBytes.of(false_start * n_headers + b"\0" * 20 + record(0))
        read_sizes = []

        def read_spy(start, stop):
            read_sizes.append(len(chunk := PagedBytes.read(data, start, stop)))
            return chunk

        data.read = read_spy
        assert [bool(span.record) for span in recover_records(data)] == [False, True]
        return sum(read_sizes)

    assert count_bytes_read(20_000) < 2.1 * count_bytes_read(10_000)


def test_excessively_nested_members_are_reported_as_a_gap():
    nested = record(0)
    for _ in range(1500):
        nested = gzip_member(nested)
    spans = list(recover_records(nested + gzip_member(gzip_member(record(1)))))
    assert spans[0].fault
    assert [span.record.headers["warc-record-id"] for span in spans if span.record] == [
        "<urn:test:1>"
    ]
