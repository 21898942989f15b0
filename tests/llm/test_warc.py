"""Tests for WARC round trips and recovery, using synthetic pages and deliberate corruption."""

import base64
import gzip
import hashlib
import io

import pytest

from spokewatch.llm import queries, sql_checks, warc, warc_format
from spokewatch.llm.warc_format import Gap, Record, build_record, recover_records
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import create_df, generate_text


def record(record_id, compress, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2020-01-01",
    }
    return build_record(
        headers, block or generate_text(30, record_id).encode(), compress
    )


def read(content, limit=2**20):
    items = list(recover_records(io.BytesIO(content), limit))
    record_ids = [
        int(item.headers["warc-record-id"])
        for item in items
        if isinstance(item, Record)
    ]
    return record_ids, [item for item in items if isinstance(item, Gap)]


def pages(spark, records):
    return create_df(spark, records, "page_id long, url string, html string")


@pytest.mark.parametrize("compress", [True, False])
def test_truncation_at_any_byte_preserves_adjacent_records(compress):
    first, second, third = (record(record_id, compress) for record_id in (1, 2, 3))
    for length in range(1, len(second)):
        record_ids, gaps = read(first + second[:length] + third)
        assert record_ids == [1, 3] and [gap[:2] for gap in gaps] == [
            (len(first), length)
        ]
    assert read(first + second[:-5])[1][0][:2] == (len(first), len(second) - 5)


@pytest.mark.parametrize(
    ("compress", "reason"),
    [(True, "corrupt gzip member"), (False, "block digest differs")],
)
def test_detects_bit_flip(compress, reason):
    corrupt = bytearray(record(1, compress))
    corrupt[-6] ^= 1
    assert read(bytes(corrupt) + record(2, compress)) == (
        [2],
        [Gap(0, len(corrupt), reason)],
    )


def test_junk_with_false_record_markers_yields_single_gap():
    junk = (b"\x1f\x8b\x08 WARC/1.0\r\nnot a field\r\n" + bytes(3000)) * 9
    actual = read(b"x" + junk + record(1, True) + record(2, False))
    assert actual == ([1, 2], [Gap(0, len(junk) + 1, "no version line")])


def test_records_nested_in_valid_payload_are_not_parsed():
    assert read(record(1, False, record(2, False) + record(3, True))) == ([1], [])


def test_oversized_records_are_quarantined():
    record_ids, gaps = read(record(1, True, bytes(5000)) + record(2, True), limit=4000)
    assert record_ids == [2] and gaps[0].reason == "record too large"


@pytest.mark.parametrize("held_bytes", [2**24, 100])
def test_recovers_records_from_multi_record_gzip_member(monkeypatch, held_bytes):
    monkeypatch.setattr(warc_format, "_HELD_MEMBER_BYTES", held_bytes)
    records = [record(record_id, False) for record_id in range(400)]
    records[1], records[399] = records[1][:-30] + bytes(20_000), records[399][:50]
    first = record(-1, True)
    ids, gaps = read(
        first + gzip.compress(b"".join(records)) + record(400, True), limit=4000
    )
    assert ids == [-1, 0, *range(2, 399), 400]
    assert [gap[:2] for gap in gaps] == [
        (len(first), len(records[1])),
        (len(first), 50),
    ]
    assert gaps[0].reason.endswith(f"at byte {len(records[0])} of the member")


@pytest.mark.parametrize("held_bytes", [2**24, 100])
def test_truncated_gzip_member_keeps_only_digest_verified_records(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(warc_format, "_HELD_MEMBER_BYTES", held_bytes)
    records = [record(record_id, False) for record_id in range(100)]
    records[3] = records[3].replace(b"WARC-Block-Digest", b"Note")
    data = gzip.compress(b"".join(records))[:-30]
    assert read(data) == (
        [0, 1, 2, *range(4, 99)],
        [Gap(0, len(data), "truncated gzip member")],
    )


def test_parses_header_variants_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    raw_record = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: 1\r\nWARC-Date: 2020\r\nNote: one\r\n"
        b"\ttwo\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    first, second = recover_records(io.BytesIO(gzip.compress(raw_record * 2)), 2**20)
    assert first == second and (first.payload, first.headers["note"]) == (
        b"body",
        "one two",
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts, compress):
    big = "é" * 50
    small = "x" * 99
    long = generate_text(300_000, 1) + "\r\n\r\nWARC/1.1\r\n"
    records = [
        (5, "http://a.example/ b\r\nInjected: 1", big),
        (-3, None, big),
        *[(7, "http://é.example/", big)] * 2,
        (None, "", big),
        *[(n, "u", html) for n, html in enumerate([small, small, None, "", long], 10)],
    ]
    output_dir = str(tmp_path / "a b+100%")
    archives_df = warc.write_archives(
        pages(spark, records), output_dir, 100, 900, compress
    )
    warc_df = warc.read_archives(archives_df)

    def make_index_row(page_id, html):
        is_revisit = html == big and page_id != -3
        type_and_ref = ("revisit", -3) if is_revisit else ("response", None)
        return page_id, len((html or "").encode()), sha256(html or ""), *type_and_ref

    assert archives_df.count() > 2
    assert_same_rows(
        warc.index_pages(warc_df), [make_index_row(n, html) for n, _, html in records]
    )
    urls = dict(rows(warc_df.select("page_id", "url")))
    assert [urls[n] for n in (-3, 7, None)] == [None, "http://é.example/", ""]
    assert urls[5] == "http://a.example/%20b%0D%0AInjected:%201"


def test_corrupt_archives_yield_records_and_quarantine_log(spark, tmp_path):
    valid_record = record(1, True)
    (tmp_path / "a b+c.warc.gz").write_bytes(
        valid_record + valid_record[:40] + record(2, True)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"not an archive")
    df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert_same_rows(
        df.filter("payload IS NOT NULL").select("record_id"), [("1",), ("2",)]
    )
    assert rows(warc.quarantined_gaps(df).select("offset", "gap_bytes")) == [
        (len(valid_record), 40)
    ]


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    (tmp_path / "part-of-a-lost-task.warc.gz").write_bytes(record(1, True))
    archives_df = warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.read_archives(archives_df).isEmpty()
    assert warc.index_pages(warc.read_archives(archives_df)).isEmpty()


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), sql_checks.ARCHIVED_PAGES, data_dir
    )
