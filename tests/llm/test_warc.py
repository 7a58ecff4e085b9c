"""Tests for writing WARC archives and reading them in splits."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wayline.llm.corpus import SCHEMAS
from wayline.llm.jobs import archive_pages
from wayline.llm.warc import build_page_index, read_warc, write_warc
from wayline.llm.warc_format import WarcReader, CorruptArchiveError, encode_record
from wayline.sources.tables import create_local_dataframe

INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_index(pages) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id not in (canonical_id, None)
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(rows)


def read_in_splits(archive: bytes, split_bytes: int) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(archive), "test")
    split_starts = range(0, len(archive), split_bytes)
    return [
        record.block
        for start in split_starts
        for record in reader.records_starting_in(start, start + split_bytes)
    ]


def resource(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(split_bytes):
    blocks = [random.Random(size).randbytes(size) for size in (0, 5, 300, 1, 900, 40)]
    assert read_in_splits(b"".join(map(resource, blocks)), split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [61, 5000, 70_000])
def test_gzip_members_inside_payload_are_not_parsed_as_records(split_bytes):
    inner_archive = b"".join(
        resource(random.Random(seed).randbytes(9000)) for seed in range(20)
    )
    blocks = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        inner_archive,
        b"plain",
        resource(b"last"),
    ]
    uncompressed = (
        gzip.compress(gzip.decompress(resource(block)), compresslevel=0)
        for block in blocks
    )
    assert read_in_splits(b"".join(uncompressed), split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [300, 50_000, 10**6])
def test_raises_on_corruption_at_any_offset(split_bytes):
    archive = b"".join(
        resource(random.Random(seed).randbytes(20_000)) for seed in range(12)
    )
    # Simulate corruption by flipping a byte or truncating the archive.
    flipped = [
        archive[:i] + bytes([archive[i] ^ 255]) + archive[i + 1 :]
        for i in (0, 51_000, 130_000, len(archive) - 1)
    ]
    for corrupted in [*flipped, archive[:-9]]:
        with pytest.raises(CorruptArchiveError):
            read_in_splits(corrupted, split_bytes)


def test_edge_case_pages_round_trip(spark, as_on_a_cluster, tmp_path):
    duplicate_html = "<p>" + "é" * 47 + "<p>"
    long_html = generate_text("long", 300_000)
    pages = [
        (9, "http://a.example/", duplicate_html),
        (4, None, duplicate_html),
        (4, None, duplicate_html),
        (None, "u", duplicate_html),
    ]
    pages += [
        (1, "http://a.example/x y\r\nWARC-Type: revisit", None),
        (2, "", ""),
        (3, "http://a.example/ü", long_html),
    ]
    pages += [
        (5, "u", "s" * 99),
        (6, "u", "s" * 99),
        (7, "u", "head\r\n\r\nWARC/1.1\r\n\0"),
        (-8, "u", long_html),
    ]
    archive_dir = str(tmp_path / "an archive 100%")
    files_df = write_warc(
        with_conflicting_columns(
            create_local_dataframe(spark, pages, SCHEMAS["pages"])
        ),
        archive_dir,
    )
    records_df = read_warc(spark, archive_dir, split_bytes=20_000)
    assert sum(count for (count,) in collect_sorted(files_df, "records")) == len(pages)
    assert collect_sorted(
        build_page_index(records_df), *INDEX_COLUMNS
    ) == expected_index(pages)
    assert {url for (url,) in collect_sorted(records_df, "url")} >= {
        "http://a.example/ü",
        None,
    }
    assert collect_sorted(records_df.filter("record_type = 'revisit'"), "payload") == [
        (b"",),
        (b"",),
    ]
    with pytest.raises(FileExistsError):
        write_warc(create_local_dataframe(spark, pages, SCHEMAS["pages"]), archive_dir)


def test_job_writes_standard_gzip_files(spark, sample_dir, tmp_path):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert collect_sorted(
        archive_pages(spark, str(sample_dir), str(tmp_path)), *INDEX_COLUMNS
    ) == expected_index(pages)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_empty_input(spark, tmp_path):
    assert (
        write_warc(
            create_local_dataframe(spark, [], SCHEMAS["pages"]), str(tmp_path / "new")
        ).count()
        == 0
    )
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
