"""Test WARC writes and reads. Pages are synthetic, and some files are deliberately corrupted."""

import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from reelmine.llm import queries
from reelmine.llm.warc.archive import Archive, BundleLayout
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, stored

SMALL_BUNDLE_LAYOUT = BundleLayout(frame_bytes=2000, frames_per_bundle=4)


def write(spark, output_dir, pages):
    pages_df = with_clashing_columns(
        stored(spark, pages, "page_id bigint, url string, html string")
    )
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    return Archive.write(
        pages_df, str(output_dir), captured_at, layout=SMALL_BUNDLE_LAYOUT
    )


def expected_inventory(pages):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha256(payload), *type_and_ref))
    return rows


def generate_pages(n):
    return [(i, f"https://example.org/{i}", generate_text(i, 60)) for i in range(n)]


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path, either_plan):
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    html_bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        injected_header,
        generate_text(1, 300_000),
    ]
    pages = [
        (-i, f"https://example.org/{i}", html) for i, html in enumerate(html_bodies)
    ]
    pages += [(i, "https://example.org/hot", "copy " * 40) for i in range(100, 200)]
    pages += [
        pages[8],
        (None, None, "copy " * 40),
        (2**62, "http://é/a b\r\nWARC-Type: x", "y"),
    ]
    archive = write(spark, tmp_path, pages)

    assert_same_rows(archive.inventory(), expected_inventory(pages))
    assert_same_rows(
        archive.pages().drop("url"), [(i, html or "") for i, _, html in pages]
    )
    urls = dict(archive.records().select("page_id", "url").collect())
    assert (urls[None], urls[2**62]) == (
        "about:blank",
        "http://%C3%A9/a%20b%0D%0AWARC-Type:%20x",
    )


def test_bundles_are_valid_zstandard_with_seek_table(spark, tmp_path):
    write(spark, tmp_path, generate_pages(40))
    bundles = sorted(tmp_path.glob("bundles/*.warc.zst"))
    content = b""
    for bundle in bundles:
        data = bundle.read_bytes()
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(data), read_across_frames=True
        )
        records = reader.read()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        assert magic == 0x8F92EAB1 and n_frames <= 4
        assert list(map(sum, zip(*frame_sizes))) == [
            len(data) - 17 - 8 * n_frames,
            len(records),
        ]
        content += records
    assert len(bundles) > 2
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 40
    assert content.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == 40


def test_index_lookup_reads_only_selected_frames_and_full_scan_detects_corruption(
    spark, tmp_path
):
    pages = generate_pages(40)
    archive = write(spark, tmp_path, pages)
    (tmp_path / "bundles/left-by-a-lost-task.warc.zst").write_bytes(b"half a file")
    assert archive.records().count() == 40

    for bundle in tmp_path.glob("bundles/*.warc.zst"):
        data = bundle.read_bytes()
        bundle.write_bytes(data[:50] + bytes(20) + data[70:])
    intact_index_df = archive.index().filter("frame > 0")
    expected = [
        (row.page_id, pages[row.page_id][2].encode())
        for row in intact_index_df.collect()
    ]
    assert expected
    assert_same_rows(
        archive.records(intact_index_df).select("page_id", "payload"), expected
    )
    with pytest.raises(Exception, match="ZstdError"):
        archive.records().collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert write(spark, tmp_path, []).inventory().count() == 0
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, generate_pages(1))


def test_sample_pages_match_expected_inventory(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = expected_inventory(
        read_sample_rows(data_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(queries.archived_pages(spark, str(data_dir)), expected)
