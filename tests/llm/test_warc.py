"""Tests for dictionary-compressed WARC files, using synthetic pages and simulated corruption."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tallygrad.errors import MalformedInputError, OutputExistsError
from tallygrad.llm.warc import ArchiveSettings, read_archives, write_archives
from tallygrad.llm.warc_records import build_record, parse_record, read_frames
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_df, random_text

SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(13)
    menu = random_text(rng, 150)
    regular = [
        (
            i,
            f"http://example.com/{i}",
            f"<nav>{menu}</nav><p>é {random_text(rng, 20)}</p>",
        )
        for i in range(200)
    ]
    edge_cases = [
        (200, None, None),
        (201, "http://example.com/a b\r\nWARC-Type: x", ""),
        (202, "", "\r\n\r\nWARC/1.1\r\n"),
    ]
    return [
        *regular,
        *edge_cases,
        regular[7],
        (-1, "u", regular[5][2]),
        (None, "v", regular[6][2]),
        (203, "w", random_text(rng, 50_000)),
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory, pages) -> Path:
    folder = tmp_path_factory.mktemp("warc") / "archives"
    settings = ArchiveSettings(archive_bytes=20_000, dictionary_bytes=8000)
    write_archives(make_df(spark, pages, SCHEMA), str(folder), NOON, settings)
    return folder


def test_round_trip_preserves_all_pages(spark, pages, archives):
    revisit_targets = {5: -1, None: 6, 201: 200}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if page_id in revisit_targets else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                len(payload),
                digest,
                revisit_targets.get(page_id),
                stored_payload,
            )
        )
    records = read_archives(spark, str(archives)).collect()
    assert_same_rows(
        [(row.page_id, *row[6:10], row.payload) for row in records], expected
    )
    record_ids = {row.page_id: row.record_id for row in records}
    assert all(
        row.refers_to_record == record_ids[row.refers_to]
        for row in records
        if row.record_type == "revisit"
    )


def test_archives_match_format_and_records_decompress_independently(pages, archives):
    files = [path.read_bytes() for path in archives.glob("*.warc.zst")]
    n_records = 0
    assert len(files) > 3
    for content in files:
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        )
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        n_records += decompressed.count(b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n")
        for offset, size, record in read_frames(memoryview(content)):
            assert decompressor.decompress(content[offset : offset + size]) == record
            assert b"<nav>" not in record or size < len(zstandard.compress(record)) / 2
    assert n_records == len(pages)


def test_corrupt_data_raises_malformed_input_error(archives):
    content = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises(MalformedInputError):
        list(read_frames(memoryview(content[:-20])))
    with pytest.raises(MalformedInputError):
        parse_record(
            build_record({"page_id": 1, "url": "u"}, None, b"right", "").replace(
                b"right", b"wrong"
            )
        )


def test_existing_output_is_not_overwritten(spark, archives):
    with pytest.raises(OutputExistsError):
        write_archives(make_df(spark, [], SCHEMA), str(archives), NOON)


@pytest.mark.parametrize(
    "htmls, kinds",
    [([], []), (["ab", "ab", "abc", "abc"], ["response"] * 3 + ["revisit"])],
)
def test_handles_no_dictionary_and_payloads_below_revisit_threshold(
    spark, like_large_data, tmp_path, htmls, kinds
):
    pages = make_df(spark, [(i, "u", html) for i, html in enumerate(htmls)], SCHEMA)
    write_archives(
        pages, str(tmp_path / "out"), NOON, ArchiveSettings(min_revisit_bytes=3)
    )
    assert_same_rows(
        read_archives(spark, str(tmp_path / "out")).select("page_id", "record_type"),
        enumerate(kinds),
    )
