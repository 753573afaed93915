"""WARC round-trip tests. All pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import random

import pytest

from bayledger.llm.warc_reader import read_archives
from bayledger.llm.warc_records import format_record
from bayledger.llm.warc_writer import parse_page_id, write_warc_files
from tests.builders import collect_sorted_rows
from tests.llm.samples import inject_task_failures, random_text, add_conflicting_columns


def make_pages_df(spark, rows: list[tuple]):
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return add_conflicting_columns(pages.coalesce(2))


def make_warc_record(
    record_id: str, block: bytes, gzip_level: int | None = None
) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, gzip_level):
    rng = random.Random(10)
    nested_records = (make_warc_record("inner", b"x") * 400).decode()
    htmls = [
        None,
        "",
        "Ünï 😀\r\n\r\n",
        nested_records,
        random_text(rng, 12_000),
        *["<p>copy</p>"] * 40,
    ]
    htmls += [random_text(rng, 30) for _ in range(60)]
    pages = make_pages_df(
        spark, [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    )
    output_dir = str(tmp_path / "web archives")

    n_written = write_warc_files(
        inject_task_failures(pages), output_dir, gzip_level=gzip_level, file_bytes=9_000
    )
    records = read_archives(spark, output_dir, split_bytes=16_000)

    payloads = [(html or "").encode() for html in htmls]
    canonical_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = []
    for page_id, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = canonical_ids[payload]
        record_fields = (
            ("response", payload, None)
            if canonical_id == page_id
            else ("revisit", None, canonical_id)
        )
        expected.append(
            (
                page_id,
                f"http://example.org/{page_id}",
                len(payload),
                digest,
                *record_fields,
            )
        )
    result_df = records.select(
        parse_page_id("record_id"),
        *("target_uri", "payload_bytes", "payload_digest", "record_type", "payload"),
        parse_page_id("refers_to"),
    )
    assert n_written == len(htmls)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_record_format_matches_warc_spec(spark, tmp_path):
    pages = make_pages_df(spark, [(7, "http://example.org/a b\r\nWARC-Type: x", "hi")])
    write_warc_files(pages, str(tmp_path), date="2024-01-02T03:04:05Z")
    (file,) = tmp_path.iterdir()
    assert gzip.decompress(file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2024-01-02T03:04:05Z",
        "WARC-Target-URI: http://example.org/a%20b%0D%0AWARC-Type:%20x",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        *("", "hi", "", ""),
    ]


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_reader_ignores_records_nested_in_payloads(spark, tmp_path, gzip_level):
    # Gzip level 0 stores its input uncompressed, so the inner gzip members appear in the raw bytes.
    inner_record = make_warc_record("inner", b"made up", gzip_level)
    # The truncated block shares its outer record's trailer, so a top-level record follows its inner one.
    blocks = [
        inner_record * 150,
        b"WARC/1.1\r\nbroken",
        b"\x1f\x8b\x08\xff",
        inner_record[:-4],
        b"",
    ] * 2
    archive = b"".join(
        make_warc_record(f"real {i}", block, gzip_level)
        for i, block in enumerate(blocks)
    )
    (tmp_path / "nested.warc").write_bytes(archive)
    (tmp_path / "empty.warc").touch()

    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path), split_bytes=3001), "record_id", "payload"
    )

    assert actual == [(f"real {i}", block) for i, block in enumerate(blocks)]


@pytest.mark.parametrize(
    "tail",
    [make_warc_record("cut", b"x" * 99)[:-20], b"junk" + make_warc_record("late", b"")],
)
def test_corrupt_archive_raises_with_file_name_and_byte_offset(spark, tmp_path, tail):
    valid_record = make_warc_record("first", b"fine")
    (tmp_path / "damaged.warc").write_bytes(valid_record + tail)
    with pytest.raises(
        ValueError,
        match=f"damaged.warc has no whole record at byte {len(valid_record)}",
    ):
        read_archives(spark, str(tmp_path))


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [(1, None, "abc"), (1, None, "abc"), (2, "", "abc"), (None, "u:x", "abc")]
    rows += [(3, "u:y", "ab"), (4, "u:z", "ab")]
    write_warc_files(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "target_uri", "record_type"
    ) == [
        *((f"u:{name}", "response") for name in "xyz"),
        *[("urn:page:1", "revisit")] * 2,
        ("urn:page:2", "response"),
    ]
    with pytest.raises(FileExistsError):
        write_warc_files(make_pages_df(spark, rows), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc_files(make_pages_df(spark, []), str(tmp_path / "new")) == 0
    assert read_archives(spark, str(tmp_path / "new")).collect() == []
