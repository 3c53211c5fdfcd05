"""Tests for reading and writing WARC archives of synthetic pages, including deliberately corrupted records."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tapeline.llm import warc, warc_format
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, make_prose, with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nWARC-Date: 2026-05-30T00:00:00Z\r\n"
    b"WARC-Target-URI: x://a\r\n\tb\r\nWARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compress_record(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        getattr(record, "payload", record)
        for _, record in warc_format.read_records(archive, 10**6)
    ]


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    small_html = "é" * 499 + "x"
    large_html = "é" * 500
    responses = [
        (n, f"x://a/{n}", text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, small_html, small_html, "\r\n\r\nWARC/1.1\r\n"]
        )
    ]
    responses += [(90, None, large_html)] * 2 + [
        (91, "x://a\r\nPage-ID: 7", make_prose(1, 1000) * 800),
        (None, "", ""),
    ]
    revisits = [(-5, "x://é", large_html), (None, "x://b", large_html)]
    output_dir = str(tmp_path / "archives")
    warc.write_archives(
        with_extra_columns(
            create_df(spark, responses + revisits, PAGE_SCHEMA), "payload", "sha1"
        ),
        output_dir,
    )

    def build_expected_row(
        page_id: int | None, html: str | None, refers_to: int | None
    ) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )

    records = warc.with_page_columns(warc.read_archives(spark, output_dir))
    assert_same_rows(
        records.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload",
            "payload_bytes",
            "payload_digest",
        ),
        [build_expected_row(n, html, None) for n, _, html in responses]
        + [build_expected_row(n, html, 90) for n, _, html in revisits],
    )
    headers = {
        row["page_id"]: dict(row["headers"]) for row in by_id(records, "page_id")
    }
    assert headers[-5]["warc-refers-to"] == headers[90]["warc-record-id"]
    assert [headers[n]["warc-target-uri"] for n in (90, 91)] == [
        "about:blank",
        "x://a%0D%0APage-ID:%207",
    ]


def test_standard_zstd_decompressor_reads_archive_with_embedded_dictionary(
    spark, tmp_path
):
    pages = create_df(
        spark, [(n, f"x://a/{n}", make_prose(n, 500)) for n in range(900)], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(
        pages, str(tmp_path / "archives"), captured_at=datetime(2026, 5, 30, tzinfo=UTC)
    )
    (archive,) = [path.read_bytes() for path in tmp_path.rglob("part-*.warc.zst")]
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == 899
    )
    assert decompressed.count(b"WARC-Date: 2026-05-30T00:00:00Z") == 900
    assert sorted(read_payloads_or_errors(archive)) == sorted(
        make_prose(n, 500).encode() for n in range(900)
    )
    assert all(
        "Dictionary mismatch" in error
        for error in read_payloads_or_errors(archive[8 + dict_size :])
    )


def test_large_partition_is_split_into_self_contained_archives(spark, tmp_path):
    texts = [make_prose(n, 700) for n in range(900)]
    pages = create_df(
        spark, [(n, f"x://a/{n}", text) for n, text in enumerate(texts)], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"), archive_bytes=100_000)
    archives = [path.read_bytes() for path in tmp_path.rglob("part-*.warc.zst")]
    assert len(archives) > 2 and max(map(len, archives)) < 2**20
    assert all(
        archive.startswith(struct.pack("<I", 0x184D2A5D)) for archive in archives
    )
    assert sorted(
        payload.decode()
        for archive in archives
        for payload in read_payloads_or_errors(archive)
    ) == sorted(texts)
    assert warc.read_archives(spark, str(tmp_path / "archives")).count() == len(texts)


def test_reads_compressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + make_prose(seed).encode() for seed in range(100)]
    )
    compressed_dict = compress_record(dictionary.as_bytes())
    record_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    assert (
        read_payloads_or_errors(
            struct.pack("<II", 0x184D2A5D, len(compressed_dict))
            + compressed_dict
            + record_frame * 2
        )
        == [b"hello"] * 2
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            compress_record(RECORD.replace(b"WARC/1.0", b"WARC/9.9")),
            "not a WARC record",
        ),
        (
            compress_record(RECORD.replace(b"WARC-Date", b"Date")),
            "warc-date is missing",
        ),
        (
            compress_record(RECORD.replace(b"WARC-Target", b"Target")),
            "warc-target-uri is missing",
        ),
        (compress_record(RECORD.replace(b"2026-05", b"May")), "not a time"),
        (
            compress_record(RECORD.replace(b"Length: 5", b"Length: 6")),
            "content-length does not match",
        ),
        (
            compress_record(RECORD.replace(b"Length: 5", b"Length: +5")),
            "content-length does not match",
        ),
        (compress_record(RECORD[:-1] + b"x"), "content-length does not match"),
        (compress_record(RECORD * 2), "content-length does not match"),
        (compress_record(RECORD.replace(b"hello", b"jello")), "digest does not match"),
        (
            compress_record(
                RECORD.replace(b"hello", b"jello").replace(b"Payload", b"Block")
            ),
            "block-digest does not match",
        ),
        (compress_record(RECORD)[:-1] + b"?", "checksum"),
        (compress_record(bytes(10**7)), "more than 1000000 bytes"),
        (compress_record(RECORD)[:40], "error"),
        (b"stray bytes", "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, error, after = read_payloads_or_errors(
        compress_record(RECORD) + damaged + compress_record(RECORD)
    )
    assert before == after == b"hello" and complaint in error


def test_handles_archive_truncated_at_any_offset():
    frame = compress_record(RECORD)
    for length in range(1, len(frame)):
        payload, error = read_payloads_or_errors(frame + frame[:length])
        assert payload == b"hello" and isinstance(error, str)


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "torn.warc.zst").write_bytes(
        compress_record(RECORD) + compress_record(RECORD)[:-9]
    )
    records = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "payload", "error"
    )
    assert_same_rows(
        records,
        [
            (0, b"hello", None),
            (len(compress_record(RECORD)), None, "the frame is cut off"),
        ],
    )
    with pytest.raises(PythonException, match="torn.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "archives")
    warc.write_archives(create_df(spark, [], PAGE_SCHEMA), output_dir)
    assert warc.read_archives(spark, output_dir).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(create_df(spark, [], PAGE_SCHEMA), output_dir)
