"""Test WARC round trips and error handling for synthetic, deliberately corrupted archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from epiloom.llm import queries
from epiloom.llm.tables import SCHEMAS, read_table
from epiloom.llm.warc import extract_page_id, read_warc, write_warc
from epiloom.llm.warc_format import BufferedFileView, read_archive
from tests.llm.samples import random_text, with_conflicting_columns

DATE = "2024-05-01T12:00:00Z"
WARC_HEADER = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: {DATE}\r\n".encode()


def make_record(
    block: bytes, header: bytes = WARC_HEADER, length: int | None = None
) -> bytes:
    return (
        header
        + b"Content-Length: %d\r\n\r\n" % (len(block) if length is None else length)
        + block
        + b"\r\n\r\n"
    )


def make_archive(*records: bytes, compress_dictionary: bool = False) -> bytes:
    dictionary = zstandard.train_dictionary(
        2000, [make_record(random_text(seed, 30).encode()) for seed in range(100)]
    )
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes))
        + dict_bytes
        + b"".join(map(compressor.compress, records))
    )


def read_payloads_or_errors(archive: bytes) -> list:
    records = list(read_archive(archive, 1 << 20))
    assert (
        list(
            read_archive(
                BufferedFileView(io.BytesIO(archive), len(archive), window_bytes=50),
                1 << 20,
            )
        )
        == records
    )
    return [record.error or record.payload for record in records]


@pytest.mark.parametrize("compress_dictionary", [False, True])
def test_reads_dictionary_from_leading_frame(compress_dictionary):
    archive = make_archive(
        make_record(b"one"),
        make_record(b""),
        make_record(b"a\r\n\r\nb"),
        compress_dictionary=compress_dictionary,
    )
    assert read_payloads_or_errors(archive) == [b"one", b"", b"a\r\n\r\nb"]


def test_reads_archive_without_dictionary_and_ignores_skippable_frames():
    skippable_frame = struct.pack("<II", 0x184D2A52, 2) + b"hi"
    assert read_payloads_or_errors(
        zstandard.compress(make_record(b"a"))
        + skippable_frame
        + zstandard.compress(make_record(b"b"))
    ) == [b"a", b"b"]
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (make_record(b"four", length=3), "Content-Length is 3"),
        (make_record(b"four", length=5), "Content-Length is 5"),
        (make_record(b"one") + make_record(b"two"), "Content-Length is 3"),
        (make_record(b"four")[:-2], "two line breaks"),
        (
            make_record(b"x", WARC_HEADER.replace(b"WARC/1.0", b"HTTP/1.1")),
            "begins with",
        ),
        (
            make_record(b"x", WARC_HEADER.replace(b"WARC-Type", b"Kind")),
            "warc-type is missing",
        ),
        (make_record(b"x", WARC_HEADER.replace(b"2024-05", b"May")), "not a date"),
        (make_record(b"x", WARC_HEADER + b"no colon\r\n"), "not a header field"),
        (make_record(b"x", WARC_HEADER + b"Content-Length: 1\r\n"), "repeated"),
        (
            make_record(b"x", WARC_HEADER + b"WARC-Block-Digest: sha1:AAAA\r\n"),
            "does not match",
        ),
        (make_record(b"x" * (2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_reads_adjacent_records(faulty, message):
    before, error, after = read_payloads_or_errors(
        make_archive(make_record(b"before"), faulty, make_record(b"after"))
    )
    assert (before, after) == (b"before", b"after") and message in error


def test_reports_corrupt_and_truncated_frames():
    archive = make_archive(
        make_record(random_text(1, 50).encode()), make_record(b"after")
    )
    offset = next(read_archive(archive, 1 << 20)).offset + 60
    corrupted = archive[:offset] + bytes([archive[offset] ^ 1]) + archive[offset + 1 :]
    assert (
        read_payloads_or_errors(corrupted)[0].startswith("bad frame")
        and read_payloads_or_errors(corrupted)[-1] == b"after"
    )
    assert "ends inside the frame" in read_payloads_or_errors(archive[:-3])[-1]
    assert read_payloads_or_errors(archive[:100])[0].startswith("bad dictionary")


def test_invalid_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        make_archive(make_record(b"good"), make_record(b"bad", length=9))
    )
    assert [
        row.payload for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [b"good", None]
    with pytest.raises(PythonException, match="Content-Length is 9"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    long_text = random_text(1, 300_000)
    special_text = "é\r\n\r\nWARC/1.1\r\n\x00"
    pages_df = frame(
        SCHEMAS["pages"],
        (5, "http://a/\r\nX: y", special_text),
        (-3, None, special_text),
        (7, "u", None),
        (8, "u", ""),
        (9, "u", long_text),
        (9, "u", long_text),
        (None, "u", special_text),
        (10, "u", "x"),
        (11, "u", "x"),
    )
    write_warc(with_conflicting_columns(pages_df), f"{tmp_path}/all", DATE)
    records_df = read_warc(spark, f"{tmp_path}/all")
    refers_to = extract_page_id(records_df.fields["warc-refers-to"])
    actual = records_df.select(
        extract_page_id(records_df.record_id),
        "record_type",
        refers_to,
        "payload",
        "url",
    ).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[0] or 0) == [
        (-3, "response", None, special_text.encode(), "about:blank"),
        (None, "response", None, special_text.encode(), "u"),
        (5, "revisit", -3, b"", "http://a/%0D%0AX:%20y"),
        (7, "response", None, b"", "u"),
        (8, "revisit", 7, b"", "u"),
        *[(9, "response", None, long_text.encode(), "u")] * 2,
        (10, "response", None, b"x", "u"),
        (11, "revisit", 10, b"", "u"),
    ]
    write_warc(pages_df, f"{tmp_path}/large_only", DATE, min_revisit_bytes=2)
    assert (
        read_warc(spark, f"{tmp_path}/large_only")
        .filter("record_type = 'revisit'")
        .count()
        == 1
    )


def test_empty_input_writes_no_records(spark, frame, tmp_path):
    write_warc(frame(SCHEMAS["pages"]), f"{tmp_path}/none", DATE)
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_written_archives_are_size_bounded_and_valid_zstandard(
    spark, corpus_dir, tmp_path
):
    pages_df = read_table(spark, corpus_dir, "pages")
    write_warc(pages_df, f"{tmp_path}/out", DATE, archive_bytes=100_000)
    files = list((tmp_path / "out").glob("*.warc.zst"))
    n_records = 0
    for content in (file.read_bytes() for file in files):
        magic, size = struct.unpack_from("<II", content)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
        )
        n_records += (
            decompressor.stream_reader(io.BytesIO(content), read_across_frames=True)
            .read()
            .count(b"WARC/1.1\r\n")
        )
        assert magic == 0x184D2A5D and len(content) < 200_000
    assert len(files) > 1 and n_records == pages_df.count()


def test_streamed_read_matches_in_memory_read(spark, tmp_path):
    for n_records in (2, 200):
        (tmp_path / f"a {n_records}%.warc.zst").write_bytes(
            make_archive(*(make_record(b"%d" % n) for n in range(n_records)))
        )
    in_memory_df, streamed_df = (
        read_warc(spark, str(tmp_path), max_loaded_bytes=limit)
        for limit in (1 << 20, 3000)
    )
    assert in_memory_df.count() == 202
    assert (
        in_memory_df.orderBy("path", "offset").collect()
        == streamed_df.orderBy("path", "offset").collect()
    )


def test_job_reports_payload_sizes_and_digests(spark, corpus_dir):
    payloads = {
        row.page_id: row.html.encode()
        for row in read_table(spark, corpus_dir, "pages").collect()
    }
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in payloads.items()
    ]
    assert sorted(
        row[:3] for row in queries.archived_pages(spark, corpus_dir).collect()
    ) == sorted(expected)
