"""Read and write web pages as Zstandard-compressed WARC archives."""

import re
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from epiloom.functions.frames import skew_join
from epiloom.llm import warc_format
from epiloom.llm.arrays import slice_batches
from epiloom.llm.frames import store_lookup_table, store
from epiloom.llm.tables import coalesce_to_empty
from epiloom.sources import filesystem

SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_RECORD_ID_TEMPLATE = "<urn:epiloom:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SAMPLE_BYTES = 2 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path``, returning one row per record.

    The compression dictionary is read from an archive's leading skippable frame, and each subsequent frame must
    contain exactly one record. Frame checksums, the version line, mandatory fields, lengths and digests are
    validated. If ``strict``, a corrupt record fails the job. Otherwise it produces a row with only ``path``,
    ``offset`` and ``error``, and reading continues. Empty files and directories produce no rows.

    Archives up to ``max_loaded_bytes`` are loaded whole by Spark. Larger archives produce the same rows but
    are streamed through PyArrow's file systems, so memory usage does not grow with archive size.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, length, content in zip(
                batch["path"].to_pylist(), batch["length"].to_pylist(), batch["content"]
            ):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open(file_path)
                ) as file:
                    records = warc_format.read_archive(
                        warc_format.BufferedFileView(file, length), max_record_bytes
                    )
                    yield from _iter_record_batches(file_path, records, strict)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    small_files = files.where(col("length") <= max_loaded_bytes).select(
        "path", "length", "content"
    )
    large_files = files.where(col("length") > max_loaded_bytes).select("path", "length")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        decode_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    crawled_at: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``, dated ``crawled_at``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response
    record and the rest as revisit records that refer to it. Rows with a null id or the response's id are also
    written as responses. Null html becomes an empty payload, and a null url becomes ``about:blank``. An empty
    table produces an archive with no records.

    Each task trains a compression dictionary on its first records and rolls over to a new archive at
    ``archive_bytes``. Files are committed by Spark's text writer, so failed or retried tasks leave no partial output.
    """
    payloads = pages.select(
        "page_id", "url", coalesce_to_empty("html").cast("binary").alias("payload")
    )
    hashed_payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    digests = store(
        hashed_payloads.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    responses = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = (
        skew_join(digests, responses, "digest")
        .where(col("page_id") > col("refers_to"))
        .distinct()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        for archive in _build_archives(
            (_serialize_page_record(crawled_at, **row) for row in rows), archive_bytes
        ):
            # The text writer appends a newline to every row. End with a skippable frame so decoders ignore it.
            yield pa.record_batch(
                {"archive": [archive + warc_format.build_skippable_header(1)]}
            )

    records = hashed_payloads.join(
        store_lookup_table(revisits), ["page_id", "digest"], "left"
    ).drop("digest")
    archives = records.mapInArrow(encode_partition, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    for name in filesystem.list_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            filesystem.rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id written by :func:`write_warc`, or return null for any other id."""
    return regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("bigint")


def _open(hadoop_path: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe=":/@")
    )
    return fs.open_input_file(path)


def _iter_record_batches(
    path: str, records: Iterator[warc_format.Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        if strict and record.error:
            raise warc_format.WarcError(
                f"{path}, offset {record.offset}: {record.error}"
            )
        rows.append(
            record._asdict()
            | {
                "path": path,
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
        )
        n_bytes += len(record.payload or b"") + 1024
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _serialize_page_record(
    crawled_at: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    digest = warc_format.sha1_base32(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(
            f"unknown-{digest}" if page_id is None else page_id
        ),
        "WARC-Date": crawled_at,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return warc_format.serialize_record(fields, http_headers.encode() + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(refers_to),
    }
    return warc_format.serialize_record(fields, http_headers.encode())


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    samples, n_bytes = [], 0
    while n_bytes < _DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    dictionary = _train_dictionary(samples)
    dict_frame = b""
    if dictionary:
        compressed = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            warc_format.build_skippable_header(
                len(compressed), warc_format.DICTIONARY_FRAME
            )
            + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = bytearray()
    for record in chain(samples, records):
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dict_frame + frames
            frames.clear()
    if frames:
        yield dict_frame + frames


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a Zstandard dictionary, or return None if there are too few samples. The format does not require one."""
    try:
        return (
            zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=512, d=8, split_point=1.0
            )
            if samples
            else None
        )
    except zstandard.ZstdError:
        return None
