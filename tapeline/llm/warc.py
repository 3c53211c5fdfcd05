"""Read and write web pages as `.warc.zst` archives on any filesystem that Spark supports."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import repeat
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.errors import BadDataError
from tapeline.llm import warc_format
from tapeline.llm.batches import sanitize_utf8
from tapeline.llm.columns import null_to_empty
from tapeline.operators.joins import join_lookup
from tapeline.sources.filesystem import change_extensions

EXTENSION = ".warc.zst"
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 128 * 2**20
MAX_RECORD_BYTES = 2**30
DICTIONARY_BYTES = 32 * 2**10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 2**20
_CHUNKS_PER_ARCHIVE = 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters that need no percent-encoding in a URI, in addition to letters and digits.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new `folder`.

    Each task rolls over to a new archive, with its own dictionary, once the current one reaches `archive_bytes`.
    This keeps every archive small enough to load into memory, regardless of partition size.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    and the others as revisit records. Duplicate rows with that id are all responses, and a page with a null id is a
    revisit if any of its duplicates has an id. Null html becomes an empty payload, a null or empty URL becomes
    `about:blank`, and other columns are ignored. Empty input produces an archive with no records. Only digests are
    shuffled, unless there are too many duplicated digests to broadcast.
    """
    payload = null_to_empty("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        "page_id", sanitize_utf8("url").alias("url"), payload
    ).withColumn("sha1", F.sha1("payload"))
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date=date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for frames in _iter_archive_chunks(records, archive_bytes):
            # The text writer appends a newline to each row, so wrap that byte in a skippable frame.
            row = frames + warc_format.skippable_header(warc_format.SKIPPABLE_MAGIC, 1)
            yield pa.record_batch({"frames": [row]})

    # Spark's built-in writer commits each file exactly once, even when tasks are retried.
    chunks = join_lookup(hashed_pages, originals, ["sha1"], "left").mapInArrow(
        serialize_partition, "frames binary"
    )
    writer = chunks.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", _CHUNKS_PER_ARCHIVE
    )
    writer.text(folder, "none", "\n")
    change_extensions(pages.sparkSession, folder, ".txt", EXTENSION)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives under `path`, one row per record. Each task loads one compressed file (up to 2 GB) at a time.

    Rows contain the `file`, the frame's `offset`, the `headers` keyed by lowercase name, the `payload` if requested
    and present, and the `payload_bytes` and hexadecimal SHA-1 `payload_digest` of the full payload. A corrupt frame
    or record fails the job if `strict`, and otherwise produces a row with its `file`, `offset` and `error`.
    """

    def parse_file(file: str, content: memoryview) -> Iterator[dict]:
        for offset, record in warc_format.read_records(content, max_record_bytes):
            if not isinstance(record, str):
                yield vars(record) | {"file": file, "offset": offset} | (
                    {} if with_payloads else {"payload": None}
                )
            elif strict:
                raise BadDataError(f"{file} at byte {offset}: {record}")
            else:
                yield {"file": file, "offset": offset, "error": record}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows = parse_file(file.as_py(), memoryview(content.as_buffer()))
                for row_batch in _batch_by_size(
                    rows, lambda row: 512 + len(row.get("payload") or b"")
                ):
                    yield pa.RecordBatch.from_pylist(row_batch, _RECORDS)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )


def with_page_columns(records: DataFrame) -> DataFrame:
    """Add `record_type`, `url`, and the `page_id` and `refers_to` that `write_archives` stores in the headers."""
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
            "refers_to": headers["refers-to-page-id"].try_cast("long"),
        }
    )


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {sha1}').urn}>"


def _format_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: str,
    original_id: int | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": warc_format.labelled_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = _HTTP_HEAD % len(payload)
    if original_id in (None, page_id):
        return warc_format.format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, sha1),
        "Refers-To-Page-ID": original_id,
    }
    return warc_format.format_record(headers | revisit_headers, http_head)


def _iter_archive_chunks(
    records: Iterable[bytes], archive_bytes: int
) -> Iterator[bytes]:
    """Yield a task's archive chunks. The writer splits files by row count, so pad full archives with empty chunks."""
    batches = _batch_by_size(records, len)
    for first_batch in batches:
        size = 0
        for count, chunk in enumerate(_compress(first_batch, batches), start=1):
            yield chunk
            size += len(chunk)
            if size >= archive_bytes or count == _CHUNKS_PER_ARCHIVE:
                yield from repeat(b"", _CHUNKS_PER_ARCHIVE - count)
                break


def _compress(
    first_batch: list[bytes], remaining_batches: Iterator[list[bytes]]
) -> Iterator[bytes]:
    """Yield one compressed chunk per batch. Prepend a dictionary trained on the first batch if it has enough data."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, first_batch, k=512, d=8, f=18, steps=1
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        dict_frame = (
            warc_format.skippable_header(
                warc_format.DICTIONARY_FRAME_MAGIC, len(dictionary)
            )
            + dictionary.as_bytes()
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield b"".join([dict_frame, *map(compressor.compress, first_batch)])
    for batch in remaining_batches:
        yield b"".join(map(compressor.compress, batch))


def _batch_by_size(items: Iterable, size_of) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
