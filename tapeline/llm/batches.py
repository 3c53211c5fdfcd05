"""Process text in size-bounded Arrow chunks inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from tapeline.functions.columns import ColumnOrName
from tapeline.llm.columns import null_to_empty

# Intermediate arrays use tens of times more memory than the chunk itself.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def iter_chunks(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Split columns into chunks of rows, each ending with the row at which its size reaches `CHUNK_BYTES`."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    end_offsets, start = np.cumsum(row_sizes), 0
    while start < len(end_offsets):
        stop = 1 + int(
            np.searchsorted(
                end_offsets, end_offsets[start] - row_sizes[start] + CHUNK_BYTES
            )
        )
        yield tuple(column[start:stop] for column in columns)
        start = stop


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Spark's Arrow batches to the chunk size, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def apply_arrow_udf(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `kernel` to chunks of `columns` as an Arrow UDF. Each task has its own copy of the kernel."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(*batch.flatten()):
                yield kernel(*chunk)
        _release_memory()

    _configure_arrow_batch_size(SparkSession.active())
    arguments = struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    return arrow_udf(apply, result_type)(arguments)


def map_chunks(
    df: DataFrame, kernel: Callable[..., pa.StructArray], schema: str
) -> DataFrame:
    """Apply `kernel` to the columns of each chunk of `df`. It may return any number of rows per chunk."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(*batch.columns):
                yield pa.RecordBatch.from_struct_array(kernel(*chunk))
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def fields(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in columns.values()], list(columns)
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as a UTF-8 encoded Python `bytes` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text in code points."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_pairs(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix counting the occurrences of each (row, column) index pair."""
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order. Texts are split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word
    owners: np.ndarray  # Source text index of each word
    counts: np.ndarray  # Word count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        text_indices = np.repeat(
            np.arange(len(texts)), parts.value_lengths().to_numpy()
        )
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        codes = codes[is_word]
        text_indices = text_indices[is_word]
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )
