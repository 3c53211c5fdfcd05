"""Tokenize text into token ids, packed into binary values as little-endian unsigned 32-bit integers."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tapeline.errors import BadDataError, MissingInputError
from tapeline.functions.columns import ColumnOrName, integer_divide
from tapeline.llm.batches import (
    Words,
    as_bytes,
    lengths_to_offsets,
    apply_arrow_udf,
    concat_ranges,
    sanitize_utf8,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
# Size limit of each task's word-to-ids cache. It keeps the first words seen, which include the common ones.
CACHE_BYTES = 16 * 2**20

_WORDS_PER_LIST = 64
_WORDS_PER_CALL = 4096
_SEPARATOR = "`"
_SPACING_PROBE = " One,  two\tand\n\nthree. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def token_count(token_ids: ColumnOrName) -> Column:
    """Return the number of token ids in a packed value."""
    return integer_divide(octet_length(token_ids), ID_BYTES)


def packed_id(token_id: int) -> bytes:
    """Return the packed bytes of a single token id."""
    return token_id.to_bytes(ID_BYTES, "little")


def pack_ids(ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(row_offsets.astype(np.int64) * ID_BYTES),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and row offsets, the inverse of `pack_ids`. Nulls are treated as empty."""
    token_ids = token_ids.fill_null(b"")
    lengths, remainders = np.divmod(pc.binary_length(token_ids).to_numpy(), ID_BYTES)
    if remainders.any():
        raise BadDataError(f"packed token ids must have {ID_BYTES} bytes each")
    return np.frombuffer(b"".join(as_bytes(token_ids)), ID_TYPE), lengths_to_offsets(
        lengths
    )


def tokenize(text: ColumnOrName, tokenizer_path: str, by_word: bool = False) -> Column:
    """Encode text as packed ids using a local `tokenizers` file, without truncating or adding special tokens.

    Null text yields no ids.

    Use `by_word` only with tokenizers that drop whitespace and never use context across whitespace, or between a
    letter and a following full stop or comma. Each task then encodes common words only once, producing the same ids
    several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = _Encoder(tokenizer_json)
    if not by_word:
        return apply_arrow_udf(encoder.whole_texts, "binary", sanitize_utf8(text))
    probe_encoder = _Encoder(tokenizer_json)
    probe = pa.array([_SPACING_PROBE])
    if probe_encoder.word_by_word(probe) != probe_encoder.whole_texts(probe):
        raise ValueError(
            f"{tokenizer_path} looks across words, so it cannot be applied word by word"
        )
    return apply_arrow_udf(encoder.word_by_word, "binary", sanitize_utf8(text))


class _Encoder:
    """Encodes text with a lazily initialized tokenizer, so only the JSON definition is serialized to executors."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.binary())

    def whole_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._encode(texts.to_pylist()), pa.binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.of(_separate_punctuation(texts))
        ids, word_offsets = unpack_ids(self._look_up(words.vocabulary))
        lengths = np.diff(word_offsets)[words.codes]
        return pack_ids(
            ids[concat_ranges(word_offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)],
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        # Build the hash table on the chunk's vocabulary, which is the smaller side.
        matches = pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = (
            self._encode_words(words.to_numpy(zero_copy_only=False).tolist())
            for words in batches
        )
        all_ids = pa.concat_arrays(
            [self._known_ids, *(pa.array(ids, pa.binary()) for ids in new_ids)]
        )
        if all_ids.nbytes + self._known_words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in separator-joined groups, since the per-text overhead costs as much as encoding a word."""
        groups = [
            words[start : start + _WORDS_PER_LIST]
            for start in range(0, len(words), _WORDS_PER_LIST)
        ]
        separator, *encoded = self._encode(
            [_SEPARATOR, *map(f" {_SEPARATOR} ".join, groups)]
        )
        results = []
        for group, ids in zip(groups, encoded):
            parts = ids.split(separator) if len(separator) == ID_BYTES else []
            # A word whose encoding contains the separator produces an extra part.
            is_valid_split = len(parts) == len(group) and not any(
                len(part) % ID_BYTES for part in parts
            )
            results += parts if is_valid_split else self._encode(group)
        return results

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following full stop or comma, avoiding two extra cache entries per word."""
    data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
    positions = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    text_offsets += np.searchsorted(positions, text_offsets)
    buffers = [
        None,
        pa.py_buffer(text_offsets),
        pa.py_buffer(np.insert(data, positions, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
