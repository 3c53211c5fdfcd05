"""Tests comparing byte-pair encoding with tiktoken, and per-word with full-text tokenization, on synthetic texts."""

import base64
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeline.errors import BadDataError, MissingInputError
from tapeline.llm.bpe import MAX_MATRIX_WIDTH, SPLIT_PATTERN, BytePairCodec
from tapeline.llm.queries import BYTE_VOCABULARY, PACKING_TOKENIZER
from tapeline.llm.token_ids import tokenize, tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, make_prose

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def codecs(request) -> tuple[BytePairCodec, tiktoken.Encoding]:
    return BytePairCodec.from_file(
        tokenizer_file(request.param)
    ), build_tiktoken_encoding(request.param)


def assert_codec_matches_tiktoken(
    codec: BytePairCodec, encoding: tiktoken.Encoding, texts: list[str]
) -> None:
    ids = codec.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [packed(encoding.encode_ordinary(text)) for text in texts]
    assert codec.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1, max_size=20
    )
)
def test_codec_matches_tiktoken_on_arbitrary_texts(codecs, texts):
    assert_codec_matches_tiktoken(*codecs, texts)


def test_codec_matches_tiktoken_across_piece_lengths_and_merge_ties(codecs):
    rng = random.Random(0)
    lengths = [
        *range(1, 70),
        *range(MAX_MATRIX_WIDTH - 2, MAX_MATRIX_WIDTH + 3),
        20_000,
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "aeinst", "=-", "é通")
    ]
    assert_codec_matches_tiktoken(
        *codecs,
        [
            *texts,
            *(f"a{chr(code_point)} {chr(code_point)}b" for code_point in range(0x3001)),
        ],
    )


def test_exact_vocabulary_match_is_one_token_even_if_unreachable_by_merges():
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"xyz": 258, b"abc": 300}
    encoding = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert_codec_matches_tiktoken(
        BytePairCodec(ranks), encoding, ["xyz", "xyzz", "abcab"]
    )


@pytest.mark.parametrize("ids", [packed([1, 299]), packed([2**32 - 1]), b"\x01"])
def test_decode_rejects_unknown_or_truncated_ids(ids):
    with pytest.raises(BadDataError):
        BytePairCodec(BYTE_RANKS | {b"abc": 300}).decode_ids(pa.array([ids]))


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(1, 1000) * 500]],
    ids=len,
)
def test_round_trip_on_spark(spark, texts):
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_VOCABULARY))
    encoding = build_tiktoken_encoding(BYTE_VOCABULARY)
    round_trip_df = (
        documents(spark, texts)
        .withColumn("ids", codec.encode("text"))
        .withColumn("text", codec.decode("ids"))
    )
    expected = [
        (packed(encoding.encode_ordinary(text or "")), (text or "").encode())
        for text in texts
    ]
    assert [(row["ids"], row["text"]) for row in by_id(round_trip_df)] == expected


@pytest.mark.parametrize("by_word", [False, True])
def test_tokenize_matches_full_text_encoding(spark, by_word):
    rng = random.Random(0)
    path = tokenizer_file(PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 5000),
        "x",
        ".y",
        "`",
        "a ` b`` `c.",
        "it's.'s,'t e.\u0301 ΟΔΟΣ. 3.14",
    ]
    texts += ["".join(rng.choices("ab.,' `\n\u00a0É\u0301", k=60)) for _ in range(200)]
    results = by_id(
        documents(spark, texts)
        .coalesce(1)
        .withColumn("ids", tokenize("text", path, by_word))
    )
    tokenizer = Tokenizer.from_file(path)
    assert [row["ids"] for row in results] == [
        packed(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def test_by_word_mode_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        tokenize("text", tokenizer_file("byte_bpe_50k.json"), by_word=True)


def test_unset_tokenizer_dir_raises_missing_input_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        tokenizer_file(BYTE_VOCABULARY)
