"""Tests for the text queries on the sample corpus, checked against DuckDB, pure-Python implementations, tokenizer libraries and held-out labels."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapeline.llm import queries, queries_sql
from tapeline.llm.__main__ import main
from tapeline.llm.token_ids import tokenizer_file
from tapeline.sources.archive import get_table_path
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import BASE_COLUMNS, base_by_loop
from tests.llm.test_tokens import packed, build_tiktoken_encoding
from tests.llm.test_urls import make_labelled_urls
from tests.llm.texts import by_id


@pytest.fixture(scope="module")
def texts(archive) -> list[str]:
    docs = pq.read_table(get_table_path(archive, "documents")).sort_by("doc_id")
    assert docs["doc_id"].to_pylist() == list(range(len(docs)))
    return docs["text"].to_pylist()


@pytest.fixture(scope="module")
def labels(archive) -> list[dict]:
    return pq.read_table(get_table_path(archive, "labels")).to_pylist()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.common_line_removal, queries_sql.COMMON_LINE_REMOVAL),
        (queries.web_archive_round_trip, queries_sql.WEB_ARCHIVE_ROUND_TRIP),
    ],
    ids=["lines", "archives"],
)
def test_query_matches_duckdb(spark, archive, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(get_table_path(archive, name)).create_view(name)
        assert_same_table(query(spark, archive), pa.table(connection.sql(statement)))


def test_quality_filter_agrees_with_labels(spark, archive, texts, labels):
    results = by_id(queries.document_quality(spark, archive))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in results] == list(
        map(base_by_loop, texts)
    )
    labelled_rows = [(label["quality"], results[label["doc_id"]]) for label in labels]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            row["kept"] == quality
            for label, row in labelled_rows
            if label == quality and not row["base_failed"]
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_near_duplicate_groups_match_brute_force(spark, archive, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, archive), reference_duplicate_groups(texts)
    )


def test_bpe_round_trip_matches_tiktoken(spark, archive, texts):
    encoded = build_tiktoken_encoding(queries.BYTE_VOCABULARY).encode_ordinary_batch(
        texts
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(zip(texts, encoded))
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, archive), expected)


def test_packing_includes_every_token_once_with_little_padding(spark, archive, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, encoding in enumerate(
        tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        ids = [*encoding.ids, 2]
        pieces = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(packed(piece)), len(ids))
            for start, piece in pieces.items()
        ]
    layout_df = queries.packed_documents(spark, archive)
    assert_same_rows(layout_df.drop("sequence_id", "offset"), expected)
    assigned_pieces = by_id(layout_df)
    assert_gapless(assigned_pieces, 4096)
    assert sum(piece["length"] for piece in assigned_pieces) > 0.99 * 4096 * len(
        {piece["sequence_id"] for piece in assigned_pieces}
    )


def test_toxicity_model_generalizes_without_label_leakage(
    spark, archive, labels, tmp_path
):
    # Flip the held-out labels to detect leakage: a model trained on them would mispredict the true labels.
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(get_table_path(archive, "documents"))
    results = by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert [row["held_out"] for row in results] == [
        is_held_out(row["doc_id"]) for row in results
    ]
    label_prediction_pairs = [
        (label["toxic"], results[label["doc_id"]]["predicted"])
        for label in labels
        if is_held_out(label["doc_id"])
    ]
    assert label_prediction_pairs.count((0, 1)) == 0
    assert label_prediction_pairs.count((1, 1)) > label_prediction_pairs.count((1, 0))


@pytest.mark.usefixtures("spark")
def test_cli_writes_padded_sequences(tmp_path, capsys):
    args = ["training_sequences", str(tmp_path), str(tmp_path / "sequences")]
    assert main(args) == 1 and "table documents not found" in capsys.readouterr().err
    pq.write_table(
        pa.table({"doc_id": [7], "text": ["Hello"]}), tmp_path / "documents.parquet"
    )
    assert main(args) == 0
    (hello_id,) = (
        Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
        .encode("Hello")
        .ids
    )
    assert pq.read_table(tmp_path / "sequences")["token_ids"].to_pylist() == [
        packed([hello_id, 2] + [0] * 4094)
    ]


@pytest.fixture
def run_command(spark, tmp_path):
    """Return a helper that writes input tables from column dicts, runs a query through the CLI and returns its rows."""

    def run(query: str, **tables: dict) -> list[dict]:
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        assert main([query, str(tmp_path), str(tmp_path / query)]) == 0
        return pq.read_table(tmp_path / query).to_pylist()

    return run


def test_cli_writes_fingerprints(run_command):
    results = run_command(
        "document_fingerprints",
        documents={"doc_id": [1, 2, 3], "text": ["a\nb", "b\na", None]},
    )
    assert (
        results[0]["fingerprint"]
        == results[1]["fingerprint"]
        != results[2]["fingerprint"]
    )


def test_cli_writes_chat_windows(run_command):
    # The conversation turns are synthetic.
    turns = {
        "conv_id": [1, 1],
        "turn": [1, 0],
        "role": ["assistant", "user"],
        "text": ["Hello", "Hi"],
    }
    (window,) = run_command("chat_windows", conversations=turns)
    assert window["text"] == "<s>[INST]Hi[/INST][REPLY]Hello</s>"
    assert window["loss_spans"] == [{"start": 25, "length": 5}] and window["is_whole"]


def test_cli_classifies_pages_using_labelled_urls(run_command):
    # The URLs are synthetic.
    pages = {
        "page_id": [1, 2],
        "url": ["https://abc-jackpot.example.org/abc", "https://abc.example.org/abc"],
    }
    url_labels = dict(zip(("url", "blocked"), zip(*make_labelled_urls(0, 300))))
    results = run_command("page_verdicts", pages=pages, url_labels=url_labels)
    assert [row["verdict"] for row in results] == ["block", "allow"]
