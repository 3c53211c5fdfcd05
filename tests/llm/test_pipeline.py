"""End-to-end tests for the corpus pipeline on a synthetic corpus designed to exercise every stage."""

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tapeline.scratch import materialize
from tests.builders import to_arrow
from tests.llm.test_packing import assert_gapless
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import by_id, make_prose, with_extra_columns

FOOTER = "Subscribe to the newsletter."
TEXTS = {
    **{doc_id: f"{make_prose(doc_id)}\n{FOOTER}" for doc_id in range(100)},
    **{
        doc_id: make_toxic_text(doc_id, ["blorg", "zwibble", "blorg"])
        for doc_id in range(100, 130)
    },
    200: None,
    201: "",
    202: make_prose(202).replace(" ", "### "),
    203: make_prose(7) + " Indeed.",
    204: make_prose(204, 20_000),
    None: make_prose(205),
}


def write_corpus(folder, texts: list[tuple]) -> str:
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            [
                (
                    doc_id,
                    text,
                    "en" if doc_id != 3 else None,
                    None,
                    text and len(text) or None,
                )
                for doc_id, text in texts
            ],
        ),
        "labels": (
            "doc_id long, quality int, toxic int",
            [(n, None, int(n >= 100)) for n in range(125)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            to_arrow(rows, StructType.fromDDL(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*TEXTS.items(), (5, TEXTS[5])])
    docs = with_extra_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        "kept",
        "score",
        "n_lines",
        "row",
        "start",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append(by_id(docs))

    clean_ids = [*range(6), *range(5, 100)]
    ids_by_stage = [[row["doc_id"] for row in rows] for rows in stage_outputs]
    assert ids_by_stage[0] == [*clean_ids, *range(100, 130), 203, 204, None]
    assert ids_by_stage[1] == ids_by_stage[2] == [*clean_ids, 203, 204, None]
    assert ids_by_stage[3] == [*range(100), 204, None]
    assert [
        (row["text"], row["n_chars"], row["kept"]) for row in stage_outputs[3][:100]
    ] == [
        (make_prose(doc_id), len(make_prose(doc_id)), "kept") for doc_id in range(100)
    ]
    assert (
        set(ids_by_stage[4]) == set(ids_by_stage[3]) and ids_by_stage[4].count(204) > 5
    )
    assert_gapless(stage_outputs[4], 4096)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert pieces_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert pieces_df.count() == 0
