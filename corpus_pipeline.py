"""Five-stage pipeline from raw documents to a sequence packing layout for training.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. The first stage drops null and empty texts, the fourth removes duplicate rows, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tapeline.llm import line_dedup, near_duplicates, quality, queries, toxicity
from tapeline.llm.tables import read_corpus_table
from tapeline.scratch import allocate_scratch_folder, scratch_scope
from tapeline.session import build_session


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` plus the original row as a struct, so columns added by an operator cannot overwrite its fields."""
    return docs.select("text", struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too far from every language profile learned from `docs`."""
    return (
        quality.evaluate_quality(
            _select_text_and_row(docs), quality.learn_references(docs)
        )
        .filter("kept")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    scored_df = toxicity.score_toxicity(
        _select_text_and_row(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("predicted") == 0).select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No documents are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        line_dedup.drop_common_lines(_select_text_and_row(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the layout that packs all document tokens into sequences of at most 4096 tokens."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents`. Each hands on a Parquet table under `spark.checkpoint.dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = allocate_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_folder)
        docs = spark.read.parquet(stage_folder)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
