"""Queries that run the text operators with default settings, given a Spark session and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from tapeline.llm import (
    chat,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    toxicity,
    urls,
    warc,
)
from tapeline.llm.bpe import BytePairCodec
from tapeline.llm.tables import read_corpus_table
from tapeline.llm.token_ids import token_count, tokenize, tokenizer_file
from tapeline.scratch import allocate_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
FOLDS = 5


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's quality metrics and `kept` flag, using language references from the whole corpus."""
    docs = read_corpus_table(spark, corpus, "documents")
    return quality.evaluate_quality(
        docs.select("doc_id", "text"), quality.learn_references(docs)
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, corpus, "documents")
    )


def byte_pair_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_VOCABULARY))
    encoded = read_corpus_table(spark, corpus, "documents").select(
        "doc_id", codec.encode("text").alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    docs = read_corpus_table(spark, corpus, "documents")
    return docs.select(
        "doc_id",
        fingerprints.to_hex(fingerprints.fingerprint("text")).alias("fingerprint"),
    )


def chat_windows(spark: SparkSession, corpus: str) -> DataFrame:
    """Format conversations as training windows with their loss spans."""
    return chat.format_chats(read_corpus_table(spark, corpus, "conversations"))


def packed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_layout(read_corpus_table(spark, corpus, "documents"))


def training_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Build the padded training sequences, including their token ids."""
    return packing.assemble_sequences(
        packing.assign_pieces_to_sequences(
            _tokenize_and_split(read_corpus_table(spark, corpus, "documents"))
        )
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, corpus, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, corpus)).drop(
        "text"
    )


def page_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page as allowed or blocked, using a model trained on the `url_labels` table."""
    model = urls.train_url_model(read_corpus_table(spark, corpus, "url_labels"))
    return urls.classify_urls(
        read_corpus_table(spark, corpus, "pages").select("page_id", "url"), model
    ).drop("rule")


def common_line_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop lines shared by many documents and return per-document line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        read_corpus_table(spark, corpus, "documents")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def web_archive_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the pages to WARC files in a scratch directory and read back each page's record."""
    archive_dir = allocate_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, corpus, "pages"), archive_dir)
    records = warc.with_page_columns(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out test fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def train_toxicity_model(spark: SparkSession, corpus: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    labels = read_corpus_table(spark, corpus, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_classifier(
        read_corpus_table(spark, corpus, "documents"), labels
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and split `docs`, then assign the pieces to sequences. Token ids are replaced by a CRC32 checksum."""
    summaries = _tokenize_and_split(docs).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(summaries, keys=summaries.columns)


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    ids = tokenize("text", tokenizer_file(PACKING_TOKENIZER), by_word=True)
    return packing.split_into_pieces(
        docs.select("doc_id", ids.alias("token_ids")), end_id=END_OF_DOCUMENT
    )
