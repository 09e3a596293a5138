"""Queries that run each operator on a full corpus table and return a summary row per input."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha1,
    sha2,
    size,
    substring_index,
    when,
)

from greenlane.llm.bpe import encode_documents
from greenlane.llm.corpus import in_fold, read_table
from greenlane.llm.decontamination import mark_contamination
from greenlane.llm.language_id import LanguageIdentifier, train_language_identifier
from greenlane.llm.main_text import main_text_column, train_block_classifier
from greenlane.llm.near_duplicates import mark_near_duplicates
from greenlane.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityClassifier,
    train_quality_classifier,
)
from greenlane.llm.quality_rules import evaluate_quality, train_language_models
from greenlane.llm.token_files import read_token_files, write_token_files
from greenlane.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from greenlane.llm.vocabulary import Vocabulary
from greenlane.llm.warc_archive import read_archive, write_archive
from greenlane.llm.warc_records import (
    PAGE_FIELD,
    REFERS_TO_PAGE_FIELD,
    http_field,
    build_page_records,
    split_records,
    warc_field,
)
from greenlane.sources.files import Folder
from greenlane.sources.scratch import scratch_folder

END_OF_DOCUMENT_ID = 2

# Placeholder, since the pages table has no capture timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded = encode_documents(
        _read_texts(spark, folder), Vocabulary.load(), decode=True
    )
    return encoded.withColumns(round_trip_digests()).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "n_chunks",
        "n_shared_chunks",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    documents = _read_texts(spark, folder)
    model = train_toxicity_model(documents, _read_training_labels(spark, folder))
    return _select_predictions(model.with_score(documents), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality with a model trained without the held-out labels."""
    score = train_corpus_quality_classifier(spark, folder).score("text")
    return _select_predictions(
        _read_texts(spark, folder).withColumn("score", score), QUALITY_THRESHOLD
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's token range and checksum."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        _read_texts(spark, folder), path, Vocabulary.load(), END_OF_DOCUMENT_ID
    )
    Folder(spark, path).remove_at_exit()
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and spans, training without the held-out labels."""
    prediction = train_corpus_language_identifier(spark, folder).identify("text")
    return (
        _read_texts(spark, folder)
        .withColumn("found", prediction)
        .select(
            "doc_id",
            _language_is_held_out().alias("held_out"),
            col("found.lang").alias("lang_pred"),
            "found.score",
            size("found.spans").alias("n_spans"),
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages")
    text = main_text_column("html", train_block_classifier(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write one WARC record per page, read the archive back, and summarise each record.

    Payload size and digest are computed for response records. Revisit records have no payload,
    so their values come from the header.
    """
    path = scratch_folder(spark, "archive")
    write_archive(
        build_page_records(read_table(spark, folder, "pages"), UNKNOWN_CAPTURE_TIME),
        path,
    )
    Folder(spark, path).remove_at_exit()

    header = col("header")
    is_response = col("record_type") == "response"
    declared_size = http_field(header, "Content-Length").cast("long")
    declared_digest = substring_index(
        warc_field(header, "WARC-Payload-Digest"), ":", -1
    )
    records = split_records(read_archive(spark, path))
    return records.withColumn("record_type", warc_field(header, "WARC-Type")).select(
        warc_field(header, PAGE_FIELD).cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        warc_field(header, REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matched items."""
    marked = mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a ``class_id``: the lowest id among its exact and near duplicates."""
    return mark_near_duplicates(_read_texts(spark, folder)).select("doc_id", "class_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document on the base rules and its perplexity under a corpus-trained model."""
    documents = read_table(spark, folder, "documents")
    return evaluate_quality(documents, train_language_models(documents))


def train_corpus_quality_classifier(
    spark: SparkSession, folder: str
) -> QualityClassifier:
    """Train a quality classifier on the corpus labels, holding out a fifth for evaluation."""
    return train_quality_classifier(
        _read_texts(spark, folder), _read_training_labels(spark, folder)
    )


def train_corpus_language_identifier(
    spark: SparkSession, folder: str
) -> LanguageIdentifier:
    """Train a language identifier on the corpus documents, holding out a third for evaluation."""
    documents = read_table(spark, folder, "documents")
    return train_language_identifier(documents.filter(~_language_is_held_out()))


def round_trip_digests() -> dict[str, Column]:
    """Return SHA-256 columns for ``token_ids`` and ``decoded_text``, keyed by output name."""
    return {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded_text", 256),
    }


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _label_is_held_out() -> Column:
    return in_fold(0, folds=5)


def _language_is_held_out() -> Column:
    return in_fold(1, folds=3)


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~_label_is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )
