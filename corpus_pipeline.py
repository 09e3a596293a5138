"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the corpus directory, which contains the labels
and the benchmark. Every stage except the last only filters rows, preserving their values and
schema. Null text is treated as empty, null ids and duplicate rows get no special handling, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from greenlane.llm.bpe import encode_documents
from greenlane.llm.corpus import read_table
from greenlane.llm.decontamination import remove_contaminated
from greenlane.llm.near_duplicates import drop_near_duplicates
from greenlane.llm.quality_classifier import QUALITY_THRESHOLD
from greenlane.llm.queries import (
    train_corpus_language_identifier,
    train_corpus_quality_classifier,
    round_trip_digests,
)
from greenlane.llm.vocabulary import Vocabulary
from greenlane.session import build_session
from greenlane.sources.scratch import materialise

MIN_MAIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return docs.filter(
        train_corpus_quality_classifier(spark, sf_dir).score("text")
        >= QUALITY_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain letters and are at least 50% in a single known language."""
    prediction = train_corpus_language_identifier(spark, sf_dir).identify("text")
    return docs.filter(prediction["score"] >= MIN_MAIN_LANGUAGE_SHARE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids to each document, along with digests of the ids and the decoded text."""
    encoded = encode_documents(docs, Vocabulary.load(), decode=True)
    return encoded.withColumns(round_trip_digests()).drop("decoded_text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
