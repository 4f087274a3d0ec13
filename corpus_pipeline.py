"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the previous stage's output documents, and the source folder with
the `labels` and `benchmark` tables. All stages but the last preserve their input columns, including
any extra ones. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import decontamination, pii, quality, simhash
from clickloom.llm.pii_examples import generate_training_snippets
from clickloom.llm.queries import read_table, compute_round_trip_digests
from clickloom.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules learned from the labels, and those with null or empty text."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id in each SimHash group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. All rows are kept, and null text stays null."""
    return pii.redact_personal_data(
        docs, pii.fit_span_model(generate_training_snippets(spark))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE token ids, with digests of the ids and decoded text. Null text yields no ids."""
    return compute_round_trip_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
