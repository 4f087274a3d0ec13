"""Predefined corpus jobs taking (spark, source). Each applies one operator to a table and reports a result per row.

The source directory contains `documents.parquet` (doc_id, text), `pages.parquet` (page_id, url, html),
`labels.parquet` (doc_id, quality) and `benchmark.parquet` (item_id, text). Reports contain digests
instead of texts or token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    byte_bpe,
    decontamination,
    extraction,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from clickloom.llm.columns import text_or_empty
from clickloom.llm.pii_examples import generate_training_snippets
from clickloom.llm.spans import format_spans
from clickloom.llm.vocabularies import get_tokenizer_path
from clickloom.session import scratch_folder

SHARDS, END_OF_DOCUMENT = 24, 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def secret_findings(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Report secrets per document. With a persistent `ledger` directory, later runs scan only new texts and rules."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    findings = secret_scan.BlobLedger(
        spark, ledger or scratch_folder(spark, "ledger")
    ).scan(docs)
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def unigram_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the 32k SentencePiece vocabulary as a unigram model."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return token_counts.count_tokens(
        docs, get_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: strict rule matches plus the model's additional detections."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    findings = pii.find_personal_data(
        docs, pii.fit_span_model(generate_training_snippets(spark))
    )
    return _build_span_report(findings, F.col("base_spans"), pii.BASE_RULES)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extraction.extract_main_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def shard_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's shard and slot across 24 size-balanced shards, with a checksum of its text."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    strategy = F.lit("bytes").alias("law")
    null_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", null_shard
    )


def compute_round_trip_digests(
    docs: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token ids, token count, and digests of the ids and decoded bytes."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    return byte_bpe.round_trip(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report its token count and digests of both forms."""
    return compute_round_trip_digests(
        read_table(spark, source, "documents"), tokenizers
    ).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum doc_id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, source, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, and read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizers)
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, END_OF_DOCUMENT, by_word=True
    )
    return token_files.map_token_files(
        spark,
        output_dir,
        _compute_token_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the fixed rules and those learned from labels."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    evaluated = quality.evaluate_quality(
        docs, quality.fit_quality_rules(docs, read_table(spark, source, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count, closest item and its word edit distance."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    closest = F.get("leaks", 0)
    return decontamination.find_leaks(
        docs, read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["edit_distance"].alias("edit_distance"),
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    """Return base span counts by kind, a digest of the base spans, and all spans formatted as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def _compute_token_checksums(docs: pa.RecordBatch) -> pa.RecordBatch:
    ids = docs["token_ids"].values.to_numpy().astype("<u4")
    offsets = docs["token_ids"].offsets.to_pylist()
    n_tokens = docs["token_ids"].value_lengths().cast(pa.int64())
    checksums = pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
    return (
        docs.drop_columns("token_ids")
        .append_column("n_tokens", n_tokens)
        .append_column("ids_crc32", checksums)
    )
