"""Tests for the corpus pipeline. The email address is synthetic."""

import pytest

import corpus_pipeline
from clickloom.llm import byte_bpe
from clickloom.llm.vocabularies import get_tokenizer_path
from clickloom.session import materialize
from tests.llm.texts import collect_sorted_by_id, prose

BENCHMARK_ITEM = prose(25, seed=500)
CLEAN_TEXTS = [prose(90, seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [prose(90, seed).replace(" ", "### ") for seed in range(100, 115)]
PII_TEXT = f"{prose(90, 200)} someone@example.com"
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    None,
    "too short",
    CLEAN_TEXTS[0].replace(" ", "\n", 1),
    f"{prose(90, 201)} {BENCHMARK_ITEM}",
    PII_TEXT,
]


@pytest.fixture
def source(spark, tmp_path):
    labels = [(i, int(i < 30)) for i in range(45)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_applies_its_transform_and_preserves_schema(
    spark, documents, source
):
    conflicting_columns = dict.fromkeys(
        ["kept", "fields", "identity", "fingerprint", "leaks", "spans", "findings"],
        "own",
    )
    docs_df = documents(
        [*TEXTS, CLEAN_TEXTS[1]],
        [*range(len(TEXTS)), 1],
        n_chars=0,
        **conflicting_columns,
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert ids_by_stage == [
        [0, 1, *range(1, 30), 47, 48, 49],
        [*range(30), 48, 49],
        [*range(30), 49],
        [*range(30), 49],
    ]
    assert {row[3:] for row in docs_df.collect()} == {
        tuple(conflicting_columns.values())
    }

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, source)
    decoded = collect_sorted_by_id(
        byte_bpe.decode(tokens_df, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    assert [row.decoded.decode() for row in decoded] == [
        *CLEAN_TEXTS,
        PII_TEXT.replace("someone@example.com", "[EMAIL]"),
    ]


def test_empty_input_returns_no_rows(spark, documents, source):
    documents([]).write.parquet(f"{source}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, source)
    assert tokens_df.collect() == [] and tokens_df.columns[:2] == ["doc_id", "n_tokens"]
