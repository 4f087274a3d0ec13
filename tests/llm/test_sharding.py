import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, collect_sorted_by_id


def assert_balanced_and_contiguous(rows, n_shards):
    target_size = sum(row.size for row in rows) / n_shards
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            TOLERANCE * target_size, *(row.size for row in rows)
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame where a third of the rows share one text and the rest are duplicate pairs of varying length."""
    pair_id = F.floor(F.col("id") / 3)
    pair_text = F.concat(
        pair_id.cast("string"),
        F.repeat(F.lit("é"), (pair_id * pair_id % 211).cast("int")),
    )
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot" * 60).otherwise(pair_text).alias("text"),
    )


def test_splits_only_oversized_groups_across_shards(skewed):
    rows = assign_shards(skewed, 12).collect()
    assert len(rows) == 30_000
    assert_balanced_and_contiguous(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 60
    ]


def test_shards_are_key_ranges_independent_of_input_partitioning(skewed):
    sharded_df = assign_shards(skewed, 5, range_rows=100).withColumn(
        "hash", F.xxhash64("text")
    )
    rows = sharded_df.select("hash", "doc_id", "shard", "slot").collect()
    assert sorted(rows) == sorted(rows, key=lambda row: (row.shard, row.slot))
    resharded_df = assign_shards(skewed.repartition(7), 5, range_rows=100).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(resharded_df.collect()) == sorted(row[1:] for row in rows)


def test_assigns_slot_to_every_edge_case_row(documents):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "twice", "twice", None]
    docs_df = documents(
        texts,
        [*range(len(EDGE_CASE_TEXTS)), 2**63 - 1, -5, -5, None],
        key="own",
        range="own",
        shard="replaced",
    )
    rows = assign_shards(docs_df, 24).collect()
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 8 for text in texts
    )
    assert {(row.key, row.range) for row in rows} == {("own", "own")}
    assert_balanced_and_contiguous(rows, 24)
    assert assign_shards(documents([]), 24).collect() == []


def test_sample_report_has_balanced_shards_and_expected_metadata(
    spark, corpus_source, sample_texts
):
    rows = collect_sorted_by_id(queries.shard_assignments(spark, corpus_source))
    assert_balanced_and_contiguous(rows, 24)
    expected = [
        (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for text in sample_texts
    ]
    assert [
        (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == expected


def test_writes_one_partition_directory_per_shard(
    spark, documents, sample_texts, tmp_path
):
    write_shards(documents(sample_texts), str(tmp_path / "out"), 4)
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(spark.read.parquet(str(tmp_path / "out")))
    ] == sample_texts
