"""Small corpus fixtures for testing the text operators."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_source) -> list[str]:
    return (
        pq.read_table(f"{corpus_source}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts.

    Documents are numbered from 0 unless `ids` is given. Other keyword arguments add constant columns.
    """

    def make_documents(texts, ids=None, **extra_columns):
        ids = range(len(texts)) if ids is None else ids
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        columns |= {
            name: pa.array([value] * len(texts), pa.scalar(value).type)
            for name, value in extra_columns.items()
        }
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return make_documents
