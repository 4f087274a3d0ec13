"""Store a tokenized corpus in Simple-8b files as one stream of token ids, sorted by ascending doc_id.

A `.s8b` file consists of little-endian 64-bit integers:

    words          the packed token ids, in blocks of `IDS_PER_BLOCK`
    block offsets  the index of each block's first word, followed by the total word count
    doc ids        one per document, with the minimum int64 value as the null sentinel
    doc offsets    each document's token offset within the file, followed by the total token count
    footer         the block count, the document count and `MAGIC`

The `index` Parquet table in the same folder lists the committed files and their global token offsets.
It is written last, so a folder without it is incomplete. Writes are idempotent: a task's files depend
only on its range partition and are committed atomically, so a retry rewrites the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.batches import map_batches, slice_batches
from clickloom.llm.columns import array_literal, text_or_empty
from clickloom.llm.simple8b import IDS_PER_BLOCK, pack, unpack
from clickloom.llm.vocabularies import read_vocabulary
from clickloom.llm.word_encoding import Encoder
from clickloom.session import materialize
from clickloom.sources.files import Folder

MAGIC = int.from_bytes(b"S8BIDS01", "little")

# Token count at which the writer rolls over to a new file, and approximate token count per read batch.
FILE_IDS, READ_IDS = 2**24, 2**18

_NULL_ID = -(2**63)
_INDEX_SCHEMA = "file string, start long, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize full documents with a `tokenizers` file, append `end_id` to each, and write to a new shared folder.

    `by_word` caches the encoding of each distinct word. It is much faster, but only valid for tokenizers
    that discard whitespace. Null or empty text encodes to just `end_id`. Rows with duplicate doc_ids are
    all written, ordered by text; null doc_ids sort first. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = output_folder.address()
    encoder = spark.sparkContext.broadcast(
        Encoder(read_vocabulary(tokenizer_path), end_id, by_word)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        encoded = (
            (batch["doc_id"], encoder.value(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        for file_number, first_batch in zip(count(), encoded):
            filename = f"part-{partition_id:06d}-{file_number:04d}.s8b"
            n_docs, n_tokens = _write_file(
                f"{folder_uri}/{filename}", chain([first_batch], encoded), file_ids
            )
            entry = {
                "part": partition_id,
                "file": filename,
                "start": start,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += n_tokens

    partitioned = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).repartitionByRange("doc_id")
    index = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        write_partition,
        f"part long, {_INDEX_SCHEMA}",
    )
    index = materialize(index, "token-files")
    token_counts = dict(index.groupBy("part").sum("n_tokens").collect())
    partition_offsets = np.cumsum(
        [0, *(token_counts.get(i, 0) for i in range(max(token_counts, default=0)))]
    ).tolist()
    global_start = F.col("start") + F.get(
        array_literal(partition_offsets, "array<long>"), F.col("part").cast("int")
    )
    index.withColumn("start", global_start).drop("part").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset) and `token_ids` (including the end id)."""
    return map_token_files(
        spark,
        folder,
        lambda batch: batch,
        "doc_id long, start long, token_ids array<int>",
    )


def map_token_files(
    spark: SparkSession, folder: str, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `read_token_files` rows, in the same task that decodes the batch."""
    folder_uri = Folder(spark, folder).address()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(f"{folder_uri}/{entry['file']}")
            with fs.open_input_file(path) as stream:
                yield from map(func, TokenFile(stream).documents(entry["start"]))

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    partitioned = index.repartitionByRange(max(index.count(), 1), "start")
    return map_batches(partitioned, read_files, schema)


class TokenFile:
    """Random-access reader for the token ids in an open `.s8b` file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() // 8 - 3
        n_blocks, n_docs, magic = self._integers(
            footer_offset, footer_offset + 3
        ).tolist()
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        metadata = self._integers(
            footer_offset - n_blocks - 2 * n_docs - 2, footer_offset
        )
        self.block_offsets, self.doc_ids, self.doc_offsets = np.split(
            metadata, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def _integers(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._stream.read_at(8 * (end - start), 8 * start), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks that contain them."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        words = self._integers(
            self.block_offsets[start_block], self.block_offsets[end_block]
        ).view("<u8")
        return unpack(words)[
            start - start_block * IDS_PER_BLOCK : end - start_block * IDS_PER_BLOCK
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        batch_starts = np.flatnonzero(
            np.diff(self.doc_offsets[:-1] // READ_IDS, prepend=-1)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(self.doc_ids)]):
            doc_ids = self.doc_ids[start:end]
            offsets = self.doc_offsets[start : end + 1]
            token_ids = self.ids(offsets[0], offsets[-1]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                    "start": offsets[:-1] + base_offset,
                    "token_ids": pa.ListArray.from_arrays(
                        (offsets - offsets[0]).astype(np.int32), token_ids
                    ),
                }
            )


class _FileWriter:
    """Streaming `.s8b` writer that buffers only the current partial block and the trailing metadata."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.n_words = self.n_docs = self.n_tokens = 0
        self.block_offsets = []
        self.doc_ids = []
        self.doc_offsets = []
        self.pending = np.empty(0, np.int32)

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        self.doc_ids.append(doc_ids.fill_null(_NULL_ID).to_numpy().copy())
        self.doc_offsets.append(
            token_ids.offsets.to_numpy()[:-1].astype(np.int64) + self.n_tokens
        )
        self.n_docs += len(token_ids)
        self.n_tokens += len(token_ids.values)
        self.pending = np.concatenate([self.pending, token_ids.values.to_numpy()])
        self._pack(len(self.pending) // IDS_PER_BLOCK * IDS_PER_BLOCK)

    def _pack(self, n_ids: int) -> None:
        words, offsets = pack(self.pending[:n_ids])
        self.stream.write(words.astype("<u8").tobytes())
        self.block_offsets.append(offsets + self.n_words)
        self.n_words += len(words)
        self.pending = self.pending[n_ids:]

    def finish(self) -> None:
        self._pack(len(self.pending))
        footer = [sum(map(len, self.block_offsets)), self.n_docs, MAGIC]
        metadata = [
            *self.block_offsets,
            [self.n_words],
            *self.doc_ids,
            *self.doc_offsets,
            [self.n_tokens],
            footer,
        ]
        self.stream.write(np.concatenate(metadata).astype("<i8").tobytes())


def _write_file(
    uri: str, encoded: Iterator[tuple[pa.Array, pa.ListArray]], file_ids: int
) -> tuple[int, int]:
    """Write batches until the file reaches `file_ids` tokens, and return its document and token counts."""
    fs, path = FileSystem.from_uri(uri)
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as stream:
        writer = _FileWriter(stream)
        for doc_ids, token_ids in encoded:
            writer.add(doc_ids, token_ids)
            if writer.n_tokens >= file_ids:
                break
        writer.finish()
    fs.move(temp_path, path)
    return writer.n_docs, writer.n_tokens
