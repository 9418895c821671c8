"""Read and write a corpus's token ids in `doc_id` order, bit-packed at the minimum bit width.

A token file directory contains:

- `blocks`: Parquet files with one row per block of whole documents. Each row has the packed
  `payload`, the documents' `doc_ids` and `lengths`, the `part` (the range partition written by one
  task) and the block's `first` and `end` token offsets within that partition.
- `manifest.json`, written last: the bit width, end-of-document id and partition start offsets.

These offsets locate any token, so a reader can skip to its block using Parquet statistics and then
compute its byte offset within the block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.bit_packing import min_bit_width, pack_ids, unpack_ids
from ebbwatch.llm.tokenizing import CachingEncoder
from ebbwatch.llm.words import list_array, counts_to_offsets, pieces
from ebbwatch.llm.workers import release_worker_memory
from ebbwatch.session import session_settings
from ebbwatch.sources import filesystem

_BLOCKS = "part int, first long, end long, doc_ids array<long>, lengths array<long>, payload binary"
_MANIFEST = "manifest.json"
_BLOCK_IDS = 1 << 16
_ROW_GROUP_BYTES = 16 << 20
# The encoder's word cache uses much of a worker's memory, so process text in small chunks.
_PIECE_BYTES = 2 << 20
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _PIECE_BYTES)}


@dataclass(frozen=True)
class TokenFiles:
    """A complete token file directory. The last entry of `part_starts` is the total token count."""

    blocks: DataFrame
    width: int
    end_id: int
    part_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        """Open a directory that `write_token_files` has finished writing."""
        manifest = json.loads(
            filesystem.read_text(spark, filesystem.child(path, _MANIFEST))
        )
        return cls(_read_blocks(spark, path), **manifest)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids`, including `end_id`.

        `ids` holds little-endian uint32 values; decode it with `numpy.frombuffer(ids, "<u4")`.
        """
        unpack = partial(_unpack_documents, self.width, self.part_starts)
        return self.blocks.mapInArrow(
            unpack, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `stop`), such as one training window.

        Only overlapping blocks are fetched. Out-of-range positions are ignored.
        """
        chunks = [np.zeros(0, "<u4")]
        for part, (offset, end) in enumerate(
            zip(self.part_starts, self.part_starts[1:])
        ):
            low = max(start, offset) - offset
            high = min(stop, end) - offset
            if low >= high:
                continue
            overlaps = (
                (F.col("part") == part) & (F.col("first") < high) & (F.col("end") > low)
            )
            for block in sorted(
                self.blocks.filter(overlaps).collect(), key=lambda row: row.first
            ):
                bounds = (
                    max(low, block.first) - block.first,
                    min(high, block.end) - block.first,
                )
                chunks.append(unpack_ids(block.payload, self.width, *bounds))
        return np.concatenate(chunks)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> TokenFiles:
    """Tokenize each document in full, append `end_id`, and write a new directory at `path`.

    A null or empty text yields only `end_id`. Rows with duplicate `doc_id`s are all written, ordered
    by text hash, and null ids sort last. Empty input produces a directory with no tokens. Columns
    other than `doc_id` and `text` are ignored.

    Args:
        docs: The documents to tokenize.
        path: Output directory. Must be writable by all executors and contain no token files yet.
        tokenizer_path: Path to a `tokenizers` JSON file on the driver.
        end_id: The end-of-document token id.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    width = min_bit_width(max(CachingEncoder(definition).vocabulary_size(), end_id + 1))

    # The input partition id is the last sort key so that even duplicate rows can be split up.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    text = F.make_valid_utf8("text").alias("text")
    tiebreakers = F.xxhash64("text").alias("text_hash"), F.spark_partition_id().alias(
        "origin"
    )
    shared = spark.sparkContext.broadcast({"definition": definition})
    writer = (
        docs.select(F.col("doc_id").cast("long"), text, *tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(partial(_pack_part, shared, width, end_id), _BLOCKS)
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .option("parquet.enable.dictionary", False)
    )
    with session_settings(spark, _SMALL_BATCHES):
        writer.parquet(filesystem.child(path, "blocks"), compression="none")
    release_worker_memory(spark)

    sizes = dict(_read_blocks(spark, path).groupBy("part").agg(F.max("end")).collect())
    starts = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)),
    ]
    manifest = json.dumps({"width": width, "end_id": end_id, "part_starts": starts})
    filesystem.publish_text(spark, filesystem.child(path, _MANIFEST), manifest)
    return TokenFiles.open(spark, path)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS).parquet(filesystem.child(path, "blocks"))


def _get_encoder(shared: Broadcast[dict]) -> CachingEncoder:
    """Return the worker's encoder, stored on its broadcast copy so tasks reuse the word cache."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    return shared.value["encoder"]


def _pack_part(
    shared: Broadcast[dict], width: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(shared)
    partition_id = TaskContext.get().partitionId()
    n_written = 0
    for batch in batches:
        for chunk in pieces(batch["text"], _PIECE_BYTES):
            ids, lengths = encoder.encode(batch["text"][chunk])
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            starts = counts_to_offsets(lengths)
            first_docs = np.flatnonzero(np.diff(starts[:-1] // _BLOCK_IDS, prepend=-1))
            bounds = np.append(starts[first_docs], len(ids))
            docs_per_block = np.diff(first_docs, append=len(lengths))
            yield pa.record_batch(
                {
                    "part": np.full(len(first_docs), partition_id, np.int32),
                    "first": n_written + bounds[:-1],
                    "end": n_written + bounds[1:],
                    "doc_ids": list_array(batch["doc_id"][chunk], docs_per_block),
                    "lengths": list_array(lengths, docs_per_block),
                    "payload": [
                        pack_ids(block, width) for block in np.split(ids, bounds[1:-1])
                    ],
                }
            )
            n_written += len(ids)


def _unpack_documents(
    width: int, part_starts: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, first, _, doc_ids, lengths, payload in zip(*batch.columns):
            starts = counts_to_offsets(lengths.values.to_numpy())
            ids = unpack_ids(payload.as_buffer(), width, 0, starts[-1])
            buffers = [
                None,
                pa.py_buffer((4 * starts).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": part_starts[part.as_py()] + first.as_py() + starts[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
