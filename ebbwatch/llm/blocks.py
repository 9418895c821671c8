"""Sharded aggregation for operators that need a corpus-wide count for each n-gram in each document.

The count table is as large as the corpus, so it cannot be broadcast, and one Spark row per n-gram
would shuffle many times the size of the text. Instead, the corpus is stored in blocks of a few
megabytes. Each block pre-aggregates its n-grams and sends the packed counts to shards partitioned
by hash. The shards sum the counts and respond with totals, which Spark cogroups with the blocks.

Each key is sent once per block regardless of its frequency, so there are no hot keys, and a task
holds only one block or shard in memory at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from ebbwatch.llm.words import TextBytes, list_array, counts_to_offsets, pieces
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import Materializer

_KEYS_PER_SHARD = 1_000_000
_REQUEST_SCHEMA = "block long, shard int, arrays array<binary>"
_RESPONSE_SCHEMA = (
    f"{_REQUEST_SCHEMA}, distinct long, once long, twice long, total long"
)
_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class Block:
    """Consecutive documents, ASCII-lowercased, split on whitespace and encoded as word ids.

    Attributes:
        documents: The passthrough columns and `n_words` of each document.
        words: The words of all documents, as indices into `vocabulary`.
        vocabulary: The 64-bit hash of each distinct word.
    """

    documents: pa.Table
    words: np.ndarray
    vocabulary: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each document."""
        return self.documents["n_words"].to_numpy()


@dataclass(frozen=True)
class KeyTotals:
    """Corpus-wide totals for a block's keys, in request order.

    Attributes:
        measures: For each measure, the per-key sum across all blocks.
        owned: True for each key in exactly one block, so that distinct keys can be counted.
    """

    measures: list[np.ndarray]
    owned: np.ndarray


# Distinct 64-bit hashes in ascending order, with one or more counts per hash.
KeyCounts = tuple[np.ndarray, list[np.ndarray]]


class BlockedCorpus:
    """A tokenized corpus stored in blocks, along with the passthrough columns in `carried`."""

    def __init__(
        self, docs: DataFrame, carried: list[Column], store: Materializer
    ) -> None:
        texts_df = docs.select("text", F.struct(*carried).alias("carried"))
        document_schema = StructType([*texts_df.schema["carried"].dataType]).add(
            "n_words", LongType()
        )
        schema = StructType().add("documents", ArrayType(document_schema.toNullable()))
        packed_df = texts_df.mapInArrow(
            _pack_blocks, schema.add("arrays", ArrayType(BinaryType()))
        )
        self._blocks = store(
            packed_df.withColumn("block", F.monotonically_increasing_id())
        )
        estimated_keys = (
            self.documents().agg(F.sum(F.col("n_words") + 1)).first()[0] or 0
        )
        self._partitions = get_shuffle_partitions(docs.sparkSession)
        self._shards = self._partitions * (
            1 + estimated_keys // (self._partitions * _KEYS_PER_SHARD)
        )

    def documents(self) -> DataFrame:
        """Return the passthrough columns and `n_words` of each document."""
        return self._blocks.select(F.inline("documents"))

    def sum_by_key(
        self, count_fn: Callable[..., KeyCounts], given: DataFrame | None = None
    ) -> DataFrame:
        """Apply `count_fn` to each block and sum the counts by key across all blocks.

        Args:
            count_fn: Called with a `Block` and, if `given` is set, that block's `KeyTotals`.
            given: The result of a previous `sum_by_key` call.

        Returns:
            Shard responses to pass to `apply`. Summed over all rows, `distinct`, `once` and `twice`
            count the keys whose first measure is positive, 1 and 2 respectively, and `total` is
            the sum of that measure.
        """
        n_shards = self._shards

        def build_block_requests(
            row: pa.Table | pa.RecordBatch, *previous_totals: KeyTotals
        ) -> pa.RecordBatch:
            return _build_requests(
                row["block"][0],
                *count_fn(_unpack_block(row), *previous_totals),
                n_shards,
            )

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                build_block_requests(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )

        def map_block_with_totals(row: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.table(build_block_requests(row, _unpack_totals(responses)))

        if given is None:
            requests_df = self._blocks.mapInArrow(map_blocks, _REQUEST_SCHEMA)
        else:
            requests_df = self._with_answers(
                given, map_block_with_totals, _REQUEST_SCHEMA
            )
        by_shard = requests_df.repartitionById(self._partitions, "shard").groupBy(
            "shard"
        )
        return by_shard.applyInArrow(_aggregate_shard, _RESPONSE_SCHEMA)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply `func` to each `Block` and its `KeyTotals` from each of `response_dfs`."""
        tagged_dfs = [
            df.withColumn("sum", F.lit(i)) for i, df in enumerate(response_dfs)
        ]
        combined_df = tagged_dfs[0]
        n_sums = len(tagged_dfs)
        for df in tagged_dfs[1:]:
            combined_df = combined_df.union(df)

        def apply_to_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            responses_by_sum = (
                responses.filter(pc.equal(responses["sum"], i)) for i in range(n_sums)
            )
            return func(_unpack_block(row), *map(_unpack_totals, responses_by_sum))

        return self._with_answers(combined_df, apply_to_block, schema)

    def _with_answers(
        self, responses_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = self._blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    body = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, width, len(values)) + body


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` as int64. View the result as uint64 if it contains hashes."""
    width, length = struct.unpack_from(_HEADER_FORMAT, packed)
    body = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], width * length, "zstd"
    )
    byte_planes = np.frombuffer(body, np.uint8).reshape(width, length)
    return np.stack(byte_planes, axis=1).view(f"<u{width}").ravel().astype(np.int64)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            text = TextBytes(pc.ascii_lower(batch["text"][chunk]))
            spans = text.runs()
            vocabulary, word_ids, frequency = np.unique(
                text.hashes(spans.starts, spans.ends),
                return_inverse=True,
                return_counts=True,
            )
            # Assign smaller ids to frequent words so they pack into fewer bytes.
            frequency_order = np.argsort(-frequency, kind="stable")
            arrays = [
                pack(np.argsort(frequency_order)[word_ids]),
                pack(_delta_encode(vocabulary[frequency_order])),
            ]
            carried = batch["carried"][chunk]
            documents = pa.StructArray.from_arrays(
                [*carried.flatten(), spans.counts], [*carried.type.names, "n_words"]
            )
            document_list = list_array(documents, np.array([len(documents)]))
            yield pa.record_batch({"documents": document_list, "arrays": [arrays]})


def _unpack_block(row: pa.Table | pa.RecordBatch) -> Block:
    word_ids, deltas = map(unpack, row["arrays"][0].as_py())
    return Block(
        pa.Table.from_struct_array(row["documents"][0].values),
        word_ids,
        _delta_decode(deltas),
    )


def _build_requests(
    block_id: pa.Scalar, keys: np.ndarray, measures: list[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    """Partition a block's keys by shard and build one request row per target shard.

    A block with no keys sends one empty request so that it still receives a response.
    """
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    parts = zip(*(np.split(values, shard_starts[1:]) for values in (keys, *measures)))
    arrays = [
        [pack(_delta_encode(shard_keys)), *map(pack, counts)]
        for shard_keys, *counts in parts
    ]
    target_shards = shard_ids[shard_starts] if len(keys) else np.zeros(1, np.int32)
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(arrays)),
            "shard": target_shards,
            "arrays": arrays,
        }
    )


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return the totals for each request's keys."""
    packed_deltas, *measures = zip(*requests["arrays"].to_pylist())
    keys = [_delta_decode(unpack(part)) for part in packed_deltas]
    offsets = counts_to_offsets([len(part) for part in keys])
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros((len(measures), len(distinct_keys)), np.int64)
    for total, parts in zip(totals, measures):
        np.add.at(total, key_indices, _unpack_and_concat(parts))
    owner_positions = np.empty(len(distinct_keys), np.int64)
    owner_positions[key_indices] = np.arange(len(key_indices))

    def build_response(start: int, end: int) -> dict:
        request_key_indices = key_indices[start:end]
        owned = owner_positions[request_key_indices] == np.arange(start, end)
        first_measure = totals[0, request_key_indices[owned]]
        return {
            "arrays": [
                pack(owned),
                *(pack(total[request_key_indices]) for total in totals),
            ],
            "distinct": np.count_nonzero(first_measure),
            "once": np.count_nonzero(first_measure == 1),
            "twice": np.count_nonzero(first_measure == 2),
            "total": first_measure.sum(),
        }

    responses = pa.Table.from_pylist(list(map(build_response, offsets, offsets[1:])))
    responses_with_block = responses.add_column(0, "block", requests["block"])
    return responses_with_block.add_column(1, "shard", requests["shard"])


def _unpack_totals(responses: pa.Table) -> KeyTotals:
    owned, *measures = map(
        _unpack_and_concat, zip(*responses.sort_by("shard")["arrays"].to_pylist())
    )
    return KeyTotals(measures, owned.astype(bool))


def _unpack_and_concat(parts: tuple[bytes, ...]) -> np.ndarray:
    return np.concatenate([unpack(part) for part in parts])


def _delta_encode(hashes: np.ndarray) -> np.ndarray:
    """Delta-encode hashes modulo 2 ** 64. Deltas are small when the hashes are sorted ascending."""
    return np.diff(hashes, prepend=np.uint64(0))


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    return np.cumsum(deltas.view(np.uint64))
