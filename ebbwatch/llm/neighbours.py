"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, with one graph per shard. A search
replicates the queries, in blocks, to every shard. The nodes in each final beam are rescored
exactly, and only each shard's top k enter the global ranking.

A row is dropped if its id or vector is null, or if the vector is empty, all zeros, or has a null or
non-finite component. Duplicate ids are deduplicated by keeping the minimum vector. Vectors are only
compared with others of the same dimension. Other columns are ignored, and an empty index returns no
results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.llm.proximity_graph import GraphSettings, ProximityGraph
from ebbwatch.llm.words import list_array, counts_to_offsets, concat_ranges
from ebbwatch.sources.scratch import materialize, short_lived_tables

_QUERIES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class GraphIndex:
    """A materialized, sharded graph index.

    Attributes:
        nodes: One row per graph node: `shard`, `length`, `node`, `embedding`, the sorted `vec_ids`
            that share the embedding, and the adjacency list `edges`.
        shards: The number of shards.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> GraphIndex:
        """Load an index from a directory written by `save`."""
        nodes = spark.read.parquet(path)
        return cls(nodes, (nodes.agg(F.max("shard")).first()[0] or 0) + 1)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it persists after the application ends."""
        self.nodes.write.parquet(path)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 128,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours for each query.

        Args:
            queries: A DataFrame with `vec_id` and `embedding` columns.
            k: The number of neighbours to return. All candidates are returned if there are fewer.
            beam_width: The beam width in each shard. Larger values improve recall but are slower.
            exclude_self: Whether to exclude the indexed row with the same id as the query.

        Returns:
            `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision inner product.
            Ties are broken by `vec_id`.
        """
        valid_df = materialize(_filter_valid_vectors(queries))
        n_blocks = max(1, math.ceil(valid_df.count() / _QUERIES_PER_BLOCK))
        replicated_queries = valid_df.withColumn(
            "block", F.pmod(F.hash("vec_id"), n_blocks)
        ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1))))
        replicated_nodes = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )

        def group_by_task(rows: DataFrame) -> GroupedData:
            # Partition by id, since hash partitioning so few groups would skew the tasks.
            with_task_df = rows.withColumn(
                "task", F.col("shard") * n_blocks + F.col("block")
            )
            return with_task_df.repartitionById(self.shards * n_blocks, "task").groupBy(
                "task", "length"
            )

        candidates_df = (
            group_by_task(replicated_nodes)
            .cogroup(group_by_task(replicated_queries))
            .applyInArrow(
                lambda nodes, query_block: _search_shard(
                    nodes, query_block, k, max(beam_width, k + 1), exclude_self
                ),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates_df.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Index all valid (`vec_id`, `embedding`) rows in shards of about `shard_rows` rows."""
    with short_lived_tables(vectors.sparkSession) as materialize_temp:
        valid_df = materialize_temp(_filter_valid_vectors(vectors))
        n_shards = max(1, math.ceil(valid_df.count() / shard_rows))
        schema = f"""shard int, length int, node long, vec_ids array<long>, edges array<int>,
            embedding {valid_df.schema["embedding"].dataType.simpleString()}"""
        nodes = (
            valid_df.withColumn(
                "shard", F.pmod(F.xxhash64("vec_id"), n_shards).cast("int")
            )
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "length")
            .applyInArrow(lambda rows: _build_shard(rows, settings), schema)
        )
        return GraphIndex(materialize(nodes), n_shards)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )


def _build_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a graph of distinct vectors, so duplicates cannot fill a neighbour list or a beam."""
    rows = rows.sort_by("vec_id")
    vectors, first_indices, row_to_node, id_counts = np.unique(
        _to_matrix(rows["embedding"], np.float64), True, True, True, axis=0
    )
    edges = ProximityGraph.build(vectors, settings).edges.astype(np.int32)
    ids = rows["vec_id"].to_numpy()[np.argsort(row_to_node.ravel(), kind="stable")]
    return (
        rows.select(["shard", "length", "embedding"])
        .take(first_indices)
        .append_column("node", [np.arange(len(vectors))])
        .append_column("vec_ids", list_array(ids, id_counts))
        .append_column(
            "edges", list_array(edges.ravel(), np.full(len(edges), edges.shape[1]))
        )
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        vectors, query_vectors = (
            _to_matrix(rows["embedding"], np.float64) for rows in (nodes, queries)
        )
        all_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
        # Ties go to the smaller id, so only a node's first k + 1 ids can reach the top k.
        id_offsets = counts_to_offsets(id_counts)
        candidate_counts = np.minimum(id_counts, k + 1)
        beams = ProximityGraph(vectors, _to_matrix(nodes["edges"], np.int64)).search(
            query_vectors, beam_width
        )
        for query_id, query_vector, beam in zip(
            queries["vec_id"].to_numpy(), query_vectors, beams
        ):
            ids = all_ids[concat_ranges(id_offsets[beam], candidate_counts[beam])]
            scores = np.repeat(
                (vectors[beam] * query_vector).sum(axis=1), candidate_counts[beam]
            )
            top_indices = np.lexsort((ids, -scores))
            top_indices = (
                top_indices[ids[top_indices] != query_id]
                if exclude_self
                else top_indices
            )[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(list_column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return (
        pc.list_flatten(list_column)
        .to_numpy()
        .astype(kind)
        .reshape(len(list_column), -1)
    )
