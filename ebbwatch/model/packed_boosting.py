"""Gradient boosting for large tables: MLlib's `GBTClassifier` algorithm on cached, binned blocks.

Each tree level runs as one job without a shuffle. Every task builds a histogram of its partition by
node, feature and bin, and the driver selects splits from these histograms, whose size is
independent of the row count. Only the smaller child of a split is aggregated, because its sibling
can be derived by histogram subtraction.

Rows are sampled by key and sums are exact, so the trees are independent of partitioning. The random
samples differ from MLlib's, so the trees also differ when row or feature subsampling is enabled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.model.classifier import ChurnModel
from ebbwatch.model.histograms import (
    PACKED,
    Block,
    add_trees,
    added,
    compute_bin_edges,
    in_all_cells,
    node_histograms,
    pack,
    compute_split_gains,
    unpack,
)
from ebbwatch.model.tree_arrays import Tree, input_arrays, rounded_down
from ebbwatch.model.trees import TreeEnsemble, NodeStats, as_model
from ebbwatch.settings import Boosting

_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 1_000_000
_ROWS_FOR_BORDERS = 10_000
_MOST_CELLS_PER_LEVEL = 2**19
_MOST_SUMS_AT_DRIVER = 64
# Tasks apply the most recent trees to the cached margins on the fly, which is cheaper than
# re-caching the margins after every tree.
_TREES_PER_CACHE = 5
_CACHES_PER_LINEAGE = 16

_ROOT_ONLY = Tree(1.0, [None], [0], [-1], [-1], [0.0])


def supports_packed_boosting(n_inputs: int, params: Boosting) -> bool:
    """Return whether `params` are valid, bins fit in a byte and histograms fit the size limit."""
    n_cells = 2**params.max_depth * n_inputs * params.max_bins
    rates = params.learning_rate, params.row_sample, params.feature_sample
    return (
        all(0 < rate <= 1 for rate in rates)
        and min(n_inputs, params.max_depth, params.min_leaf_rows) >= 1
        and 2 <= params.max_bins <= 256
        and n_cells <= _MOST_CELLS_PER_LEVEL
    )


class PackedBooster:
    """Histogram-based trainer for gradient-boosted trees.

    `rows` is a materialized DataFrame of about `count` rows with columns `key`, `inputs`,
    `churn_label` and `weight`. The key is a random 64-bit integer, and the weight depends only on
    the label. As in MLlib, bin edges are computed from a sample and then applied to all rows.
    """

    def __init__(
        self, rows: DataFrame, count: int, inputs: StructType, params: Boosting
    ) -> None:
        self._spark = rows.sparkSession
        self._inputs = inputs
        self._params = params
        weights = dict(rows.select("churn_label", "weight").distinct().collect())
        self._weights = np.array([weights.get(label, 1.0) for label in (0, 1)])
        # Residuals are bounded by 4, so every quantized sum is exactly representable as a double.
        self._unit = 2.0 ** (math.ceil(math.log2(4 * count * self._weights.max())) - 52)

        rate = max(_ROWS_FOR_BORDERS, params.max_bins**2) / count
        sample = (
            rows.filter(F.shiftrightunsigned("key", 32) < rate * 2**32)
            .toArrow()
            .sort_by("key")
        )
        self._borders = [
            compute_bin_edges(values, sample["weight"].to_numpy(), params.max_bins)
            for values in input_arrays(sample)
        ]
        min_tasks = min(
            self._spark.sparkContext.defaultParallelism, count // _FEWEST_ROWS_PER_TASK
        )
        self._tasks = max(min_tasks, math.ceil(count / _MOST_ROWS_PER_TASK))
        pack_batches = partial(pack, list(map(rounded_down, self._borders)))
        packed_df = rows.repartition(self._tasks, "key").mapInArrow(
            pack_batches, PACKED
        )
        # Checkpoint so that the packing plan is not serialized into every task of every level.
        self._packed = packed_df.rdd.map(tuple)
        self._packed.checkpoint()
        self._packed.count()
        self._trees: list[Tree] = []
        self._fits: list[list[NodeStats]] = []

    def fit(self, rounds: int) -> ChurnModel:
        """Train a model with exactly `rounds` trees, reusing trees from earlier calls."""
        trees = as_model(
            self._spark, self._inputs, self._first_trees(rounds), self._fits[:rounds]
        )
        return ChurnModel(self._inputs, trees)

    def grow(self, rounds: int) -> TreeEnsemble:
        """Return the same trees as `fit` without the overhead of building an MLlib model."""
        trees = [
            replace(tree, threshold=rounded_down(np.array(tree.threshold)).tolist())
            for tree in self._first_trees(rounds)
        ]
        return TreeEnsemble(self._inputs.names, trees)

    def _first_trees(self, rounds: int) -> list[Tree]:
        with closing(self._scored_blocks()) as scored_blocks:
            while len(self._trees) < rounds:
                self._grow_tree(*next(scored_blocks))
        return [
            replace(tree, threshold=self._thresholds(tree))
            for tree in self._trees[:rounds]
        ]

    def _thresholds(self, tree: Tree) -> list[float]:
        splits = zip(tree.feature, tree.threshold)
        return [
            0.0 if feat is None else self._borders[feat][bin_idx]
            for feat, bin_idx in splits
        ]

    def _scored_blocks(self) -> Iterator[tuple[RDD[Block], list[Tree]]]:
        """For each round, yield the cached blocks and the trees not yet included in their margins.

        Margins are periodically recomputed from the packed rows to keep the RDD lineage short.
        """
        cached_rdds: list[RDD[Block]] = []
        try:
            while True:
                broadcast_trees = self._spark.sparkContext.broadcast(
                    list(map(vars, self._trees))
                )
                blocks = self._packed.mapPartitions(
                    partial(_unpack_and_score, broadcast_trees)
                )
                for _ in range(_CACHES_PER_LINEAGE):
                    cached_rdds.append(
                        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    n_applied = len(self._trees)
                    for _ in range(_TREES_PER_CACHE):
                        yield blocks, self._trees[n_applied:]
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
                    blocks = blocks.mapPartitions(
                        partial(add_trees, self._trees[n_applied:])
                    )
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()

    def _grow_tree(self, blocks: RDD[Block], pending: list[Tree]) -> None:
        params = self._params
        tree_idx = len(self._trees)
        n_inputs = len(self._borders)
        rng = np.random.default_rng([params.seed % 2**64, tree_idx])
        tree = Tree(params.learning_rate if tree_idx else 1.0, [], [], [], [], [])
        node_stats = []
        build_histograms = partial(
            node_histograms,
            pending=pending,
            is_first=tree_idx == 0,
            scramble=int(rng.integers(2**32)) | 1,
            row_sample=params.row_sample,
            class_weights=self._weights,
            unit=self._unit,
            n_inputs=n_inputs,
            n_bins=params.max_bins,
        )

        def aggregate_histograms(current_tree: Tree, nodes: list[int]) -> np.ndarray:
            n_cells = len(nodes) * n_inputs * params.max_bins
            partition_fn = partial(build_histograms, tree=current_tree, nodes=nodes)
            if self._tasks <= _MOST_SUMS_AT_DRIVER:
                partials = blocks.context.runJob(blocks, partition_fn)
            else:
                partials = [
                    blocks.mapPartitions(partition_fn).treeReduce(
                        partial(added, n_cells)
                    )
                ]
            return (
                in_all_cells(n_cells, partials)
                .reshape(3, len(nodes), n_inputs, -1)
                .cumsum(-1)
            )

        def add_leaf(n_active: float, n_churned: float, residual_sum: float) -> int:
            weight = float(self._weights[0] * n_active + self._weights[1] * n_churned)
            node_stats.append(NodeStats(int(n_active + n_churned), weight))
            return tree.add_leaf(float(residual_sum / weight) if weight else 0.0)

        cumsum = aggregate_histograms(_ROOT_ONLY, [0])
        level_nodes = [add_leaf(*cumsum[:, 0, 0, -1])]
        for depth in range(1, params.max_depth + 1):
            feature_order = rng.random((len(level_nodes), n_inputs, 1)).argsort(1)
            feature_mask = feature_order < math.ceil(params.feature_sample * n_inputs)
            gains = (
                compute_split_gains(cumsum, self._weights, params.min_leaf_rows)
                * feature_mask
            )
            parent_slots, smaller, larger = [], [], []
            for slot, (node, node_gains) in enumerate(zip(level_nodes, gains)):
                feat, bin_idx = divmod(int(node_gains.argmax()), params.max_bins)
                if node_gains[feat, bin_idx] <= np.finfo(float).eps:
                    continue
                left = cumsum[:, slot, feat, bin_idx]
                total = cumsum[:, slot, feat, -1]
                children = add_leaf(*left), add_leaf(*(total - left))
                tree.feature[node], tree.threshold[node] = feat, bin_idx
                tree.left[node], tree.right[node] = children
                node_stats[node] = node_stats[node]._replace(
                    gain=float(node_gains[feat, bin_idx])
                )
                small, large = sorted(
                    children, key=lambda child: node_stats[child].rows
                )
                parent_slots.append(slot)
                smaller.append(small)
                larger.append(large)
            if depth == params.max_depth or not parent_slots:
                break
            child_cumsum = aggregate_histograms(tree, smaller)
            level_nodes = smaller + larger
            cumsum = np.concatenate(
                [child_cumsum, cumsum[:, parent_slots] - child_cumsum], axis=1
            )
        self._trees.append(tree)
        self._fits.append(node_stats)


def _unpack_and_score(
    trees: Broadcast[list[dict]], packed: Iterator[tuple]
) -> Iterator[Block]:
    """Deserialize and score blocks. Trees are passed as dicts because broadcasts ship no code."""
    return add_trees([Tree(**fields) for fields in trees.value], map(unpack, packed))
