"""Tabular representations of model trees. Their size depends on hyperparameters, not data size."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ebbwatch.model.inputs import input_struct
from ebbwatch.model.round_metrics import pack_round_scores
from ebbwatch.model.tree_arrays import (
    Tree,
    coalesce_batches,
    input_arrays,
    rounded_down,
)
from ebbwatch.sources import filesystem
from ebbwatch.sources.schemas import DOUBLE, build_schema
from ebbwatch.sources.scratch import create_scratch_dir

if TYPE_CHECKING:
    from ebbwatch.model.classifier import ChurnModel

# MLlib's margin (the weighted sum of tree outputs) is half the log-odds of churn.
_LOG_ODDS_PER_MARGIN = 2

_USERS_AT_ONCE = 40_000
_USERS_SCORED_AT_ONCE = 60_000
# Small enough for the running sums to stay in the CPU cache while accumulating over trees.
_USERS_SUMMED_AT_ONCE = 2_000
_TREES_AT_ONCE = 100
_LEAF_SUMS = build_schema(log_odds=DOUBLE, base=DOUBLE, effects=ArrayType(DOUBLE))


class NodeStats(NamedTuple):
    """A node's training row count, total weight and split gain per unit of weight."""

    rows: int
    weight: float
    gain: float = -1.0


class TreeEnsemble(NamedTuple):
    """The subset of `ChurnModel` needed to evaluate trees not yet converted to an MLlib model."""

    features: list[str]
    arrays: list[Tree]

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.arrays)


def node_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return one row per `tree` and `node`. `feature` is an input index, or null for leaves.

    MLlib exposes nodes to Python only through a saved model, so the trees are saved and read back.
    """
    path = filesystem.child(create_scratch_dir(spark, "trees"), "model")
    model.trees.save(path)
    node = F.col("nodeData")
    return spark.read.parquet(filesystem.child(path, "data")).select(
        F.col("treeID").alias("tree"),
        node["id"].alias("node"),
        node["prediction"].alias("value"),
        F.when(node["leftChild"] >= 0, node["split"]["featureIndex"]).alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
        # MLlib stores the gain per unit of weight, and the node's weight as its first statistic.
        (node["gain"] * node["impurityStats"][0]).alias("gain"),
    )


def read_trees(spark: SparkSession, model: ChurnModel) -> list[Tree]:
    """Return the model's trees in order, as `Tree` objects that can be sent to executors."""
    nodes = node_table(spark, model).fillna(0, "threshold").toArrow()
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node_attrs = nodes.select(["feature", "left", "right", "value"]).to_pydict()
    node_attrs["threshold"] = rounded_down(nodes["threshold"].to_numpy()).tolist()
    offsets = nodes["tree"].to_numpy().searchsorted(range(model.rounds + 1))
    return [
        Tree(weight, **{name: values[start:end] for name, values in node_attrs.items()})
        for weight, start, end in zip(model.trees.treeWeights, offsets, offsets[1:])
    ]


def as_model(
    spark: SparkSession,
    inputs: StructType,
    trees: list[Tree],
    node_stats: list[list[NodeStats]],
) -> GBTClassificationModel:
    """Convert trees to an MLlib model by writing them in its persistence format and loading it.

    Node variance is set to NaN, since neither predictions nor feature importances use it.
    """
    path = create_scratch_dir(spark, "trees")
    uid = f"GBTClassifier_{uuid.uuid4().hex[:12]}"

    def build_metadata(class_name: str, **fields: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps({**header, "timestamp": 0, **param_maps, **fields})

    def create_df(rows: list[tuple], *columns: str) -> DataFrame:
        return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns))

    node_rows = [
        (tree_idx, node_idx, -1 if feature_idx is None else feature_idx, *rest, *stats)
        for tree_idx, (tree, tree_stats) in enumerate(zip(trees, node_stats))
        for node_idx, (stats, feature_idx, *rest) in enumerate(
            zip(
                tree_stats,
                tree.feature,
                tree.threshold,
                tree.left,
                tree.right,
                tree.value,
            )
        )
    ]
    columns = (
        "tree",
        "node",
        "feature",
        "threshold",
        "left",
        "right",
        "value",
        *NodeStats._fields,
    )
    nan = F.lit(math.nan)
    is_split = F.col("feature") >= 0
    split = F.struct(
        F.col("feature").cast("int").alias("featureIndex"),
        F.slice(F.array("threshold"), 1, is_split.cast("int")).alias(
            "leftCategoriesOrThreshold"
        ),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        F.col("node").cast("int").alias("id"),
        F.col("value").alias("prediction"),
        nan.alias("impurity"),
        F.array("weight", F.col("weight") * F.col("value"), nan).alias("impurityStats"),
        F.col("rows").alias("rawCount"),
        "gain",
        F.col("left").cast("int").alias("leftChild"),
        F.col("right").cast("int").alias("rightChild"),
        split.alias("split"),
    )
    tree_id = F.col("tree").cast("int").alias("treeID")
    nodes_df = create_df(node_rows, *columns).select(tree_id, node.alias("nodeData"))
    nodes_df.write.parquet(filesystem.child(path, "data"))

    build_tree_metadata = partial(
        build_metadata, "regression.DecisionTreeRegressionModel"
    )
    tree_rows = [
        (i, build_tree_metadata(uid=f"{uid}_{i}"), float(tree.weight))
        for i, tree in enumerate(trees)
    ]
    trees_df = create_df(tree_rows, "tree", "metadata", "weights").select(
        tree_id, "metadata", "weights"
    )
    trees_df.write.parquet(filesystem.child(path, "treesMetadata"))

    sizes = {"numFeatures": len(inputs), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", uid=uid, **sizes
    )
    filesystem.write_text(
        spark, filesystem.child(path, "metadata", "part-00000"), model_metadata
    )
    return GBTClassificationModel.load(path)


def churn_probability(trees: list[Tree], inputs: Column) -> Column:
    """Predict the churn probability for an `input_struct` column, matching MLlib up to rounding.

    Evaluation is vectorized across users, and each user's outputs are summed in tree order.
    """

    @F.arrow_udf(DOUBLE)
    def margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"inputs": batch}) for batch in batches)
        for users in coalesce_batches(record_batches, _USERS_SCORED_AT_ONCE):
            values = input_arrays(users)
            margins = np.zeros(len(users))
            for tree in trees:
                margins += np.multiply(tree.weight, tree.value).take(
                    tree.leaves(values)
                )
            yield pa.array(margins)

    return 1 / (1 + F.exp(-_LOG_ODDS_PER_MARGIN * margin(inputs)))


def leaf_sums(model: ChurnModel, users: DataFrame, carried: Column) -> DataFrame:
    """Compute each user's churn `log_odds` and feature contributions, passing `carried` through.

    `log_odds` equals `base` (the sum of each tree's mean over the training rows) plus the sum of
    `effects`. Each effect is the change in node mean caused by splits on one feature along the
    user's decision paths. Tree outputs are summed within each user's row.
    """
    inputs_df = users.select(
        carried.alias("carried"), input_struct(users.schema, model.features)
    )
    schema = StructType([inputs_df.schema["carried"], *_LEAF_SUMS]).toNullable()
    return inputs_df.mapInArrow(
        partial(_sum_leaves, model.arrays, len(model.features)), schema
    )


class StagedScores:
    """A model's predictions for labelled `users` after each boosting round."""

    def __init__(self, model: ChurnModel | TreeEnsemble, users: DataFrame) -> None:
        self.model = model
        self._users = users.select(
            "churn_label", input_struct(users.schema, model.features)
        )
        self._count = users.count()
        self._trees = model.arrays

    def between(self, after: int, last: int) -> DataFrame:
        """Return `pack_round_scores` for all users, for rounds `after + 1` through `last`.

        Cumulative sums are computed within each partition, so no shuffle is needed.
        """
        return pack_round_scores(self._users, self._count, self._trees[:last], after)


def _sum_leaves(
    trees: list[Tree], n_inputs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_contributions(tree: Tree) -> np.ndarray:
        columns = (
            tree.value,
            np.full(len(tree.value), tree.value[0]),
            tree.effects(n_inputs),
        )
        return _LOG_ODDS_PER_MARGIN * tree.weight * np.column_stack(columns)

    contributions_by_tree = list(map(compute_contributions, trees))
    for users in coalesce_batches(batches, _USERS_AT_ONCE):
        inputs, sums = input_arrays(users), np.zeros((len(users), 2 + n_inputs))
        for tree_slice in _slices(len(trees), _TREES_AT_ONCE):
            leaves_by_tree = [tree.leaves(inputs) for tree in trees[tree_slice]]
            for user_slice in _slices(len(users), _USERS_SUMMED_AT_ONCE):
                sums_view = sums[user_slice]
                for leaves, contributions in zip(
                    leaves_by_tree, contributions_by_tree[tree_slice]
                ):
                    sums_view += contributions.take(leaves[user_slice], axis=0)
        offsets = np.arange(len(users) + 1, dtype=np.int32) * n_inputs
        effects = pa.ListArray.from_arrays(offsets, sums[:, 2:].ravel())
        columns = {"log_odds": sums[:, 0], "base": sums[:, 1], "effects": effects}
        yield pa.record_batch({"carried": users["carried"].combine_chunks(), **columns})


def _slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))
