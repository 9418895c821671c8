"""Trained churn classifier with scoring and persistence."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.model.inputs import (
    FEATURE_VECTOR_COLUMN,
    input_schema,
    input_struct,
    vector_stages,
)
from ebbwatch.model.tree_arrays import Tree
from ebbwatch.model.trees import churn_probability, read_trees
from ebbwatch.settings import DEFAULT_THRESHOLD, Boosting
from ebbwatch.sources import filesystem

FEATURE_LIST = "features.json"
SETTINGS = "settings.json"

# MLlib evaluates all trees one row at a time, which is slow once they no longer fit in the CPU
# cache. Models with at least this many trees use vectorized batch scoring instead.
MANY_TREES = 200

_OUTPUT = "_output"


@dataclass(frozen=True)
class ChurnModel:
    """A gradient-boosted tree model and the input schema it was trained on."""

    inputs: StructType
    trees: GBTClassificationModel

    @property
    def features(self) -> list[str]:
        """The feature names, in feature vector order."""
        return self.inputs.names

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.trees.getNumTrees

    @cached_property
    def arrays(self) -> list[Tree]:
        """The trees in the array format sent to executors, cached on first access."""
        return read_trees(SparkSession.active(), self)

    def score(
        self, users: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add the churn probability (`score`) and a `prediction`, which is 1 if score >= threshold.

        Features are resolved by column name. Scoring does not require a shuffle.
        """
        if self.rounds >= MANY_TREES:
            inputs = input_struct(users.schema, self.features)
            scored_df = users.withColumn(
                "score", churn_probability(self.arrays, inputs)
            )
        else:
            output_df = self._apply(users, self._trees_giving(probability=_OUTPUT))
            scored_df = output_df.withColumn("score", F.col(_OUTPUT)[1]).drop(_OUTPUT)
        return scored_df.withColumn(
            "prediction", (F.col("score") >= threshold).cast("int")
        )

    def with_leaves(self, users: DataFrame) -> DataFrame:
        """Add `_leaves`, the user's zero-based leaf index in each tree."""
        output_df = self._apply(users, self._trees_giving(leaves=_OUTPUT))
        return output_df.withColumn("_leaves", F.col(_OUTPUT).cast("array<int>")).drop(
            _OUTPUT
        )

    def with_margin(self, users: DataFrame) -> DataFrame:
        """Add `_margin`, the weighted sum of tree outputs, which ranks users as `score` does."""
        output_df = self._apply(users, self._trees_giving(margins=_OUTPUT))
        return output_df.withColumn("_margin", F.col(_OUTPUT)[1]).drop(_OUTPUT)

    def first_rounds(self, rounds: int) -> ChurnModel:
        """Return the model truncated to its first `rounds` trees."""
        return self.rounds_between(0, rounds)

    def rounds_between(self, after: int, last: int) -> ChurnModel:
        """Return a model with the trees from round `after` (exclusive) to `last` (inclusive)."""
        # MLlib only exposes this constructor on the JVM.
        model = self.trees._java_obj
        constructor = getattr(SparkSession.active()._jvm, model.getClass().getName())
        sliced = constructor(
            model.uid(), model.trees()[after:last], model.treeWeights()[after:last]
        )
        return ChurnModel(self.inputs, GBTClassificationModel(sliced))

    def save(
        self, spark: SparkSession, path: str, params: Boosting | None = None
    ) -> None:
        """Save as a standard MLlib `PipelineModel`, overwriting any existing model at `path`.

        Also writes the feature list and, if given, the training `params`.
        """
        filesystem.require_safe_to_overwrite(
            spark, path, f"metadata|stages|{FEATURE_LIST}|{SETTINGS}"
        )
        self._pipeline(
            self._trees_giving(probability="probability")
        ).write().overwrite().save(path)
        if params is not None:
            settings = json.dumps(asdict(params), indent=2)
            filesystem.write_text(spark, filesystem.child(path, SETTINGS), settings)
        feature_list = json.dumps(self.inputs.jsonValue(), indent=2)
        filesystem.publish_text(
            spark, filesystem.child(path, FEATURE_LIST), feature_list
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a fully written model."""
        return filesystem.exists(spark, filesystem.child(path, FEATURE_LIST))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load a model written by `save`."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"{path} holds no completely saved churn model")
        feature_list = json.loads(
            filesystem.read_text(spark, filesystem.child(path, FEATURE_LIST))
        )
        return cls(
            StructType.fromJson(feature_list), PipelineModel.load(path).stages[-1]
        )

    def _trees_giving(
        self, probability: str = "", margins: str = "", leaves: str = ""
    ) -> GBTClassificationModel:
        """Return a copy of the MLlib model that computes only the named output columns."""
        return (
            self.trees.copy()
            .setFeaturesCol(FEATURE_VECTOR_COLUMN)
            .setPredictionCol("")
            .setRawPredictionCol(margins)
            .setProbabilityCol(probability)
            .setLeafCol(leaves)
        )

    def _pipeline(self, trees: GBTClassificationModel) -> PipelineModel:
        return PipelineModel([*vector_stages(self.features), trees])

    def _apply(self, users: DataFrame, trees: GBTClassificationModel) -> DataFrame:
        input_schema(users.schema, self.features)
        output = vector_to_array(F.col(_OUTPUT)).alias(_OUTPUT)
        return self._pipeline(trees).transform(users).select(*users.columns, output)
