"""Feature column selection, validation and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from ebbwatch.sources.schemas import BOOLEAN, DOUBLE, get_column_types, build_schema

FEATURE_VECTOR_COLUMN = "_features"

METADATA_COLUMNS = ("user_id", "churn_label", "split")

# The label is derived from the last review, so these columns would cause target leakage.
LEAKY_COLUMNS = ("last_review_date", "days_since_last_review")

# Features are clipped to +/- this value, and missing values are imputed with the lower bound.
_INPUT_LIMIT = 1e30


def feature_names(schema: StructType) -> list[str]:
    """Return all column names except the ID, label, split and columns that leak the label."""
    return [
        name for name in schema.names if name not in METADATA_COLUMNS + LEAKY_COLUMNS
    ]


def input_schema(schema: StructType, features: Sequence[str]) -> StructType:
    """Return the model input schema, validating that features exist and are numeric or boolean."""
    dtypes = get_column_types(schema)
    if missing := [name for name in features if name not in dtypes]:
        raise ValueError(f"model inputs are absent: {', '.join(missing)}")
    supported_types = (NumericType, BooleanType)
    if unsupported := [
        name for name in features if not isinstance(dtypes[name], supported_types)
    ]:
        raise ValueError(f"model inputs are not numeric: {', '.join(unsupported)}")
    return build_schema(
        **{name: BOOLEAN if dtypes[name] == BOOLEAN else DOUBLE for name in features}
    )


def vector_stages(features: Sequence[str]) -> list[Transformer]:
    """Return pipeline stages that assemble the named columns into the feature vector.

    Booleans become 0 and 1. MLlib trees do not support missing values, so these get a sentinel
    below all real values, which a split can isolate. Casting to single precision drops the last
    digits of means and variances, which depend on partitioning and must not affect the model.
    """
    aliases = [f"_input_{index}" for index in range(len(features))]
    exprs = (
        f"{_feature_sql(feature)} AS {alias}"
        for feature, alias in zip(features, aliases)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=aliases, outputCol=FEATURE_VECTOR_COLUMN),
    ]


def input_struct(schema: StructType, features: Sequence[str]) -> Column:
    """Validate `features` against `schema` and return the feature vector as an `inputs` struct."""
    input_schema(schema, features)
    fields = (
        F.expr(_feature_sql(name)).alias(f"_{index}")
        for index, name in enumerate(features)
    )
    return F.struct(*fields).alias("inputs")


def _feature_sql(feature: str) -> str:
    double_expr = f"nanvl(CAST(`{feature.replace('`', '``')}` AS DOUBLE), NULL)"
    return f"CAST(least(greatest({double_expr}, {-_INPUT_LIMIT}), {_INPUT_LIMIT}) AS FLOAT)"
