"""Save and load fitted quality and toxicity models, to score new corpora without training labels.

A model is one JSON file of numeric parameters, whose size depends on the settings, not the corpus.
Loading executes no code from the file and reproduces the saved model's scores exactly.
"""

from __future__ import annotations

import json
from dataclasses import asdict, is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from ebbwatch.llm.quality import QualityModel
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.sources import filesystem

Model = TypeVar("Model", QualityModel, ToxicityModel)


def save_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write the model to a JSON file, raising `FileExistsError` if `path` already exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    payload = {"kind": type(model).__name__, "fields": asdict(model)}
    filesystem.publish_text(spark, path, json.dumps(payload, default=_from_array))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Its saved type must match `model_class`."""
    payload = json.loads(filesystem.read_text(spark, path), object_hook=_to_array)
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, payload["fields"])


def _deserialize(target_type: type, value: object) -> object:
    if not is_dataclass(target_type):
        return value
    type_hints = get_type_hints(target_type)
    return target_type(
        **{
            name: _deserialize(field_type, value[name])
            for name, field_type in type_hints.items()
        }
    )


def _from_array(array: np.ndarray) -> dict:
    return {"dtype": array.dtype.name, "values": array.tolist()}


def _to_array(fields: dict) -> dict | np.ndarray:
    return np.array(fields["values"], fields["dtype"]) if "dtype" in fields else fields
