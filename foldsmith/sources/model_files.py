"""Save and load fitted models on any Hadoop-compatible file system.

A model is a tree of this library's dataclasses, serialised as one JSON document. Encoding tables that grow with the
data are stored alongside it as Parquet, and MLlib models use their native format. Nothing is pickled, so loading a
model does not execute untrusted code.
"""

import json
from dataclasses import fields, is_dataclass
from importlib import import_module
from itertools import count
from typing import Any

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldsmith.errors import InvalidDataError
from foldsmith.runtime import small_table


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save ``model`` to ``folder``, which must not already contain a model. The JSON document is written last."""
    part_names = (f"part-{i}" for i in count())

    def serialise(value: Any) -> Any:
        if isinstance(value, np.ndarray):
            return {
                "array": value.ravel().tolist(),
                "dtype": value.dtype.name,
                "shape": value.shape,
            }
        if is_dataclass(value) or hasattr(value, "_asdict"):
            field_names = (
                [field.name for field in fields(value)]
                if is_dataclass(value)
                else value._fields
            )
            state = {name: serialise(getattr(value, name)) for name in field_names}
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": state,
            }
        if isinstance(value, dict):
            return {
                "items": [
                    [serialise(key), serialise(item)] for key, item in value.items()
                ]
            }
        if isinstance(value, list | tuple):
            return [serialise(item) for item in value]
        if isinstance(value, DataFrame):
            value.write.parquet(f"{folder}/{(part := next(part_names))}")
            return {"table": part}
        if isinstance(value, Model):
            PipelineModel([value]).save(f"{folder}/{(part := next(part_names))}")
            return {"mllib": part}
        return value.item() if isinstance(value, np.generic) else value

    model_json = json.dumps(serialise(model))
    small_table(spark, [(model_json,)], "value string").write.text(f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> Any:
    """Load a model that :func:`save_model` wrote to ``folder``."""

    def deserialise(value: Any) -> Any:
        match value:
            case {"array": values, "dtype": dtype, "shape": shape}:
                return np.array(values, dtype).reshape(shape)
            case {"module": module, "class": name, "fields": state}:
                return _resolve_model_class(module, name)(
                    **{field: deserialise(item) for field, item in state.items()}
                )
            case {"items": items}:
                return {deserialise(key): deserialise(item) for key, item in items}
            case {"table": part}:
                return spark.read.parquet(f"{folder}/{part}")
            case {"mllib": part}:
                return PipelineModel.load(f"{folder}/{part}").stages[0]
            case list():
                return [deserialise(item) for item in value]
        return value

    return deserialise(json.loads(spark.read.text(f"{folder}/model").first().value))


def _resolve_model_class(module: str, name: str) -> type:
    model_class = (
        module.startswith("foldsmith.")
        and "__" not in module
        and getattr(import_module(module), name, None)
    )
    is_library_class = (
        isinstance(model_class, type) and model_class.__module__ == module
    )
    if not (
        is_library_class
        and (is_dataclass(model_class) or issubclass(model_class, tuple))
    ):
        raise InvalidDataError(
            f"A saved model names {module}.{name}, which is no part of a model"
        )
    return model_class
