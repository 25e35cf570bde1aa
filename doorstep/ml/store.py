"""Versioned model storage, with a model card that records each model's provenance.

Each save writes a new version subfolder in MLlib's native format and only then updates the folder's pointer. A crash
while publishing therefore leaves the previous version active, and jobs that are loading it are unaffected.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession

from doorstep.concurrency import map_concurrently
from doorstep.ml.encoder import InputEncoderModel
from doorstep.sources import files

_VERSION_PREFIX = "version-"

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        PipelineModel,
        GBTClassificationModel,
        RandomForestClassificationModel,
        CrossValidatorModel,
        InputEncoderModel,
    )
}


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    model_card: Mapping[str, Any] | None = None,
) -> None:
    """Save a model as the folder's current version. Files from previous versions are retained."""
    names = [
        path.rpartition("/")[2]
        for path in files.glob_paths(spark, files.join_path(folder, "*"))
    ]
    if names and not any(
        name == "metadata" or name.startswith(_VERSION_PREFIX) for name in names
    ):
        raise FileExistsError(f"{folder} holds something other than a model")
    version = _VERSION_PREFIX + uuid.uuid4().hex
    model.write().session(spark).save(files.join_path(folder, version))
    files.switch_pointer(
        spark, folder, {"version": version, "card": dict(model_card or {})}
    )


def load_model_card(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the current version's model card, or None if no save to the folder has completed."""
    return (files.read_pointer(spark, folder) or {}).get("card")


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model saved by ``save_model`` or MLlib. For a CrossValidatorModel, return its best model."""
    if pointer := files.read_pointer(spark, folder):
        folder = files.join_path(folder, pointer["version"])
    metadata_paths = files.glob_paths(
        spark, files.join_path(folder, "metadata", "part-*")
    )
    if not metadata_paths:
        raise FileNotFoundError(f"there is no model in {folder}")
    class_name = json.loads(
        "".join(files.read_text(spark, path) for path in metadata_paths)
    )["class"]
    model_cls = _MODEL_CLASSES.get(class_name.rpartition(".")[2])
    if model_cls is None:
        raise ValueError(
            f"{folder} holds a {class_name}; expected one of {', '.join(_MODEL_CLASSES)}"
        )
    return get_best_model(model_cls.read().session(spark).load(folder))


def get_best_model(model: Model) -> Model:
    """Return the best model of a CrossValidatorModel, or any other model unchanged."""
    return model.bestModel if isinstance(model, CrossValidatorModel) else model


def save_models(
    spark: SparkSession, models: Mapping[str, Model], get_folder: Callable[[str], str]
) -> None:
    """Save the named models concurrently, each to its own folder."""
    map_concurrently(
        spark,
        lambda name: save_model(spark, models[name], get_folder(name), {"model": name}),
        models,
    )


def load_models(
    spark: SparkSession, names: Sequence[str], get_folder: Callable[[str], str]
) -> dict[str, Model]:
    """Load the named models concurrently."""
    models = map_concurrently(
        spark, lambda name: load_model(spark, get_folder(name)), names
    )
    return dict(zip(names, models, strict=True))
