"""JSON serialization of linkage models, so that fitted models can be inspected, edited and reused in later runs."""

import json
from dataclasses import asdict, fields, is_dataclass

from pyspark.sql import SparkSession

from afterclick.models import CostModel, LinkModel, ProbabilisticModel
from afterclick.sources import files

MODEL_CLASSES = {
    model_class.name: model_class for model_class in (CostModel, ProbabilisticModel)
}


def model_to_dict(model: LinkModel) -> dict:
    return {"kind": model.name, **asdict(model)}


def model_from_dict(model_dict: dict) -> LinkModel:
    """Deserialize a model of the given `kind`. Omitted parameters use their defaults."""
    params = dict(model_dict)
    model_class = MODEL_CLASSES.get(params.pop("kind", None))
    if model_class is None:
        raise ValueError(f"a model's kind must be one of {sorted(MODEL_CLASSES)}")
    nested_types = {
        field.name: field.type
        for field in fields(model_class)
        if is_dataclass(field.type)
    }
    return model_class(
        **{
            name: nested_types[name](**value) if name in nested_types else value
            for name, value in params.items()
        }
    )


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next model version. Older versions are retained for runs that still use them."""
    return f"{folder}/{len(files.list_names(spark, folder)) + 1:06d}"


def latest_version_path(spark: SparkSession, folder: str) -> str:
    versions = files.list_names(spark, folder)
    if not versions:
        raise FileNotFoundError(f"there is no model in {folder}")
    return f"{folder}/{versions[-1]}"


def save_model(spark: SparkSession, model: LinkModel, folder: str) -> str:
    """Save the model as a new version in `folder` and return the file path."""
    path = f"{next_version_path(spark, folder)}.json"
    files.create_text(spark, path, json.dumps(model_to_dict(model), indent=2))
    return path


def load_model(spark: SparkSession, path: str) -> LinkModel:
    """Load a model from a `.json` file, or the latest version from a model directory."""
    model_path = path if path.endswith(".json") else latest_version_path(spark, path)
    return model_from_dict(json.loads(files.read_text(spark, model_path)))
