"""Persistence for fitted classifiers, so that later batches are scored exactly like the first.

A model is stored as one row of JSON in a versioned Parquet table. Loading executes no stored code.
"""

import base64
import io
import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from evenhand.llm.language import LanguageModel
from evenhand.llm.personal_data import SpanClassifier
from evenhand.llm.quality import QualityModel
from evenhand.runtime import create_small_dataframe
from evenhand.sources.outputs import Outputs

Model = LanguageModel | QualityModel | SpanClassifier

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (LanguageModel, QualityModel, SpanClassifier)
}


def save_model(spark: SparkSession, model: Model, folder: str, name: str) -> None:
    """Save a model as the latest version of ``name``, retaining earlier versions."""
    row = type(model).__name__, json.dumps(asdict(model), default=_as_json)
    Outputs(spark, folder).write(
        name, create_small_dataframe(spark, [row], "kind string, parameters string")
    )


def load_model(spark: SparkSession, folder: str, name: str) -> Model:
    """Load the latest version of a saved model. It reproduces the original scores bit for bit."""
    class_name, parameters = Outputs(spark, folder).read(name).first()
    return _MODEL_CLASSES[class_name](**json.loads(parameters, object_hook=_from_json))


def _as_json(value: bytes | np.ndarray) -> dict[str, str]:
    if isinstance(value, bytes):
        return {"$bytes": base64.b64encode(value).decode()}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"$array": base64.b64encode(buffer.getvalue()).decode()}


def _from_json(fields: dict) -> bytes | np.ndarray | dict:
    if "$bytes" in fields:
        return base64.b64decode(fields["$bytes"])
    if "$array" in fields:
        return np.load(
            io.BytesIO(base64.b64decode(fields["$array"])), allow_pickle=False
        )
    return fields
