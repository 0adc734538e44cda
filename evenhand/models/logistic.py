"""Class-balanced, ridge-penalized logistic regression.

Newton's method converges in about seven passes over the data, whereas L-BFGS needs over a hundred
when there are rare categories. The Hessian grows quadratically with the number of features, so wide
models fall back to MLlib.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.randomness import DEFAULT_SEED
from evenhand.models import sharding
from evenhand.models.encoder import Encoder
from evenhand.models.scoring import ModelSet
from evenhand.operators.splits import balanced_weight, class_sizes

MAX_NEWTON_FEATURES = 1024
_CHUNK_ROWS = 4096
_SPARSE_ROWS = 128
_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with one coefficient per feature and its final objective value."""

    encoder: Encoder
    coefficients: np.ndarray
    intercept: float
    objective: float

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self.encoder.weighted_sums(inputs, self.coefficients[:, None])[:, 0]
            + self.intercept
        )


def fit_logistic(
    rows: DataFrame, encoder: Encoder, label: str, penalty: float, key: str = "row_id"
) -> LogisticModel | None:
    """Minimize the class-balanced mean log loss plus ``penalty`` times the squared coefficients.

    Features are not rescaled and the intercept is not penalized. Returns None if either class is
    missing, because the objective then has no minimum.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive, as a column's indicators add up to one"
        )
    class_counts = class_sizes(rows, label)
    if not all(class_counts):
        return None
    weight = balanced_weight(label, class_counts) / sum(class_counts)
    weighted_df = rows.filter(F.isnotnull(label)).withColumn("_weight", weight)
    if len(encoder.features) > MAX_NEWTON_FEATURES:
        return _fit_with_mllib(weighted_df, encoder, label, penalty)

    extra_cols = [label, "_weight"]
    shards = sharding.keep(
        sharding.as_shards(
            weighted_df, key, encoder, extra_cols, sum(class_counts), DEFAULT_SEED
        )
    )
    try:
        return _fit_with_newton(shards, encoder, penalty)
    finally:
        shards.unpersist()


def _fit_with_newton(shards: RDD, encoder: Encoder, penalty: float) -> LogisticModel:
    def compute_derivatives(params: np.ndarray, shard: tuple[np.ndarray, ...]) -> list:
        """Return a shard's weighted log loss, gradient and Hessian. The intercept comes last."""
        loss, gradient, hessian = 0.0, 0.0, 0.0
        for start in range(0, len(shard[0]), _CHUNK_ROWS):
            inputs, label, weight = (
                array[start : start + _CHUNK_ROWS] for array in shard
            )
            features = np.column_stack(
                [encoder.expand(inputs, slice(None)), np.ones(len(label))]
            )
            margin = features @ params
            p1 = sharding.sigmoid(margin)
            loss += weight @ (np.logaddexp(0, margin) - label * margin)
            gradient += (weight * (p1 - label)) @ features
            features *= np.sqrt(weight * p1 * (1 - p1))[:, None]
            hessian += features.T @ features
        return [loss, gradient, hessian]

    penalties = np.append(np.full(len(encoder.features), penalty), 0)
    best_params = np.zeros_like(penalties)
    step = np.zeros_like(penalties)
    best_objective = np.inf
    while True:
        candidate = best_params - step
        loss, gradient, hessian = sharding.total(
            shards, partial(map, partial(compute_derivatives, candidate))
        )
        objective = loss + penalties @ candidate**2
        if objective > best_objective + _TOLERANCE:
            step /= 2
            continue
        best_params, best_objective, gradient = (
            candidate,
            objective,
            gradient + 2 * penalties * candidate,
        )
        step = np.linalg.solve(hessian + np.diag(2 * penalties), gradient)
        if not gradient @ step > _TOLERANCE:
            return LogisticModel(
                encoder, best_params[:-1], float(best_params[-1]), float(best_objective)
            )


def _to_sparse_rows(model: LogisticModel, inputs: np.ndarray) -> pa.Array:
    """Return each row's non-zero features, sorted by feature index."""
    chunks = []
    for start in range(0, len(inputs), _SPARSE_ROWS):
        batch = inputs[start : start + _SPARSE_ROWS]
        feature_indices = model.encoder.present_in(batch)
        values = model.encoder.expand(batch, feature_indices)
        row_indices, col_indices = np.nonzero(values)
        fields = [feature_indices[col_indices], values[row_indices, col_indices]]
        entries = pa.StructArray.from_arrays(fields, ["feature_no", "value"])
        chunks.append(
            pa.ListArray.from_arrays(
                np.searchsorted(row_indices, range(len(batch) + 1)), entries
            )
        )
    return pa.concat_arrays(chunks)


def _fit_with_mllib(
    rows: DataFrame, encoder: Encoder, label: str, penalty: float
) -> LogisticModel:
    # Parsing the serialized form is the only way to build a sparse vector without a Python UDF.
    vector_json_sql = f"""to_json(named_struct('type', 0, 'size', {len(encoder.features)},
                                     'indices', entries.feature_no, 'values', entries.value))"""
    vector = F.from_json(
        F.expr(f"""'{{"vector":' || {vector_json_sql} || '}}'"""),
        StructType().add("vector", VectorUDT()),
    )
    unfitted_model = LogisticModel(
        encoder, np.zeros(len(encoder.features)), 0.0, np.inf
    )
    entries = ModelSet(rows.sparkSession, {0: unfitted_model}, chosen_by="0").apply(
        _to_sparse_rows, "array<struct<feature_no bigint, value double>>"
    )
    train_df = rows.withColumn("entries", entries).select(
        vector["vector"].alias("features"), F.col(label).alias("label"), "_weight"
    )
    mllib_model = LogisticRegression(
        weightCol="_weight",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-10,
        maxIter=5000,
    ).fit(train_df)
    objective = mllib_model.summary.objectiveHistory[-1]
    return LogisticModel(
        encoder, mllib_model.coefficients.toArray(), mllib_model.intercept, objective
    )
