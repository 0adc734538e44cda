"""Apply fitted models to DataFrames: Spark encodes the rows and NumPy scores them in batches."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.values import literal, quoted
from evenhand.models.encoder import Encoder
from evenhand.runtime import ship_library, create_small_dataframe


class Model(Protocol):
    """A fitted classifier: a tree ensemble, neural network or logistic model."""

    encoder: Encoder

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row of encoded inputs."""


class Edit(NamedTuple):
    """A counterfactual edit that sets ``column`` to ``value``, a SQL expression on the row."""

    column: str
    value: str


class Scorer(Protocol):
    """The interface that model-agnostic explainers use to query one or more classifiers."""

    def for_each_model(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per model, adding ``model_id``."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p1`` to rows that have a ``model_id`` and raw attributes."""

    def score_edits(self, df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
        """Score each edit independently, returning one row per input row and ``edit_no``.

        Takes the same input as :meth:`score`. Adds the edited ``p1`` and the baseline ``own_p1``.
        """


@dataclass(frozen=True)
class BlackBoxScorer:
    """A scorer that wraps any function adding ``p1`` to rows, such as an MLlib pipeline or SQL."""

    score: Callable[[DataFrame], DataFrame]
    model_id: int = 0

    def for_each_model(self, df: DataFrame) -> DataFrame:
        return replicate_per_model(df, [self.model_id])

    def score_edits(self, df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
        edit_exprs = {edit.column: quoted(edit.column) for edit in edits}
        for edit_idx, (column, value) in enumerate(edits):
            edit_exprs[column] = (
                f"if(edit_no = {edit_idx}, {value}, {edit_exprs[column]})"
            )
        exploded_df = self.score(df).select(
            *df.columns,
            F.struct(*df.columns).alias("_unedited"),
            F.expr("p1 AS own_p1"),
            F.expr(f"explode(sequence(0, {len(edits) - 1})) AS edit_no"),
        )
        scored_df = self.score(
            exploded_df.withColumns(
                {name: F.expr(sql) for name, sql in edit_exprs.items()}
            )
        )
        return scored_df.select("_unedited.*", "own_p1", "edit_no", "p1")


class ModelSet:
    """A scorer backed by broadcast models. The ``chosen_by`` expression selects each row's model."""

    def __init__(
        self,
        spark: SparkSession,
        models: Mapping[int, Model],
        chosen_by: str = "model_id",
    ) -> None:
        if not models:
            raise ValueError("There is no model to score with")
        ship_library(spark)
        self.models = dict(models)
        features = [
            feature for model in models.values() for feature in model.encoder.features
        ]
        self.source_columns = sorted({feature.source_column for feature in features})
        self._spark = spark
        self._chosen_by = chosen_by
        self._shared = spark.sparkContext.broadcast(self.models)

    def for_each_model(self, df: DataFrame) -> DataFrame:
        return replicate_per_model(df, self.models)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p1`` and its log-odds, ``margin``."""
        return df.withColumn("margin", self.margin()).withColumn(
            "p1", _sigmoid(F.col("margin"))
        )

    def score_edits(self, df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
        probabilities = self.edited_p1(dict.fromkeys(self.models, edits))
        return df.withColumn("_p1s", probabilities).selectExpr(
            "* EXCEPT (_p1s)",
            "_p1s[0] AS own_p1",
            f"posexplode(slice(_p1s, 2, {len(edits)})) AS (edit_no, p1)",
        )

    def margin(self) -> Column:
        """Return the log-odds of class 1 predicted by each row's model."""
        return self.apply(
            lambda model, inputs: pa.array(model.margins(inputs)), "double"
        )

    def edited_p1(self, edits: Mapping[int, Sequence[Edit]]) -> Column:
        """Return an array of the row's baseline p1 followed by its p1 for each of its model's edits.

        Edits are applied independently. Each row is sent to Python once, with only the slots that
        each edit changes appended.
        """
        edited_slots, inputs_sql = {}, {}
        for id_, model in self.models.items():
            encoder = model.encoder
            edited_slots[id_] = [encoder.slots_of(edit.column) for edit in edits[id_]]
            pairs = zip(edits[id_], edited_slots[id_])
            slot_exprs = (
                encoder.slots[i].sql(edit.value) for edit, slots in pairs for i in slots
            )
            inputs_sql[id_] = encoder.inputs_sql(*slot_exprs)

        def score_batch(model_id: int, model: Model, values: np.ndarray) -> pa.Array:
            offset = len(model.encoder.slots)
            inputs = np.array(values[:, :offset], order="F")
            margins = [model.margins(inputs)]
            for slots in edited_slots[model_id]:
                for col_idx, slot_idx in enumerate(slots, offset):
                    inputs[:, slot_idx] = model.encoder.slots[slot_idx].values_of(
                        values[:, col_idx]
                    )
                margins.append(model.margins(inputs))
                inputs[:, slots] = values[:, slots]
                offset += len(slots)
            return to_arrow_lists(
                1 / (1 + np.exp(-np.column_stack(margins).ravel())), len(margins)
            )

        return self._run(
            score_batch,
            "array<double>",
            select_by_model_id(inputs_sql, self._chosen_by),
        )

    def apply(
        self, kernel: Callable[[Model, np.ndarray], pa.Array], return_type: str
    ) -> Column:
        """Compute a column by calling ``kernel`` with each model and its input matrix."""
        return self._run(
            lambda _, model, inputs: kernel(model, inputs), return_type, self.inputs()
        )

    def inputs(self) -> Column:
        """Return the encoded input array for each row's model."""
        return self.choose(lambda model: model.encoder.inputs_sql())

    def choose(self, build_sql: Callable[[Model], str]) -> Column:
        """Build a SQL expression per model and select the one for each row's model."""
        expressions = {id_: build_sql(model) for id_, model in self.models.items()}
        return select_by_model_id(expressions, self._chosen_by)

    def feature_names(self) -> DataFrame:
        """Return the ``feature`` name for each ``model_id`` and ``feature_no``."""
        rows = (
            (id_, *feature)
            for id_, model in self.models.items()
            for feature in enumerate(model.encoder.names)
        )
        return create_small_dataframe(
            self._spark, rows, "model_id bigint, feature_no int, feature string"
        )

    def _run(
        self, kernel: Callable[..., pa.Array], return_type: str, values: Column
    ) -> Column:
        broadcast_models = self._shared

        @F.arrow_udf(return_type)
        def apply_models(model_ids: pa.Array, arrays: pa.Array) -> pa.Array:
            ids = model_ids.to_numpy()
            indices_by_model = {
                id_: np.flatnonzero(ids == id_) for id_ in np.unique(ids).tolist()
            }
            results = [
                kernel(
                    id_,
                    broadcast_models.value[id_],
                    inputs_of(broadcast_models.value[id_], arrays.take(indices)),
                )
                for id_, indices in indices_by_model.items()
            ]
            return pa.concat_arrays(results).take(
                np.concatenate(list(indices_by_model.values())).argsort()
            )

        # The UDF is deterministic; the flag only stops Spark from re-evaluating it in filters.
        return apply_models.asNondeterministic()(F.expr(self._chosen_by), values)


def predict_p1(spark: SparkSession, model: Model) -> Column:
    """Return a single model's probability of class 1. Rows must contain its source columns."""
    return _sigmoid(ModelSet(spark, {0: model}, chosen_by="0").margin())


def replicate_per_model(df: DataFrame, model_ids: Iterable[int]) -> DataFrame:
    """Replicate each row once per model ID, adding ``model_id``."""
    ids_sql = f"CAST({literal(list(model_ids))} AS array<bigint>)"
    return df.withColumn("model_id", F.expr(f"explode({ids_sql})"))


def select_by_model_id(
    expressions: Mapping[int, str], chosen_by: str = "model_id"
) -> Column:
    """Select the SQL expression matching each row's model ID, or null if there is none."""
    cases = " ".join(
        f"WHEN {model_id} THEN {sql}" for model_id, sql in expressions.items()
    )
    return F.expr(f"CASE {chosen_by} {cases} END")


def split_by_model(table: pa.Table) -> Iterable[tuple[int, pa.Table]]:
    """Group an Arrow table by ``model_id``, yielding each ID with its rows."""
    ids = table["model_id"].to_numpy()
    return ((id_, table.filter(ids == id_)) for id_ in np.unique(ids).tolist())


def inputs_of(model: Model, arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert :meth:`ModelSet.inputs` values to the model's input matrix."""
    return model.encoder.inputs_of(to_matrix(arrays))


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(arrays).to_numpy().reshape(len(arrays), -1)


def to_arrow_lists(values: np.ndarray | pa.Array, length: int) -> pa.Array:
    """Split a flat array into Arrow lists of the given length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
