"""Counterfactual search for the smallest record changes that flip a tree ensemble's prediction.

New values must occur in the population, but the trees distinguish only a few equivalence classes:
the intervals between a column's split thresholds and the categories they test. One representative
per class is enough, so the search is exact and its cost per case depends only on the model.

A *case* is a row with a ``model_id``, a key and the attributes, with null for missing values.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.explain import edits
from evenhand.explain.edit_search import EditSearch
from evenhand.functions.features import EQUALS
from evenhand.functions.predictions import prediction
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import MISSING_TEXT, number_as_text
from evenhand.models.scoring import (
    Model,
    ModelSet,
    to_arrow_lists,
    inputs_of,
    split_by_model,
)
from evenhand.models.trees import TreeEnsemble
from evenhand.operators.lookup import Lookup
from evenhand.operators.ordering import top_k_per_group
from evenhand.operators.profiling import value_counts
from evenhand.runtime import run_concurrently, materialize, spread


class CounterfactualSearch:
    """Batch counterfactual search over edits to ``mutable_cols``."""

    def __init__(
        self,
        cases: DataFrame,
        population: DataFrame,
        models: ModelSet,
        mutable_cols: Sequence[str],
        key: str = "row_id",
    ) -> None:
        self._models = models
        self._changeable = list(mutable_cols)
        self._columns = cases.columns
        self._case = ["model_id", key]
        scored = models.score(cases).select(*cases.columns, F.expr("p1 AS old_p1"))
        self._cases, self._candidates = run_concurrently(
            cases.sparkSession,
            lambda: materialize(scored),
            lambda: Lookup.of(_get_candidate_values(population, models, mutable_cols)),
        )
        # Safe to collect: a model has at most one equivalence class per split plus one per column.
        candidate_rows = sorted(
            self._candidates.table.collect(), key=lambda row: row.edit_no
        )
        self._searches = cases.sparkSession.sparkContext.broadcast(
            {
                model_id: _build_edit_search(
                    model, [row for row in candidate_rows if row.model_id == model_id]
                )
                for model_id, model in models.models.items()
            }
        )

    def single_edits(self) -> DataFrame:
        """Return the best single edit that flips the prediction, per case and ``column_name``.

        Prefers the nearest number, or otherwise the most frequent value. Rows contain the edited
        record, ``old_text``, ``old_number``, ``text``, ``number``, ``old_p1`` and ``p1``.
        """
        flipped = self._made(self._flips(spread(self._cases, self._case), 1), 0)
        order_by = [F.expr("coalesce(abs(number - old_number), -n)"), "number", "text"]
        return top_k_per_group(
            flipped, [*self._case, "column_name"], order_by, 1, "choice"
        ).drop("choice")

    def single_edit_variants(self) -> DataFrame:
        """Return the variants of each case that a single edit can flip.

        ``variant_no`` 0 is the original record; edited variants follow in column name order.
        """
        case_window = Window.partitionBy(*self._case).orderBy("column_name")
        numbered_edits = self.single_edits().withColumn(
            "variant_no", F.row_number().over(case_window)
        )
        # Recover the original record by reverting the first edit.
        edit_struct = "struct(variant_no, text, number, p1)"
        revert_struct = "struct(0 AS variant_no, old_text AS text, old_number AS number, old_p1 AS p1)"
        variants = numbered_edits.select(
            *self._columns,
            "column_name",
            F.expr(
                f"inline(if(variant_no = 1, array({revert_struct}, {edit_struct}), array({edit_struct})))"
            ),
        )
        return edits.apply_edit(variants, self._changeable).withColumn(
            "prediction", prediction()
        )

    def nearest(self, max_edits: int = 3, top_k: int = 5) -> DataFrame:
        """Return each case at ``cf_rank`` 0 plus its nearest counterfactuals with the fewest edits.

        The edit count only increases for cases that fewer edits cannot flip, so every result is
        minimal. Distinct column sets rank ahead of alternative values for the same set.
        """
        unsolved = edits.init_edit_tracking(self._cases)
        output_cols = [*self._columns, "cf_rank", "changed_columns", "p1"]
        results = [
            unsolved.selectExpr("*", "0 AS cf_rank", "old_p1 AS p1").select(
                *output_cols
            )
        ]
        for n_edits in range(1, max_edits + 1):
            if n_edits > 1:
                unsolved = materialize(
                    unsolved.join(results[-1], self._case, "left_anti")
                )
                if unsolved.isEmpty():
                    break
            flipped = self._flipping_sets(spread(unsolved, self._case), n_edits)
            best = edits.select_diverse_top_k(
                flipped, self._case, ["distance", *self._changeable], top_k
            )
            results.append(materialize(best.select(*output_cols)))
        return reduce(DataFrame.unionByName, results).withColumns(
            {"n_edits": F.size("changed_columns"), "prediction": prediction()}
        )

    def _flips(self, cases: DataFrame, n_edits: int) -> DataFrame:
        """Return one row per case and set of ``edit_nos`` that flips it, with the new ``p1``."""
        searches = self._searches

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for model_id, batch in chain.from_iterable(map(split_by_model, batches)):
                search = searches.value[model_id]
                records = batch.drop_columns("_inputs")
                for row_indices, edit_nos, p1 in search.flips(
                    inputs_of(search.model, batch["_inputs"]), n_edits
                ):
                    new_cols = [to_arrow_lists(edit_nos.ravel(), n_edits), pa.array(p1)]
                    yield pa.record_batch(
                        [*records.take(row_indices).columns, *new_cols], schema.names
                    )

        schema = StructType(
            [*cases.schema, *StructType.fromDDL("edit_nos array<long>, p1 double")]
        )
        return cases.withColumn("_inputs", self._models.inputs()).mapInArrow(
            search_partition, schema
        )

    def _flipping_sets(self, cases: DataFrame, n_edits: int) -> DataFrame:
        """Return the rows from ``_flips`` with all their edits applied and recorded."""
        df = self._flips(cases, n_edits)
        for edit_idx in range(n_edits):
            df = edits.record_edit(self._made(df, edit_idx)).select(*df.columns)
        return df

    def _made(self, flipped: DataFrame, edit_idx: int) -> DataFrame:
        """Apply the edit at ``edit_idx`` in each row's ``edit_nos``.

        Numeric values are clamped to the target class's range; nulls take the class's mode.
        """
        with_edit_no = flipped.withColumn("edit_no", F.col("edit_nos")[edit_idx])
        df = self._candidates.join(with_edit_no, ["model_id", "edit_no"])
        number_sql = "if(old_number IS NULL, number, least(greatest(old_number, lowest), highest))"
        df = edits.with_old_value(df, self._changeable).withColumn(
            "number", F.expr(number_sql)
        )
        return edits.apply_edit(df, self._changeable)


def _build_edit_search(model: TreeEnsemble, candidates: list[Row]) -> EditSearch:
    raw_inputs = np.array([row.inputs for row in candidates]).reshape(
        -1, len(model.encoder.slots)
    )
    return EditSearch(
        model,
        [row.column_name for row in candidates],
        model.encoder.inputs_of(raw_inputs),
    )


def _get_candidate_values(
    population: DataFrame, models: ModelSet, columns: Sequence[str]
) -> DataFrame:
    """Return the minimum, maximum and mode for each model and equivalence class."""
    dtypes = dict(population.dtypes)
    required_cols = (*models.source_columns, *columns)
    null_cols = {
        name: F.expr(f"CAST(NULL AS {dtypes[name]})") for name in required_cols
    }
    single_value_rows = edits.apply_edit(
        value_counts(population, columns).withColumns(null_cols), columns
    )
    signature = models.apply(
        lambda model, inputs: pa.array(model.signatures(inputs)), "binary"
    )
    model_window = Window.partitionBy("model_id").orderBy("column_name", "signature")
    column_window = Window.partitionBy("model_id", "column_name")
    return (
        models.for_each_model(single_value_rows)
        .withColumns({"signature": signature, "inputs": models.inputs()})
        .groupBy("model_id", "column_name", "signature")
        .agg(
            F.expr("min(number) AS lowest"),
            F.expr("max(number) AS highest"),
            F.expr("min(struct(-n, text, number, n, inputs)) AS commonest"),
            F.expr("sum(n) AS n_class"),
        )
        .select(
            "model_id",
            (F.row_number().over(model_window) - 1).alias("edit_no"),
            "column_name",
            "lowest",
            "highest",
            "commonest.text",
            "commonest.number",
            "commonest.n",
            "commonest.inputs",
            (
                F.max("highest").over(column_window)
                - F.min("lowest").over(column_window)
            ).alias("extent"),
            (F.col("commonest.n") / F.sum("n_class").over(column_window)).alias(
                "share"
            ),
        )
    )


def diff_variants(
    variants: DataFrame, case_keys: Sequence[str], key: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per variant and column, with the ``cell`` as text and a ``changed`` flag.

    Variants of a case are numbered by ``variant_no``; 0 is the original record.
    """
    dtypes = dict(variants.dtypes)
    cells = stack_rows(
        {
            "column_name": name,
            "cell": F.col(name) if dtypes[name] == "string" else number_as_text(name),
        }
        for name in columns
    )
    key_str = F.col(key).cast("string")
    name = F.when(F.expr("variant_no = 0"), key_str).otherwise(
        F.format_string("CF[%d] for %s", F.expr("variant_no - 1"), key_str)
    )
    original = F.first("cell").over(
        Window.partitionBy(*case_keys, "column_name").orderBy("variant_no")
    )
    return variants.select(
        *case_keys, "variant_no", name.alias("variant_name"), cells
    ).withColumn("changed", ~F.equal_null("cell", original))


def compute_recourse(
    records: DataFrame,
    models: ModelSet,
    columns: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count the denied records that a single category change would flip, per model and group."""
    n_options = models.apply(partial(_count_recourse_options, columns=columns), "int")
    return (
        models.for_each_model(spread(records))
        .withColumn("n_options", n_options)
        .filter(F.isnotnull("n_options"))
        .groupBy("model_id", *group_cols)
        .agg(
            F.expr("count(*) AS n_denied"),
            F.expr("count_if(n_options > 0) AS n_with_recourse"),
            F.expr("count_if(n_options > 0) / count(*) AS recourse_share"),
            F.expr("avg(n_options) AS mean_options"),
        )
    )


def _count_recourse_options(
    model: Model, inputs: np.ndarray, columns: Sequence[str]
) -> pa.Array:
    """Count the category changes that would flip each denied row; approved rows get null."""

    def is_approved(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-model.margins(rows))) > 0.5

    approved = is_approved(inputs)
    denied_inputs = inputs[~approved]
    n_options = np.zeros(len(inputs), np.int32)
    for (slot_no, level), n_categories in _count_categories_by_level(
        model, columns
    ).items():
        edited = denied_inputs.copy(order="F")
        edited[:, slot_no] = level
        n_options[~approved] += n_categories * is_approved(edited)
    return pa.array(n_options, mask=approved)


def _count_categories_by_level(model: Model, columns: Sequence[str]) -> Counter:
    """Count categories by slot and level. Categories that no tree splits on share level 0."""
    encoder, counts = model.encoder, Counter()
    for feature, slot_no, level in zip(
        encoder.features, encoder.slot_of, encoder.level_of
    ):
        if feature.kind == EQUALS and feature.source_column in columns:
            is_unused = (
                isinstance(model, TreeEnsemble)
                and level not in model.bins.tops[slot_no]
            )
            is_missing = feature.category in (None, MISSING_TEXT)
            counts[slot_no, 0 if is_unused or is_missing else level] += 1
    return counts
