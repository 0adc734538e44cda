"""Model-agnostic beam search for counterfactuals, using only predicted probabilities.

The search first tries every single edit: each observed category and a grid of observed numeric
values. If none flips a record's prediction, the edits closest to the decision boundary are each
extended with every further edit, and so on. Edits are applied and scored in the task that holds
the record, so they only need to be joined to the lookup table of candidate edits.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.explain import edits
from evenhand.functions.predictions import prediction
from evenhand.functions.values import literal, quoted
from evenhand.models.encoder import get_max_features
from evenhand.models.scoring import Edit, Scorer
from evenhand.operators.lookup import Lookup
from evenhand.operators.ordering import with_row_number
from evenhand.operators.profiling import value_counts
from evenhand.runtime import collect_at_most, materialize, spread

_EDITS_PER_SCAN = 100


def beam_search_counterfactuals(
    records: DataFrame,
    population: DataFrame,
    scorer: Scorer,
    mutable_cols: Sequence[str],
    key: str = "row_id",
    max_edits: int = 3,
    top_k: int = 5,
    grid_steps: int = 20,
) -> DataFrame:
    """Return each record at ``cf_rank`` 0 plus up to ``top_k`` counterfactuals, per model.

    Counterfactuals use the fewest edits for which the search found a flip, and reverting any one
    edit restores the original prediction. New values come from ``population``. ``top_k`` is also
    the beam width.
    """
    case_keys = ["model_id", key]
    columns = ["model_id", *records.columns]
    candidates = Lookup.of(_candidates(population, mutable_cols, grid_steps))
    candidate_rows = collect_at_most(
        candidates.table, get_max_features(records.sparkSession), "values to try"
    )
    all_edits = [
        Edit(row.column_name, literal(row.number if row.text is None else row.text))
        for row in sorted(candidate_rows, key=lambda row: row.edit_no)
    ]
    scored = scorer.score(scorer.for_each_model(records))
    original = F.struct(*mutable_cols).alias("original")
    beam = materialize(
        edits.init_edit_tracking(
            scored.select(*columns, original, F.expr("p1 AS old_p1"))
        )
    )

    output_cols = [*columns, "cf_rank", "changed_columns", "p1"]
    sort_cols = ["distance", *mutable_cols]
    results = [
        beam.selectExpr("*", "0 AS cf_rank", "old_p1 AS p1").select(*output_cols)
    ]
    for n_edits in range(1, max_edits + 1):
        if not all_edits or beam.isEmpty():
            break
        expanded = _expand_beam(
            spread(beam, case_keys), scorer, all_edits, candidates, mutable_cols
        )
        cost = F.expr("if(flips, distance, if(old_p1 > 0.5, p1, -p1))")
        best = edits.select_diverse_top_k(
            expanded, [*case_keys, "flips"], [cost, *mutable_cols], top_k
        )
        # Deduplicate, since the same edits may have been applied in different orders.
        deduplicated = materialize(
            best.groupBy(
                *columns, "original", "old_p1", "changed_columns", "flips"
            ).agg(F.min("distance").alias("distance"), F.min("p1").alias("p1"))
        )
        flipped = deduplicated.filter("flips")
        minimal = (
            _filter_minimal_counterfactuals(flipped, scorer, mutable_cols)
            if n_edits > 2
            else flipped
        )
        results.append(
            edits.select_diverse_top_k(minimal, case_keys, sort_cols, top_k).select(
                *output_cols
            )
        )
        if n_edits < max_edits:
            beam = materialize(
                deduplicated.join(flipped, case_keys, "left_anti").select(*beam.columns)
            )
    return reduce(DataFrame.unionByName, results).withColumns(
        {"n_edits": F.size("changed_columns"), "prediction": prediction()}
    )


def _candidates(
    population: DataFrame, columns: Sequence[str], grid_steps: int
) -> DataFrame:
    """Return all categories and a min-to-max grid of distinct numbers evenly spaced by rank."""
    counts = value_counts(population, columns)
    ranked = with_row_number(counts, ["column_name"], ["text", "number"], "rank")
    column_stats = ranked.groupBy("column_name").agg(
        F.expr("max(number) - min(number) AS extent"),
        F.expr("sum(n) AS n_present"),
        F.expr("greatest(max(rank), 1) AS last_rank"),
    )
    on_grid = (
        f"rank * {grid_steps} DIV last_rank > (rank - 1) * {grid_steps} DIV last_rank"
    )
    candidates = (
        ranked.join(F.broadcast(column_stats), "column_name")
        .filter(f"text IS NOT NULL OR rank = 0 OR {on_grid}")
        .selectExpr("column_name", "text", "number", "extent", "n / n_present AS share")
    )
    return with_row_number(candidates, [], ["column_name", "text", "number"], "edit_no")


def _expand_beam(
    beam: DataFrame,
    scorer: Scorer,
    all_edits: Sequence[Edit],
    candidates: Lookup,
    mutable_cols: Sequence[str],
) -> DataFrame:
    """Expand each row with every edit to a column it has not yet changed, scored as ``p1``."""
    scored_batches = (
        scorer.score_edits(beam, all_edits[start : start + _EDITS_PER_SCAN]).select(
            *beam.columns, "p1", (F.col("edit_no") + start).alias("edit_no")
        )
        for start in range(0, len(all_edits), _EDITS_PER_SCAN)
    )
    joined = candidates.join(reduce(DataFrame.union, scored_batches), ["edit_no"])
    new_edits = edits.with_old_value(joined, mutable_cols).filter(
        f"{edits.VALUE_CHANGED} AND NOT array_contains(changed_columns, column_name)"
    )
    edited = edits.record_edit(edits.apply_edit(new_edits, mutable_cols))
    return edited.select(
        *beam.columns, "p1", F.expr(f"{edits.PREDICTION_FLIPPED} AS flips")
    )


def _filter_minimal_counterfactuals(
    flipped: DataFrame, scorer: Scorer, mutable_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose prediction no longer flips when any one of their edits is reverted."""
    revert_edits = [Edit(name, f"original.{quoted(name)}") for name in mutable_cols]
    df = flipped.withColumnRenamed("p1", "edited_p1")
    return (
        scorer.score_edits(df, revert_edits)
        .filter(f"array_contains(changed_columns, {literal(mutable_cols)}[edit_no])")
        .groupBy(*df.columns)
        .agg(F.expr(f"some({edits.PREDICTION_FLIPPED}) AS has_idle_edit"))
        .filter("NOT has_idle_edit")
        .withColumnRenamed("edited_p1", "p1")
    )
