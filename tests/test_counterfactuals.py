"""Test counterfactual search against a brute-force search over all observed values."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from evenhand import census
from evenhand.explain.beam_counterfactuals import beam_search_counterfactuals
from evenhand.explain.edit_search import EditSearch
from evenhand.models.scoring import BlackBoxScorer
from evenhand.models.trees import Forest
from evenhand.sources.stored_models import load_stored_models
from evenhand.sources.tables import read_table


def encode_rows(model, df) -> np.ndarray:
    raw_inputs = [
        values for (values,) in df.selectExpr(model.encoder.inputs_sql()).collect()
    ]
    return model.encoder.inputs_of(np.array(raw_inputs))


def test_bounds_prune_most_candidates_without_missing_flips(
    spark, small_tables, monkeypatch
):
    model = min(load_stored_models(spark, small_tables).models.items())[1]
    inputs = encode_rows(model, read_table(spark, small_tables, "census_records"))
    edits = [
        (name, slot, row)
        for name in sorted(census.MUTABLE_ATTRIBUTES)
        for slot in model.encoder.slots_of(name)
        for row in np.unique(model.bins.of(inputs)[slot], return_index=True)[1]
    ]
    names, slots, rows = map(np.array, zip(*edits))
    search = EditSearch(model, names, inputs[rows])
    inputs_by_confidence = (
        inputs[[i]] for i in np.argsort(-np.abs(model.margins(inputs)))
    )
    instance = next(
        x
        for x in inputs_by_confidence
        if not any(search.flips(x, 2)) and any(search.flips(x, 3))
    )

    triples = np.array(list(combinations(range(len(edits)), 3)))
    triples = triples[np.diff(slots[triples]).all(axis=1)]
    candidates = np.repeat(instance, len(triples), axis=0)
    np.put_along_axis(candidates, slots[triples], inputs[rows, slots][triples], axis=1)
    expected = triples[(model.margins(candidates) > 0) != (model.margins(instance) > 0)]

    original_margins, batch_sizes = Forest.margins, []
    monkeypatch.setattr(
        Forest,
        "margins",
        lambda forest, bins: batch_sizes.append(len(bins.T))
        or original_margins(forest, bins),
    )
    actual = np.concatenate(
        [edit_indices for _, edit_indices, _ in search.flips(instance, 3)]
    )
    assert sorted(actual.tolist()) == expected.tolist() and 5 * sum(batch_sizes) < len(
        triples
    )


@pytest.mark.parametrize("edits_needed", [1, 2, 3, 4])
def test_beam_search_supports_black_box_classifier(spark, edits_needed):
    rows = [(0, 0.0, 0.0, "x", None, "f"), (1, 5.0, 9.0, *"yzm"), (2, 9.0, 5.0, *"yzm")]
    records_df = spark.createDataFrame(rows, ["row_id", "a", "b", "c", "d", "sex"])
    score_sql = (
        "int(a > 1) + int(b > 1) + int(c = 'y') + int(d <=> 'z') + 9 * int(sex = 'm')"
    )
    p1 = F.expr(f"0.505D + ({score_sql} - {edits_needed}) / 99")
    scorer = BlackBoxScorer(lambda df: df.withColumn("p1", p1))
    result_df = beam_search_counterfactuals(
        records_df.filter("row_id = 0"), records_df, scorer, list("abcd")
    )
    original, *counterfactuals = result_df.orderBy("cf_rank").collect()
    assert original[1:7] == rows[0] and len(
        {row[1:7] for row in counterfactuals}
    ) == len(counterfactuals)
    assert bool(counterfactuals) == (edits_needed <= 3)
    for rank, row in enumerate(counterfactuals, start=1):
        assert row.changed_columns == [
            name for name in "abcd" if row[name] != original[name]
        ]
        assert (row.cf_rank, row.n_edits, row.prediction, row.sex) == (
            rank,
            edits_needed,
            1,
            "f",
        )
