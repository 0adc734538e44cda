"""Test that narration checks and recourse do not inline a model's vocabulary in query plans."""

from evenhand.explain.counterfactuals import compute_recourse
from evenhand.explain.narration import check_claims
from evenhand.functions.features import EQUALS
from evenhand.models.encoder import Encoder, Feature
from evenhand.models.scoring import ModelSet
from evenhand.models.trees import Node, TreeEnsemble
from evenhand.runtime import create_small_dataframe
from tests.comparing import get_executed_plan

N_JOBS = 20_000


def test_recourse_counts_categories_unused_in_tree_splits(spark):
    encoder = Encoder(
        Feature(f"job_{i}", "job", EQUALS, f"job {i}") for i in range(N_JOBS)
    )
    trees = [
        Node(feature_no, 0.5, Node(value=1.0), Node(value=-2.0))
        for feature_no in (7, 8)
    ]
    models = ModelSet(spark, {1: TreeEnsemble(encoder, trees)})
    records = create_small_dataframe(
        spark, zip(["job 7", "job 7", "job 8", "job 9", None]), "job string"
    )
    result_df = compute_recourse(records, models, ["job"], ["job"])
    assert "job 12345" not in get_executed_plan(result_df)
    assert sorted(result_df.collect()) == [
        (1, "job 7", 2, 2, 1.0, N_JOBS - 2),
        (1, "job 8", 1, 1, 1.0, N_JOBS - 2),
    ]


def test_claims_are_joined_to_features_by_model_id(spark, either_size):
    features = spark.range(N_JOBS).selectExpr(
        "1L AS model_id", "concat('job_', id) AS feature"
    )
    # These narrations are synthetic test data.
    text = (
        "- job_19999: 0.5 contribution\n- age: 1 contribution\n- age: -2 contribution"
    )
    rows = [(1, 1, text), (2, 2, text), (3, 1, "No figures.")]
    narrations = create_small_dataframe(
        spark, rows, "response_id bigint, model_id bigint, explanation string"
    )
    result_df = check_claims(narrations, features)
    assert "job_12345" not in get_executed_plan(result_df)
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 2, ["age"], True),
        (2, 2, 3, 3, ["age", "job_19999"], True),
        (3, 1, 0, 0, [], False),
    ]
