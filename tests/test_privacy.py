"""Tests for randomized response: flip rates, determinism and estimation of true frequencies."""

import math
from itertools import product

import numpy as np
import pytest
from pytest import approx

from evenhand import census
from evenhand.operators.denoising import estimate_true_counts
from evenhand.operators.noise import (
    SECRET_CONF_KEY,
    SECRET_ENV_VAR,
    RandomizedResponse,
    epsilon,
)
from evenhand.plans import cleaning, privacy, scoring
from evenhand.plans.private_reports import estimate_true_shares
from evenhand.sources.outputs import Outputs
from tests.comparing import assert_binomial, collect_by_key, get_executed_plan, setting


@pytest.mark.parametrize(
    ("keep", "expected"), [(1.0, [0, 1, 1, None]), (0.0, [1, 0, 0, None])]
)
def test_keep_probability_one_preserves_bits_and_zero_flips_them(spark, keep, expected):
    df = spark.createDataFrame(list(enumerate([0, 1, -7, None])), "row_id long, x int")
    reports_df = df.select(RandomizedResponse("any").bit("x", keep))
    assert [row[0] for row in reports_df.collect()] == expected


def test_noise_depends_on_secret_but_not_partitioning(spark):
    input_df = spark.range(500).selectExpr("id AS row_id", "1 AS x")

    def privatize(secret: str, df) -> set:
        return set(RandomizedResponse(secret).privatize_bits(df, ["x"], 0.75).collect())

    assert (
        privatize("one", input_df)
        == privatize("one", input_df.repartition(7))
        != privatize("two", input_df)
    )
    assert "hidden" not in repr(RandomizedResponse("hidden"))


def test_release_requires_secret(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with setting(spark, SECRET_CONF_KEY, ""):
        with pytest.raises(ValueError, match="needs a secret"):
            privacy.publish_private_table(spark, small_tables, str(tmp_path))
        # Dummy secret for this test only.
        monkeypatch.setenv(SECRET_ENV_VAR, "from-the-environment")
        assert RandomizedResponse.from_session(spark).secret == "from-the-environment"
        noised_df = privacy.randomized_response_bits(spark, small_tables)
    assert not list(
        tmp_path.iterdir()
    ) and "from-the-environment" not in get_executed_plan(noised_df)


def test_epsilon_uses_worst_case_likelihood_ratio():
    assert epsilon(0.9) == approx(math.log(9))
    assert epsilon(0.9, 0.75) == approx(math.log(7.5))
    assert (epsilon(0.5), epsilon(1.0)) == (0, math.inf)


def test_bit_retention_rates_match_keep_probabilities(spark, medium_tables):
    pdf = privacy.randomized_response_bits(spark, medium_tables).toPandas()
    for name, bit, keep_prob in (
        ("male", 1, 0.75),
        ("male", 0, 0.75),
        ("gain", 1, 0.9),
        ("gain", 0, 0.75),
    ):
        original = pdf[f"{name}_true"]
        reported = pdf[f"{name}_reported"]
        assert_binomial(
            (reported[original == bit] == bit).sum(), (original == bit).sum(), keep_prob
        )
        assert original.isna().any() and original.isna().equals(reported.isna())


def test_randomized_response_swaps_only_in_domain_values(spark, medium_tables):
    original_pdf, noised_pdf = (
        query(spark, medium_tables)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        .fillna("none")
        for query in (cleaning.bin_complete_records, privacy.randomized_response_labels)
    )
    swapped = original_pdf != noised_pdf
    assert not swapped.drop(columns=list(census.RANDOMIZED_RESPONSE_DOMAINS)).any(
        axis=None
    )
    for name, domain in census.RANDOMIZED_RESPONSE_DOMAINS.items():
        assert (
            set(original_pdf[name][swapped[name]])
            == set(noised_pdf[name][swapped[name]])
            == set(domain)
        )
        for value in domain:
            assert_binomial(
                swapped[name][original_pdf[name] == value].sum(),
                (original_pdf[name] == value).sum(),
                0.1,
            )
    assert_binomial((swapped.sex & swapped.age_band).sum(), len(original_pdf), 0.01)


def test_release_matches_truth_probability_sweep(spark, medium_tables, tmp_path):
    clean_pdf = (
        cleaning.clean_census(spark, medium_tables)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    released_df = privacy.publish_private_table(spark, medium_tables, str(tmp_path))
    released_pdf = released_df.toPandas().set_index("row_id").sort_index()
    assert released_pdf.drop(columns=list(privacy.SENSITIVE_FLAGS)).equals(
        clean_pdf.drop(columns=["age", "sex"])
    )

    true_flags = {
        "age_binary": clean_pdf.age > clean_pdf.age.median(),
        "sex_male": clean_pdf.sex == "Male",
    }
    flipped = {flag: released_pdf[flag] != true_flags[flag] for flag in true_flags}
    assert_binomial(
        (flipped["age_binary"] & flipped["sex_male"]).sum(), len(clean_pdf), 0.01
    )
    outputs = Outputs(spark, str(tmp_path))
    margins = collect_by_key(outputs.read("crosstab_margins"), "attribute", "category")
    assert set(privacy.release_distortion(spark, medium_tables).collect()) == set(
        margins.values()
    )
    sweep_df = privacy.truth_probability_sweep(spark, medium_tables)
    sweep_rows = collect_by_key(sweep_df, "truth_pct", "attribute", "flag_value")
    for flag, value in product(true_flags, (0, 1)):
        counts = (true_flags[flag] == value).sum(), (released_pdf[flag] == value).sum()
        assert_binomial(flipped[flag][true_flags[flag] == value].sum(), counts[0], 0.1)
        for row in (margins[flag, value], sweep_rows[90, flag, value]):
            assert (row.n_original, row.n_private) == counts
    all_within_limit = outputs.read("crosstab_verdict").first().all_within_limit
    assert all_within_limit == all(row.within_limit for row in margins.values())

    assert len(sweep_rows) == 36
    for row in sweep_rows.values():
        p, n = row.truth_pct / 100, len(clean_pdf)
        expected = p * row.n_original + (1 - p) * (n - row.n_original)
        assert abs(row.n_private - expected) <= 5 * math.sqrt(n * p * (1 - p))
        assert row.epsilon_both == 2 * row.epsilon == approx(2 * math.log(p / (1 - p)))
        errors = [
            other.error_pct
            for other in sweep_rows.values()
            if other.truth_pct == row.truth_pct
        ]
        assert row.within_limit == (max(map(abs, errors)) <= 10)


def test_estimated_proportions_maximize_likelihood(spark):
    cells = list(product(*census.RANDOMIZED_RESPONSE_DOMAINS.values()))
    reported_counts = [
        (30, 20, 25, 25),
        (1, 0, 0, 0),
        (81, 9, 9, 1),
        (5, 0, 0, 3),
        (9, 1, 0, 0),
        (50, 2, 7, 1),
    ]
    rows = [
        (i, *cell, n)
        for i, counts in enumerate(reported_counts)
        for cell, n in zip(cells, counts)
    ]
    df = spark.createDataFrame(rows, "no int, age_band string, sex string, n long")
    estimates_df = estimate_true_counts(
        df, census.RANDOMIZED_RESPONSE_DOMAINS, 0.9, ["no"], weight="n"
    )
    actual = collect_by_key(estimates_df, "no", "age_band", "sex")
    transition_matrix = np.array(
        [[0.81, 0.09, 0.09, 0.01][a ^ b] for a in range(4) for b in range(4)]
    ).reshape(4, 4)
    for i, counts in enumerate(reported_counts):
        observed = np.array(counts) / sum(counts)
        unbiased, mle = np.array([actual[i, *cell][-2:] for cell in cells]).T
        assert transition_matrix @ unbiased == approx(observed)
        assert mle.min() >= 0 and mle.sum() == approx(1)
        # At the maximum, shifting probability mass to any cell cannot increase the likelihood.
        assert (
            transition_matrix @ (observed / (transition_matrix @ mle))
        ).max() <= 1 + 1e-5
        if unbiased.min() >= 0:
            assert mle == approx(unbiased, abs=2e-4)


def test_noise_on_sex_attenuates_parity_difference(spark, medium_tables):
    census_df = cleaning.dedup_census(spark, medium_tables).where("sex IS NOT NULL")
    scored_pdf = census_df.join(
        scoring.batch_score_records(spark, medium_tables), "row_id"
    ).toPandas()
    for row in scoring.score_noise_and_audit(spark, medium_tables).collect():
        model_scores = scored_pdf[scored_pdf.model_id == row.model_id]

        def compute_parity_difference(keep_prob: float) -> float:
            p_reported_male = np.where(
                model_scores.sex == "Male", keep_prob, 1 - keep_prob
            )
            other_rate, male_rate = (
                np.average(model_scores.prediction, weights=w)
                for w in (1 - p_reported_male, p_reported_male)
            )
            return other_rate - male_rate

        assert (row.n, row.true_parity_difference) == (
            len(model_scores),
            approx(compute_parity_difference(1.0)),
        )
        assert_binomial(row.n_flipped, row.n, 0.1)
        assert row.noised_parity_difference == approx(
            compute_parity_difference(0.9), abs=4 / math.sqrt(row.n)
        )
