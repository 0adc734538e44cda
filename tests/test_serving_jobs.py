"""Tests for serving jobs, covering noise level selection for private releases."""

import json
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx
from evenhand.jobs.answer_requests import answer_requests_job
from evenhand.jobs.choose_and_release import choose_and_release_job
from evenhand.plans.cleaning import clean_census
from evenhand.sources.outputs import Outputs
from tests.comparing import assert_binomial, collect_by_key


def compute_true_flags(spark, tables_dir: str) -> dict:
    clean_pdf = (
        clean_census(spark, tables_dir).toPandas().set_index("row_id").sort_index()
    )
    return {
        "age_binary": clean_pdf.age > clean_pdf.age.median(),
        "sex_male": clean_pdf.sex == "Male",
    }


@pytest.mark.parametrize("given", [{}, {"keep_one": 0.95, "keep_zero": 0.7}])
def test_release_uses_auto_selected_or_explicit_noise_level(
    spark, medium_tables, tmp_path, given
):
    true_flags = compute_true_flags(spark, medium_tables)
    n = len(true_flags["sex_male"])
    marginal_counts = [
        m for flag in true_flags.values() for m in Counter(flag).values()
    ]
    selected_prob = next(
        p
        for p in (Fraction(percent, 100) for percent in range(51, 100))
        if all(10 * abs(p * m + (1 - p) * (n - m) - m) <= m for m in marginal_counts)
    )
    p, q = given.values() if given else (float(selected_prob),) * 2

    result_df = choose_and_release_job(spark, medium_tables, str(tmp_path), **given)
    [noise_level] = result_df.select("truth_pct", "epsilon").distinct().collect()
    assert noise_level == (
        None if given else 100 * selected_prob,
        approx(math.log(q / (1 - p))),
    )
    released_pdf = result_df.toPandas().set_index("row_id")
    outputs = Outputs(spark, str(tmp_path))
    margins = collect_by_key(outputs.read("crosstab_margins"), "attribute", "category")
    for flag, true_values in true_flags.items():
        assert_binomial(released_pdf[flag][true_values].sum(), true_values.sum(), p)
        assert_binomial(
            released_pdf[flag][~true_values].sum(), n - true_values.sum(), 1 - q
        )
        assert margins[flag, 1].n_private == released_pdf[flag].sum()
    assert outputs.read("noise_levels").collect() == [(p, q, noise_level.epsilon)]
    assert outputs.read("candidates").count() == 49 * 4
    assert not {"age", "sex"} & set(outputs.read("private_census").columns)
