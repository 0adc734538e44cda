"""Tests for model training, including comparisons with independently fitted models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from evenhand.functions.features import EQUALS, UNSCALED
from evenhand.models import logistic
from evenhand.models.encoder import MAX_FEATURES_CONFIG_KEY, Encoder, Feature
from evenhand.plans import features
from evenhand.plans.cleaning import clean_census
from evenhand.sources.stored_models import (
    encoder_to_df,
    load_encoders,
)
from tests.comparing import setting

TOY_ENCODER = Encoder(
    [
        Feature("x", "x", UNSCALED),
        *(Feature(f"kind_{k}", "kind", EQUALS, k) for k in "abc"),
    ]
)


@pytest.fixture(scope="module")
def toy(spark):
    """Return data labeled by a numeric-categorical interaction, with missing values in both features."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=9000)
    kind = rng.choice(["a", "b", "c", "?"], 9000)
    label = (
        np.where(kind == "a", -x, x) + rng.normal(scale=0.3, size=9000) > 0.7
    ).astype(int)
    x[::50] = np.nan
    split = rng.choice(["train", "val", "test"], 9000, p=[0.6, 0.2, 0.2])
    pdf = pd.DataFrame(
        {"row_id": range(9000), "x": x, "kind": kind, "y": label, "split": split}
    )
    return spark.createDataFrame(pdf).cache()


def parity_gap(pdf: pd.DataFrame, score_col: str, group_col: str) -> float:
    positive_rates = (pdf[score_col] > 0.5).groupby(pdf[group_col]).mean()
    return abs(positive_rates[1] - positive_rates[0])


def test_feature_limit_is_configurable_and_enforced_per_model(spark):
    encoders_df = encoder_to_df(spark, TOY_ENCODER, 1).union(
        encoder_to_df(spark, TOY_ENCODER, 2)
    )
    with setting(spark, MAX_FEATURES_CONFIG_KEY, "4"):
        assert [encoder.names for encoder in load_encoders(encoders_df).values()] == [
            TOY_ENCODER.names
        ] * 2
    with setting(spark, MAX_FEATURES_CONFIG_KEY, "3"), pytest.raises(
        ValueError, match="one model"
    ):
        load_encoders(encoders_df)


def test_newton_and_mllib_converge_to_same_logistic_model(toy, monkeypatch):
    newton = logistic.fit_logistic(toy, TOY_ENCODER, "y", 0.005)
    monkeypatch.setattr(logistic, "MAX_NEWTON_FEATURES", 0)
    mllib = logistic.fit_logistic(toy, TOY_ENCODER, "y", 0.005)
    assert newton.coefficients == approx(mllib.coefficients, abs=1e-4)
    assert (newton.intercept, newton.objective) == approx(
        (mllib.intercept, mllib.objective), 1e-4
    )
    assert logistic.fit_logistic(toy.where("y = 1"), TOY_ENCODER, "y", 0.005) is None
