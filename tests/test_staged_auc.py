"""Tests for evaluating the latest boosting rounds of a large tree ensemble."""

import tracemalloc

import numpy as np
import pandas as pd
from pytest import approx

from evenhand.functions.features import UNSCALED
from evenhand.models.encoder import Encoder, Feature
from evenhand.models.trees import Node, TreeEnsemble


def make_stump_ensemble(n_trees: int) -> TreeEnsemble:
    stump_params = np.random.default_rng(2).normal(size=(n_trees, 3)).tolist()
    trees = [
        Node(0, threshold, Node(value=left), Node(value=right))
        for threshold, left, right in stump_params
    ]
    return TreeEnsemble(Encoder([Feature("x", "x", UNSCALED)]), trees)


def test_later_margins_do_not_keep_earlier_rounds_in_memory():
    model = make_stump_ensemble(500)
    inputs = np.random.default_rng(4).normal(size=(5000, 1))
    staged_margins = model.staged_margins(inputs)
    tracemalloc.start()
    later_margins = list(model.forest.later_margins(model.bins.of(inputs), 460))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        np.column_stack(later_margins), staged_margins[:, 460:], atol=1e-10, rtol=0
    )
    assert peak_bytes < staged_margins.nbytes / 3
