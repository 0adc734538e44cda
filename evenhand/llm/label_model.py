"""Estimate labeler reliability from votes, without ground truth (Dawid and Skene 1979)."""

import numpy as np

from evenhand.llm.calibration import sigmoid

# The prior is 85% accuracy over 20 pseudo-votes per labeler. It also breaks the class symmetry.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20


def aggregate_votes(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and per-pattern posteriors by expectation-maximisation.

    ``votes`` has one row per vote pattern and one column per labeler, with values 1, -1 or 0
    (abstain). ``counts`` holds each pattern's frequency. Assumes independent labeler errors and
    equal class priors.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    n_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(2_000):
        probabilities = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        n_positive = counts * probabilities
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        previous = reliabilities
        reliabilities = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / n_votes
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities, probabilities
