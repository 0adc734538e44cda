"""Brute-force reference implementations for testing the models and explainers."""

import math


def normalize_missing(value):
    return None if value == "?" or value != value else value


def auc(scores, labels) -> float:
    positives = [score for score, label in zip(scores, labels) if label == 1]
    negatives = [score for score, label in zip(scores, labels) if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
