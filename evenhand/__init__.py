"""Fairness, privacy and explainability audits of binary classifiers, on Apache Spark."""

__version__ = "0.1.0"
