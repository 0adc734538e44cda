"""Explanations of model predictions, computed in batch over entire DataFrames."""
