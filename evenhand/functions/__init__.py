"""Column expressions: scalar functions, deterministic randomness and metric aggregates."""
