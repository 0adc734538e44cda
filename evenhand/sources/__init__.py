"""I/O for input tables, delivery files, stored models and job outputs."""
