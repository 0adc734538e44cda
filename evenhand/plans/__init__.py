"""Census queries built from the operators.

Every query takes a SparkSession and the input table directory, and returns a DataFrame. Queries
that write output also take ``output_dir``; see :class:`evenhand.sources.outputs.Outputs`.
"""
