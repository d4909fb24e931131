"""Batch jobs that each take a SparkSession and a data directory and return a DataFrame.

Jobs that also write files accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory holds DuckDB equivalents of the exact jobs for testing.
"""
