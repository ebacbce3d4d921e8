"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write files also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define the exact expected results as DuckDB
reference queries, and the tests validate the jobs against them.
"""
