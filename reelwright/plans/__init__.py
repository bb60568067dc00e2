"""Batch jobs that apply operators to the input tables.

Every job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write
output also accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `x_sql` module holds plain SQL reference implementations of the jobs in `x`, used by the tests.
"""
