"""Runnable jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take `output_dir`. Each table is written to its own subdirectory, overwriting the
output of earlier runs. If `output_dir` is omitted, a new directory under `spark.checkpoint.dir` is used.
"""
