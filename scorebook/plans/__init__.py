"""Predefined jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Jobs that write tables also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Pass the same `out_dir` again to resume or refresh.
"""
