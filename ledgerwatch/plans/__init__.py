"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module is a DuckDB SQL reference implementation of the
corresponding job module, and the tests compare their results.
"""
