"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files use
a new directory under ``spark.checkpoint.dir`` and log its path. To customise the inputs, output
directory or settings, call the underlying job or operator directly.
"""
