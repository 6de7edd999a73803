"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that also write files accept an ``output_dir``, which defaults to a new subdirectory of the
shared directory configured by ``spark.checkpoint.dir``.
"""
