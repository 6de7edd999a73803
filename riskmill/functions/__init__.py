"""Row-level functions: Spark SQL expression builders and NumPy helpers for use inside tasks."""
