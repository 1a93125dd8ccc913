"""Batch jobs, grouped by domain. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist data also take a warehouse ``root``. If it is omitted, they create a new
warehouse in the shared folder, so the tables in ``data_dir`` are never written to.
"""
