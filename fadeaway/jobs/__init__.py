"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an ``out_dir``, which defaults to a temporary directory that lasts for the lifetime
of the application. A ``.sql`` file next to a job defines the equivalent query in plain SQL.
"""
