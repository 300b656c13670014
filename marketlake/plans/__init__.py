"""Runnable jobs. Each takes ``(spark, data_root)``, reads the exported tables under
``data_root`` (``<data_root>/<table>.parquet``) and returns a DataFrame.

Beside a job whose answer can be stated in plain SQL sits that SQL (DuckDB dialect,
source tables as views under their own names), used by the tests as an independent
statement of the same result.
"""
