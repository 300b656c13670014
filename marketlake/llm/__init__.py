"""Training-data operators: language, URL, duplicate, privacy, search, mixing and packing jobs.

Nothing else in the package imports this subpackage. ``jobs`` holds the runnable queries,
each ``job(spark, data_root) -> DataFrame``; the other modules hold one operator each.
"""
