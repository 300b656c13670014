"""marketlake: an e-commerce lakehouse built on PySpark.

The package loads a marketplace's source tables (orders, items, products, payments,
reviews, customers, sellers, geolocation and the orders change feed) into a
bronze/silver/gold Parquet lake, stages and models them as one wide orders table,
and answers revenue, category, payment, review, seller and delivery questions with
DataFrames, Spark SQL and Structured Streaming.

Layout:
    functions/  scalar Column helpers (casts, labels, line value, accent folding, ...)
    operators/  DataFrame -> DataFrame building blocks (staging, mart, reports, checks, CDC)
    sources/    readers and writers (CSV, JDBC, bronze, silver, catalog, exports)
    streaming/  Structured Streaming jobs (change landing, upserts, live counts)
    plans/      runnable jobs: each takes (spark, data_root) and returns a DataFrame
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
