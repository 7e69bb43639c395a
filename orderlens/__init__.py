"""orderlens: retail order and customer analytics on Apache Spark.

The library loads and validates the shop's customer and order tables, reports
on their quality, and computes business analyses and dashboard datasets as
DataFrame functions. Every analysis is a lazy Spark plan built from built-in
Column expressions, so Catalyst can prune columns, push filters into the
Parquet scan and aggregate partially before each shuffle.
"""

__all__ = ["schema"]
