"""tablesmith: data-engineering jobs expressed as Spark DataFrame plans.

Operators are plain functions from DataFrames to DataFrames, so they compose
with ``df.transform``.  Jobs in ``tablesmith.plans`` and
``tablesmith.streaming`` read a folder of Parquet tables and return the
result of one job as a DataFrame.  Importing the package starts no session.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
