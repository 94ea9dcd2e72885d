"""tessera: PySpark jobs for everyday data pipelines.

Tables and nested documents, time series and metrics, ranked text search,
graph traversal, bulk keyed changes and message streams, each written as
DataFrame or Structured Streaming code that Catalyst plans.
"""

__version__ = "0.1.0"
