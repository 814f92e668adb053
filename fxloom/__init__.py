"""fxloom: foreign-exchange rate pipelines on Spark DataFrames.

The package turns landed rate-service responses into a raw rate table, derives
per-pair time-series analytics, publishes a star schema (rate fact, currency
dimension, monthly summary) behind data-quality checks, and answers dashboard
queries.  Every transformation is a ``DataFrame -> DataFrame`` function made of
built-in Spark expressions; only the jobs in :mod:`fxloom.plans` and
:mod:`fxloom.streaming` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
