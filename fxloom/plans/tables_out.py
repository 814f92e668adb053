"""Queries that store their result as a table and return the stored rows.

Each writes under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) unless a location is given, then reads the table
back, so the returned DataFrame is the stored table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import marts, series, staging
from fxloom.sources import responses
from fxloom.sources.tables import load_inputs, new_run_folder


def _store(df: DataFrame, table: str | None, name: str, partition: str | None = None) -> DataFrame:
    spark = df.sparkSession
    path = table or f"{new_run_folder(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def rate_fact(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the rate fact as a snapshot table (one file per task) and return it.

    The published marts of :mod:`fxloom.plans.publish` are partitioned by month
    for incremental refreshes; a snapshot needs no partitions, and writing
    one file per task avoids a sort and a file per task and month.
    """
    raw = load_inputs(spark, root)[0]
    return _store(series.rate_fact(raw), table, "rate_fact")


def currency_dimension(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the currency dimension and return it."""
    raw, _, meta = load_inputs(spark, root)
    dim = marts.currency_dimension(marts.currency_codes(staging.staged_rates(raw)), meta)
    return _store(dim, table, "currency_dimension")


def monthly_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the monthly summary and return it ordered by month and pair.

    The summary is computed in the same plan as the fact, so its grouping
    reuses the fact's pair partitioning and adds no shuffle.
    """
    raw = load_inputs(spark, root)[0]
    summary = marts.monthly_summary(series.rate_fact(raw))
    return _store(summary, table, "monthly_summary").orderBy("rate_month", "currency_pair")


def staging_rejects(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the rows the validity filter drops to a quarantine table and return them."""
    raw = load_inputs(spark, root)[0]
    return _store(staging.staging_rejects(raw), table, "staging_rejects")


def malformed_responses(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write failed and unusable landed responses to a side table and return them."""
    landed = load_inputs(spark, root)[1]
    return _store(responses.malformed_responses(landed), table, "malformed_responses")
