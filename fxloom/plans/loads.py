"""Load jobs: historical backfill, daily replacement, purge and audits.

Each job resolves the landed responses, refuses to write when a resolved
request failed or carries an unusable body, validates the batch, fixes it in
the run's folder and only then changes the raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.plans import raw_table
from fxloom.sources import responses as resp
from fxloom.sources.tables import new_run_folder


class UnusableResponses(RuntimeError):
    """A resolved request failed or carries an unusable body."""


def _refuse_unusable(resolved: DataFrame, what: str) -> None:
    bad = resolved.where(F.col("outcome").isin(resp.FAILED, resp.MALFORMED)).select("response_id")
    ids = [r.response_id for r in bad.limit(20).collect()]
    if ids:
        raise UnusableResponses(f"{what}: failed or malformed responses {ids}; nothing written")


def backfill_load(spark: SparkSession, path: str, landed: DataFrame, as_of: dt.date,
                  window_days: int = 730) -> DataFrame:
    """Insert historical range rows for keys the table lacks; report offered, inserted, skipped.

    Offered rows are the range payload rows of data requests dated within
    ``window_days`` before ``as_of``, one per key (latest landed response wins).
    """
    resolved = resp.resolve(landed).where(F.col("_latest") & (F.col("request_kind") == resp.RANGE))
    _refuse_unusable(resolved, "backfill")
    run = new_run_folder(spark, "backfill")
    rows = resp.range_rows(resolved.where(F.col("outcome") == resp.DATA))
    offered = raw_table.stage(
        resp.latest_offer_per_key(resp.load_window_rows(rows, as_of, window_days)), run, "offered")
    raw_table.validate_batch(offered)
    appended = raw_table.insert_if_absent(spark, path, offered, run)
    n_offered, n_inserted = offered.count(), appended.count()
    return spark.createDataFrame(
        [(n_offered, n_inserted, n_offered - n_inserted)], "offered bigint, inserted bigint, skipped bigint")


def daily_batch(landed: DataFrame, requested: dt.date) -> DataFrame:
    """Day payload rows for one requested date; empty when any base had no data.

    Raises :class:`UnusableResponses` when a resolved request of that date
    failed or is malformed.
    """
    resolved = resp.resolve(landed).where(
        F.col("_latest") & (F.col("request_kind") == resp.DAY) & (F.col("requested_date") == F.lit(requested)))
    _refuse_unusable(resolved, f"daily load of {requested}")
    if resolved.where(F.col("outcome") == resp.NO_DATA).limit(1).count():
        return resp.day_rows(resolved.limit(0))
    return resp.day_rows(resolved.where(F.col("outcome") == resp.DATA))


def replace_day(spark: SparkSession, path: str, landed: DataFrame, requested: dt.date) -> DataFrame:
    """The rows of the requested date's batch, after replacing the batch dates in the table."""
    run = new_run_folder(spark, "replace")
    return raw_table.replace_dates(spark, path, daily_batch(landed, requested), run)


def daily_load(spark: SparkSession, path: str, landed: DataFrame, requested: dt.date) -> DataFrame:
    """Load one requested date and report the table's row count on each batch date."""
    return replace_day(spark, path, landed, requested).groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("rows"))


def insert_ranges(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """Append every counted range row whose key the table lacks; return the appended rows."""
    run = new_run_folder(spark, "insert")
    offered = raw_table.stage(resp.latest_offer_per_key(resp.range_payload_rows(landed)), run, "offered")
    return raw_table.insert_if_absent(spark, path, offered.select(*raw_table.schemas.RAW_COLUMNS), run)


def base_purge(spark: SparkSession, path: str, code: str = "GBP") -> DataFrame:
    """Delete a retired base; list the stored bases left and the table's row count."""
    raw_table.purge_base(spark, path, code, new_run_folder(spark, "purge"))
    per_base = raw_table.read_raw(spark, path).groupBy("base_currency").agg(F.count(F.lit(1)).alias("rows"))
    # One row per stored base spelling: the total is a sum over that small table.
    return per_base.select("base_currency", F.sum("rows").over(Window.partitionBy()).alias("total_rows"))
