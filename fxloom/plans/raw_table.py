"""Writes to the raw rate table.

Layout: Parquet partitioned by ``rate_date``.  The table grows by adding pairs
over the same dates, so one date is the natural unit of replacement: a daily
load overwrites exactly its date partitions with dynamic partition overwrite
and never reads or rewrites other dates.  Keys are ``(rate_date, base,
target)`` with codes trimmed and upper-cased, on stored rows too.

Every batch is validated (non-NULL fields, unique keys) and written to the
run's folder under the shared checkpoint folder before the table changes, so
a rejected batch leaves the table intact and a rerun after a stop sees the
same batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.codes import normalise_code
from fxloom.sources import schemas
from fxloom.sources.files import exists as table_exists
from fxloom.sources.tables import read_fx_rates

KEY = ["rate_date", "base_currency", "target_currency"]


class BatchRejected(ValueError):
    """A batch breaks a NOT NULL or key constraint of the raw table."""


def create_raw_table(spark: SparkSession, path: str) -> None:
    """Create the empty raw table at ``path`` unless it exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schemas.RAW_RATES).write.mode("errorifexists").partitionBy(
            "rate_date").parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return read_fx_rates(spark, path)


def normalised_keys(df: DataFrame) -> DataFrame:
    return df.select("rate_date", normalise_code("base_currency").alias("base_currency"),
                     normalise_code("target_currency").alias("target_currency"))


def validate_batch(batch: DataFrame) -> None:
    """Raise :class:`BatchRejected` on a NULL field or a key offered twice.

    Two aggregations; only their counts reach the Spark driver.
    """
    nulls = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.RAW_COLUMNS]).first()
    bad = {c: nulls[c] for c in schemas.RAW_COLUMNS if nulls[c]}
    if bad:
        raise BatchRejected(f"NULL values in batch: {bad}")
    repeated = normalised_keys(batch).groupBy(*KEY).count().where("count > 1").limit(1).count()
    if repeated:
        raise BatchRejected("batch offers a key more than once")


def stage(batch: DataFrame, run_folder: str, name: str) -> DataFrame:
    """Write ``batch`` to the run folder and read it back, fixing its contents."""
    path = f"{run_folder}/{name}"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def _append(batch: DataFrame, path: str) -> None:
    batch.select(*schemas.RAW_COLUMNS).write.mode("append").partitionBy("rate_date").parquet(path)


def _overwrite_dates(batch: DataFrame, path: str) -> None:
    (batch.select(*schemas.RAW_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("rate_date").parquet(path))


def absent_rows(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Batch rows whose normalised key the table does not hold yet.

    Only stored rows of the batch's dates can match, so the stored side is
    restricted to those dates first; with the table partitioned by date,
    Spark prunes the scan to those partitions.
    """
    dates = batch.select("rate_date").where(F.col("rate_date").isNotNull()).distinct()
    # Repeated stored keys do not matter to an anti join, so no task has to hold the distinct ones.
    stored = normalised_keys(read_raw(spark, path).join(dates, "rate_date", "left_semi")).where(F.col("rate_date").isNotNull())
    return batch.join(stored, KEY, "left_anti")


def insert_if_absent(spark: SparkSession, path: str, batch: DataFrame, run_folder: str) -> DataFrame:
    """Append the batch rows whose keys are absent; return the appended rows.

    ``batch`` holds one row per normalised key.  The rows to append are fixed
    in the run folder first, so the result does not change once the table
    holds them, and a rerun appends nothing.
    """
    create_raw_table(spark, path)
    new = stage(absent_rows(spark, path, batch).select(*schemas.RAW_COLUMNS), run_folder, "appended")
    _append(new, path)
    return new


def replace_dates(spark: SparkSession, path: str, batch: DataFrame, run_folder: str) -> DataFrame:
    """Replace every stored row of the batch's dates by the batch; return those dates' rows.

    Each date is a partition, so dynamic partition overwrite replaces exactly
    the touched dates, whatever their bases or spellings, and no other date is
    read or written.  An empty batch changes nothing.
    """
    create_raw_table(spark, path)
    validate_batch(batch)
    staged = stage(batch.select(*schemas.RAW_COLUMNS), run_folder, "batch")
    dates = staged.select("rate_date").distinct()
    if staged.limit(1).count():
        _overwrite_dates(staged, path)
    return read_raw(spark, path).join(dates, "rate_date", "left_semi")


def drop_partitions(spark: SparkSession, path: str, schema, column: str, values: list) -> None:
    """Remove whole partitions through Spark's static partition overwrite.

    The table is registered under a temporary external name; overwriting a
    partition with no rows makes Spark remove its files, and dropping the
    external name leaves the data alone.  ``schema`` is the table's schema
    with the partition column last.
    """
    if not values:
        return
    name = f"fxloom_part_{uuid.uuid4().hex[:12]}"
    view = f"{name}_nothing"
    data_fields = [f for f in schema.fields if f.name != column]
    part_type = next(f.dataType for f in schema.fields if f.name == column).simpleString()
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, `{column}` {part_type}) USING parquet "
              f"PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.createDataFrame([], cols).createOrReplaceTempView(view)
        for v in values:
            literal = "NULL" if v is None else f"{part_type.upper()}'{v}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) "
                      f"SELECT * FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def _drop_dates(spark: SparkSession, path: str, dates: list) -> None:
    drop_partitions(spark, path, schemas.RAW_RATES, "rate_date", dates)


def purge_base(spark: SparkSession, path: str, code: str, run_folder: str) -> None:
    """Delete every row whose normalised base is ``code``; drop dates left empty.

    Only the dates holding such rows are rewritten.  Their surviving rows are
    fixed in the run folder before the table changes, so a rerun after a stop
    finishes the job, and a second run finds nothing to delete.
    """
    raw = read_raw(spark, path)
    is_code = F.coalesce(normalise_code("base_currency") == F.lit(code), F.lit(False))
    per_date = raw.groupBy("rate_date").agg(
        F.count_if(is_code).alias("hits"), F.count_if(~is_code).alias("kept"))
    touched = per_date.where(F.col("hits") > 0)
    # Rows without a date share a partition of their own, hence the null-safe comparison.
    mixed = touched.where(F.col("kept") > 0).select(F.col("rate_date").alias("mixed_date"))
    keep = stage(
        raw.join(mixed, F.col("rate_date").eqNullSafe(F.col("mixed_date")), "left_semi").where(~is_code),
        run_folder, "kept",
    )
    # Partition values of the dates left empty: at most one per date.
    emptied = [r.rate_date for r in touched.where(F.col("kept") == 0).select("rate_date").collect()]
    if keep.limit(1).count():
        _overwrite_dates(keep, path)
    _drop_dates(spark, path, emptied)
