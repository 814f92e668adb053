"""Readers for the stored tables and the shared work folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fxloom.sources import schemas

FX_RATES = "fx_rates"
RATE_RESPONSES = "rate_responses"
CURRENCY_META = "currency_meta"


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_fx_rates(spark: SparkSession, path: str) -> DataFrame:
    """Raw rate rows, a single Parquet file or a table partitioned by ``rate_date``."""
    return spark.read.schema(schemas.RAW_RATES).parquet(path).select(*schemas.RAW_COLUMNS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def read_currency_meta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CURRENCY_META).parquet(path)


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(fx_rates, rate_responses, currency_meta)`` stored under ``root``."""
    return (
        read_fx_rates(spark, table_path(root, FX_RATES)),
        read_responses(spark, table_path(root, RATE_RESPONSES)),
        read_currency_meta(spark, table_path(root, CURRENCY_META)),
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their written tables and checkpoints there, never on a
    machine-local disk.  Raises when the session names none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/fxloom-{label}-{uuid.uuid4().hex[:12]}"
