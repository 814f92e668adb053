"""Deleting a retired base, rows without a date included."""

from __future__ import annotations

import datetime as dt

import pytest

from fxloom.plans import raw_table
from fxloom.sources import schemas

LOADED = dt.datetime(2024, 1, 3)


@pytest.mark.parametrize("others", [[], [(None, "EUR", "USD", 1.1, LOADED)]], ids=["alone", "beside other rows"])
def test_purge_reaches_rows_without_a_date(spark, tmp_path, others):
    day, next_day = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    kept = [(day, "EUR", "USD", 1.1, LOADED), *others]
    gone = [(None, " gbp", "USD", 1.3, LOADED), (day, "GBP", "USD", 1.3, LOADED), (next_day, "GBP", "USD", 1.3, LOADED)]
    path = str(tmp_path / "rates")
    spark.createDataFrame(kept + gone, schemas.RAW_RATES).write.partitionBy("rate_date").parquet(path)
    for run in ("first", "again"):
        raw_table.purge_base(spark, path, "GBP", str(tmp_path / run))
        spark.catalog.refreshByPath(path)
        left = [tuple(r) for r in raw_table.read_raw(spark, path).collect()]
        assert sorted(left, key=str) == sorted(kept, key=str)
