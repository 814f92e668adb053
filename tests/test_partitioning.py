"""How often rows are shuffled, and how much a task holds, on the way to the marts and files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fxloom.operators import marts, series
from fxloom.plans import raw_table
from fxloom.sources import responses, schemas

T0 = dt.datetime(2024, 1, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_summaries_count_days_in_buffers_of_fixed_size(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(366) if i % 3]
    fact = series.rate_fact(spark.createDataFrame([(d, "EUR", "USD", 1.5, T0) for d in days], schemas.RAW_RATES))
    twice = fact.unionByName(fact)
    for summary in (marts.monthly_summary, marts.annual_summary):
        assert "count(distinct" not in plan_of(summary(fact)) and "rate_date" not in plan_of(summary(fact)).split("keys=[")[1].split("]")[0]
    assert [r.trading_days for r in marts.annual_summary(twice).collect()] == [len(days)]
    assert {r.month_num: r.trading_days for r in marts.monthly_summary(twice).collect()} == {
        m: sum(d.month == m for d in days) for m in range(1, 13)}


def test_key_conflicts_shuffle_every_offer_once(spark):
    day = dt.date(2024, 1, 2)
    rows = spark.createDataFrame(
        [(day, "EUR", "USD", 1.0, 1), (day, "EUR", "USD", 1.0, 1), (day, "EUR", "USD", 2.0, 1), (day, "EUR", "USD", 2.0, 2),
         (day, "EUR", "USD", None, None), (day, "EUR", "GBP", 3.0, 1)],
        "rate_date date, base_currency string, target_currency string, exchange_rate double, response_id long")
    found = responses.batch_key_conflicts(rows)
    plan = plan_of(found)
    assert [tuple(r)[2:] for r in found.collect()] == [("USD", 5, 2, 2, 1.0, 2.0)]
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_keys_in_the_table_are_not_gathered_to_find_absent_rows(spark, tmp_path):
    row = (dt.date(2024, 1, 2), "EUR", "USD", 1.0, T0)
    path = str(tmp_path / "raw")
    raw_table.create_raw_table(spark, path)
    raw_table._append(spark.createDataFrame([row, row], schemas.RAW_RATES), path)
    batch = spark.createDataFrame([row, (row[0], "EUR", "GBP", 2.0, T0)], schemas.RAW_RATES)
    absent = raw_table.absent_rows(spark, path, batch)
    assert [r.target_currency for r in absent.collect()] == ["GBP"]
    aggregates = [line for line in plan_of(absent).splitlines() if "Aggregate(key" in line]
    assert not [line for line in aggregates if "base_currency" in line]
