"""Rates of any size, and bodies that only resemble JSON."""

import datetime as dt

import pytest

from fxloom.functions.numeric import exact_mean
from fxloom.operators import series
from fxloom.sources import responses, schemas

LOADED = dt.datetime(2024, 1, 9)


@pytest.mark.parametrize("rate", [3e-10, 1e20, 0.1234567890123])
def test_means_hold_for_rates_of_any_size(spark, rate):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    raw = spark.createDataFrame(
        [(d, "EUR", "XXX", rate, LOADED) for d in days] + [(d, "EUR", "USD", 1.0 + i, LOADED) for i, d in enumerate(days)],
        schemas.RAW_RATES)
    fact = series.rate_fact(raw).collect()
    flat = [r for r in fact if r.target_currency == "XXX"]
    assert all(r.rolling_7d_avg == pytest.approx(rate) and r.rolling_30d_avg == pytest.approx(rate) for r in flat)
    assert {r.vs_30d_avg_label for r in flat} == {"at_average"}
    last = max((r for r in fact if r.target_currency == "USD"), key=lambda r: r.rate_date)
    assert (last.rolling_7d_avg, last.rolling_30d_avg, last.vs_30d_avg_label) == (37.0, 25.5, "above_average")
    assert raw.where("target_currency = 'XXX'").agg(exact_mean(raw.exchange_rate)).first()[0] == pytest.approx(rate)


@pytest.mark.parametrize("body, outcome", [
    ('{"date": "2024-01-05", "rates": {"USD": 1.1, "JPY": "160.5"}}', "data"),
    ('{"date": "2024-01-05", "rates": {"USD": 1.1}} and more', "malformed"),
    ('{"date": "2024-01-05", "rates": {"USD": 1.1}}, {}', "malformed"),
    ("{'date': '2024-01-05', 'rates': {'USD': 1.1}}", "malformed"),
    ('{"date": "2024-01-05", "rates": {"USD": "1.1d"}}', "malformed"),
    ("", "malformed"),
    (None, "malformed"),
])
def test_only_valid_bodies_count(spark, body, outcome):
    row = {"response_id": 1, "base_currency": "EUR", "request_kind": "day", "requested_date": dt.date(2024, 1, 5),
           "requested_targets": ["USD", "JPY"], "status": 200, "body": body, "loaded_at": LOADED}
    landed = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.RESPONSES)], schemas.RESPONSES)
    assert [r.outcome for r in responses.latest_responses(landed).collect()] == [outcome]


@pytest.mark.parametrize("short, long", [(7, 30), (1, 1), (2, 3), (4, 17)])
def test_frames_match_plain_means_and_extremes(spark, short, long):
    rates = [round(1.7 ** (i % 23) + i / 7, 6) for i in range(70)]
    rates[40], rates[41] = 0.1234567890123, 987_654_321.5
    current = spark.createDataFrame(
        [("k", dt.date(2024, 1, 1) + dt.timedelta(days=i), "EUR", "XXX", r, LOADED) for i, r in enumerate(rates)],
        "rate_key string, rate_date date, base_currency string, target_currency string, exchange_rate double, loaded_at timestamp_ntz")
    found = series.enrich(current, short, long)
    for i, row in enumerate(found.orderBy("rate_date").collect()):
        last = rates[max(0, i - long + 1):i + 1]
        assert (row.rolling_30d_max, row.rolling_30d_min) == (max(last), min(last))
        assert row.rolling_30d_avg == pytest.approx(sum(last) / len(last), rel=1e-13)
        last = rates[max(0, i - short + 1):i + 1]
        assert row.rolling_7d_avg == pytest.approx(sum(last) / len(last), rel=1e-13)
    # A frame that slides is added up again for every row.
    assert f"RowFrame, -{long - 1}, currentrow" not in found._jdf.queryExecution().executedPlan().toString().replace("$", "")
