"""Restatements, business-day coverage, missing requests and order values on small made-up rows."""

from __future__ import annotations

import datetime as dt

from fxloom.operators import business_days, staging, valuation
from fxloom.sources import schemas

D = dt.date


def raw(spark, rows):
    """Rows of (date, base, target, rate, load time or None for the next morning)."""
    return spark.createDataFrame(
        [(d, b, t, r, at or dt.datetime.combine(d, dt.time(8)) + dt.timedelta(1)) for d, b, t, r, at in rows], schemas.RAW_RATES)


def test_holidays():
    closed = [D(2024, 1, 1), D(2024, 3, 29), D(2024, 4, 1), D(2024, 5, 1), D(2024, 12, 25), D(2024, 12, 26), D(2024, 6, 1)]
    assert not any(map(business_days.is_business_day, closed))
    assert all(map(business_days.is_business_day, [D(2024, 1, 2), D(2024, 3, 28), D(2024, 4, 2), D(2024, 5, 9), D(2024, 12, 24)]))
    assert business_days.easter_sunday(2025) == D(2025, 4, 20) and business_days.easter_sunday(2038) == D(2038, 4, 25)


def test_restatements_tell_late_corrected_and_equal_reloads(spark):
    close = dt.datetime(2024, 2, 6)
    before, after = close - dt.timedelta(microseconds=1), close + dt.timedelta(5)
    first, second = D(2024, 1, 10), D(2024, 1, 11)
    rows = []
    for pair, extra in {"LATE": [(second, 3.0, close)], "FIXD": [(first, 2.0, after)], "SAME": [(first, 1.0, after)],
                        "DONE": [(first, 2.0, before)]}.items():
        rows += [(first, "EUR", pair, 1.0, None)] + [(d, "EUR", pair, r, at) for d, r, at in extra]
    rows += [(first, "EUR", "NEWW", 1.0, after), (first, " eur", "fixd", 4.0, after + dt.timedelta(1))]
    got = {r["target_currency"]: tuple(r)[3:] for r in staging.month_end_restatements(raw(spark, rows)).collect()}
    assert got == {"LATE": (1, 2, 0, 1.0, 2.0), "FIXD": (1, 1, 1, 1.0, 4.0)}
    # With a later close the reload that brought 2.0 is part of the report.
    later = {r["target_currency"]: tuple(r)[3:] for r in staging.month_end_restatements(raw(spark, rows), 12).collect()}
    assert later == {"FIXD": (1, 1, 1, 2.0, 4.0)}


def test_coverage_splits_missing_days(spark):
    days = [D(2024, 3, 25) + dt.timedelta(n) for n in range(16)]
    rows = [(d, "EUR", "USD", 1.0, None) for d in days if business_days.is_business_day(d)]
    # Begins on Good Friday, misses 2 April and ends on a Saturday.
    rows += [(d, "EUR", "GBP", 1.0, None) for d in (D(2024, 3, 29), D(2024, 4, 3), D(2024, 4, 4), D(2024, 4, 6))]
    coverage = business_days.pair_coverage_by_month(staging.deduplicated_rates(raw(spark, rows)))
    got = {(r["target_currency"], r["rate_month"].month): tuple(r)[3:] for r in coverage.collect()}
    assert got == {("USD", 3): (4, 4, 0, 0, 0), ("USD", 4): (6, 6, 0, 0, 0),
                   ("GBP", 3): (4, 0, 4, 0, 0), ("GBP", 4): (6, 2, 0, 2, 2)}


def test_requests_cover_each_missing_rate_once(spark):
    days = [d for n in range(30) if business_days.is_business_day(d := D(2024, 3, 18) + dt.timedelta(n))]
    present = {("EUR", "USD"): set(days) - {days[3], days[4]}, ("EUR", "GBP"): set(days) - {days[3], days[4], days[9]},
               ("USD", "GBP"): {days[0], days[-1]}, ("XAF", "ZAR"): {days[0]}}
    rows = [(d, b, t, 1.0, None) for (b, t), known in present.items() for d in known]
    current = staging.deduplicated_rates(raw(spark, rows))
    requests = business_days.missing_rate_requests(current, ("EUR", "USD"), ("USD", "GBP", "JPY")).collect()
    covered = [(r["base_currency"], t, d) for r in requests for t in r["missing_targets"]
               for d in days if r["range_start"] <= d <= r["range_end"]]
    pairs = [(b, t) for b in ("EUR", "USD") for t in ("USD", "GBP", "JPY") if b != t]
    assert sorted(covered) == sorted((b, t, d) for b, t in pairs for d in set(days) - present.get((b, t), set()))
    assert sum(r["missing_rates"] for r in requests) == len(covered)
    shared = [r for r in requests if r["range_start"] == days[3]]
    assert [tuple(r) for r in shared] == [("EUR", days[3], days[4], ["GBP", "USD"], 4)]


def test_no_rates_need_no_calendar(spark):
    nothing = staging.deduplicated_rates(raw(spark, []))
    assert business_days.missing_rate_requests(nothing).count() == 0
    assert business_days.pair_coverage_by_month(nothing).count() == 0


def test_orders_take_the_rate_valid_on_their_day(spark):
    rates = [(D(2024, 1, 5), "EUR", "USD", 2.0, None), (D(2024, 1, 8), "EUR", "USD", 4.0, None), (D(2024, 1, 5), "USD", "GBP", 9.0, None)]
    orders = [(1, 8.0, D(2024, 1, 7), "USD"), (2, 8.0, D(2024, 1, 8), "USD"), (3, 8.0, D(2024, 1, 4), "USD"), (4, -8.0, D(2024, 1, 15), "USD"),
              (5, 8.0, D(2024, 1, 16), "USD"), (6, None, D(2024, 1, 8), "USD"), (7, 8.0, None, "USD"), (8, 8.0, D(2024, 1, 8), None),
              (9, 8.0, D(2024, 1, 8), "GBP"), (1, 8.0, D(2024, 1, 7), "USD")]
    frame = spark.createDataFrame(orders, "o_orderkey long, o_totalprice double, order_date date, currency string")
    got = valuation.order_value_conversion(frame, staging.deduplicated_rates(raw(spark, rates))).collect()
    friday, monday = (D(2024, 1, 5), 2.0), (D(2024, 1, 8), 4.0)
    want = {1: (*friday, 4.0), 2: (*monday, 2.0), 4: (*monday, -2.0), 6: (*monday, None)}
    assert sorted(map(str, map(tuple, got))) == sorted(
        str((key, day, currency, *want.get(key, (None, None, None)))) for key, _, day, currency in orders)
