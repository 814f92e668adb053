"""Hand-computed cases on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxloom.functions.numeric import round_half_away
from fxloom.operators import marts, quality, series, staging
from fxloom.sources import schemas

D = dt.date
T0 = dt.datetime(2024, 3, 1, 8, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_RATES)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def by_key(df, key="rate_key"):
    return {r[key]: r for r in df.collect()}


def test_every_label_and_monthly_figures(spark):
    rates = [(D(2024, 1, 29), 1.0), (D(2024, 1, 30), 1.25), (D(2024, 1, 31), 1.25),
             (D(2024, 2, 1), 1.0), (D(2024, 2, 5), 1.125)]
    df = raw(spark, [(d, "EUR", "USD", r, T0) for d, r in rates])
    fact = by_key(series.rate_fact(df))
    first = fact["2024-01-29_EUR_USD"]
    assert first.prev_day_rate is None and first.daily_change is None and first.daily_change_pct is None
    assert (first.vs_30d_avg_label, first.daily_trend, first.volatility_30d_range) == ("at_average", "no_data", 0.0)
    second = fact["2024-01-30_EUR_USD"]
    assert (second.rolling_30d_avg, second.daily_change, second.daily_change_pct) == (1.125, 0.25, 25.0)
    assert (second.vs_30d_avg_label, second.daily_trend) == ("above_average", "strengthening")
    third = fact["2024-01-31_EUR_USD"]
    assert math.isclose(third.rolling_30d_avg, 3.5 / 3) and third.daily_trend == "unchanged"
    assert third.vs_30d_avg_label == "above_average" and third.daily_change_pct == 0.0
    fourth = fact["2024-02-01_EUR_USD"]
    assert (fourth.daily_change, fourth.daily_change_pct, fourth.vs_30d_avg_label, fourth.daily_trend) == (
        -0.25, -20.0, "below_average", "weakening")
    fifth = fact["2024-02-05_EUR_USD"]
    assert (fifth.daily_change_pct, fifth.vs_30d_avg_label, fifth.volatility_30d_range) == (12.5, "at_average", 0.25)
    assert fifth.currency_pair == "EUR/USD" and fifth.rate_month == D(2024, 2, 1) and fifth.year_num == 2024

    monthly = {r.rate_month: r for r in marts.monthly_summary(series.rate_fact(df)).collect()}
    jan, feb = monthly[D(2024, 1, 1)], monthly[D(2024, 2, 1)]
    assert (jan.avg_rate, jan.min_rate, jan.max_rate, jan.monthly_range, jan.trading_days,
            jan.avg_daily_change_pct) == (1.166667, 1.0, 1.25, 0.25, 3, 12.5)
    assert (feb.avg_rate, feb.monthly_range, feb.trading_days, feb.avg_daily_change_pct) == (1.0625, 0.125, 2, -3.75)


def test_frame_edges_and_series_do_not_mix(spark):
    days = weekdays(D(2024, 1, 1), 35)
    rows = [(d, "EUR", "USD", float(i + 1), T0) for i, d in enumerate(days)]
    rows += [(d, "USD", "JPY", 1000.0, T0) for d in days]
    fact = series.rate_fact(raw(spark, rows)).where("base_currency = 'EUR'").orderBy("rate_date").collect()
    expect = {7: (4.0, 4.0, 1, 7), 8: (5.0, 4.5, 1, 8), 30: (27.0, 15.5, 1, 30), 31: (28.0, 16.5, 2, 31),
              35: (32.0, 20.5, 6, 35)}
    for n, (avg7, avg30, lo, hi) in expect.items():
        r = fact[n - 1]
        assert (r.rolling_7d_avg, r.rolling_30d_avg, r.rolling_30d_min, r.rolling_30d_max) == (avg7, avg30, lo, hi)


def test_validity_filter_and_rejects(spark):
    rows = [
        (D(2024, 1, 2), "EUR", "USD", 1.1, T0),
        (D(2024, 1, 2), "EUR", "GBP", 0.0, T0),
        (D(2024, 1, 2), "EUR", "JPY", -1.0, T0),
        (D(2024, 1, 2), "EUR", "CHF", None, T0),
        (None, "EUR", "CAD", 1.5, T0),
        (D(2024, 1, 2), "EUR", "AUD", float("nan"), T0),
        (D(2024, 1, 2), "EUR", "SEK", float("inf"), T0),
    ]
    df = raw(spark, rows)
    assert [r.target_currency for r in staging.staged_rates(df).collect()] == ["USD"]
    reasons = {r.target_currency: r.reason for r in staging.staging_rejects(df).collect()}
    assert reasons == {"GBP": "not_positive", "JPY": "not_positive", "CHF": "null_rate", "CAD": "null_date",
                       "AUD": "non_finite", "SEK": "non_finite"}


def test_codes_are_normalised_and_duplicates_caught(spark):
    rows = [(D(2024, 1, 2), " eur ", "USD", 1.1, T0), (D(2024, 1, 2), "EUR", "usd ", 1.2, T0)]
    df = raw(spark, rows)
    keys = [r.rate_key for r in staging.staged_rates(df).collect()]
    assert keys == ["2024-01-02_EUR_USD", "2024-01-02_EUR_USD"]
    meta = spark.createDataFrame([], schemas.CURRENCY_META)
    repeats = quality.check_unique(quality.Relations.build(df, meta)).where("relation = 'staged_rates'").collect()
    assert [(r.value, r.occurrences) for r in repeats] == [("2024-01-02_EUR_USD", 2)]


def test_latest_load_wins_then_largest_rate(spark):
    later = dt.datetime(2024, 3, 2)
    rows = [
        (D(2024, 1, 2), "EUR", "USD", 1.1, T0),
        (D(2024, 1, 2), "eur", "USD", 1.3, later),
        (D(2024, 1, 2), "EUR", "USD", 1.2, later),
        (D(2024, 1, 3), "EUR", "USD", 1.0, T0),
        (D(2024, 1, 3), "EUR", "USD", 1.0, T0),
    ]
    current = by_key(staging.deduplicated_rates(raw(spark, rows)))
    assert current["2024-01-02_EUR_USD"].exchange_rate == 1.3
    assert len(current) == 2
    known = by_key(staging.rates_as_known_at(raw(spark, rows), T0))
    assert known["2024-01-02_EUR_USD"].exchange_rate == 1.1


def test_flat_series_is_at_average_and_single_month_row(spark):
    rows = [(d, "EUR", "USD", 0.1, T0) for d in weekdays(D(2024, 1, 1), 3)]
    rows.append((D(2024, 5, 6), "USD", "JPY", 150.0, T0))
    fact = series.rate_fact(raw(spark, rows))
    assert {r.vs_30d_avg_label for r in fact.where("base_currency = 'EUR'").collect()} == {"at_average"}
    single = marts.monthly_summary(fact).where("base_currency = 'USD'").first()
    assert single.trading_days == 1 and single.avg_daily_change_pct is None


def test_dimension_defaults_and_lookup_matching(spark):
    rows = [(D(2024, 1, 2), "EUR", "XXX", 1.0, T0), (D(2024, 1, 2), "EUR", "CNY", 7.0, T0)]
    meta = spark.createDataFrame([
        ("EUR", "Euro", "Europe", "€", True),
        ("CNY", "Chinese yuan", "Asia", "¥", False),
        ("CNY", "Renminbi", "Asia", "元", False),
        ("sek", "Swedish krona", None, None, False),
        ("GBP", "Pound", None, "£", True),
    ], schemas.CURRENCY_META)
    staged = staging.staged_rates(raw(spark, rows))
    dim = marts.currency_dimension(marts.currency_codes(staged), meta).collect()
    got = sorted((r.currency_code, r.currency_name, r.region, r.currency_symbol, r.is_major_currency) for r in dim)
    assert got == [
        ("CNY", "Chinese yuan", "Asia", "¥", False), ("CNY", "Renminbi", "Asia", "元", False),
        ("EUR", "Euro", "Europe", "€", True), ("XXX", "XXX", "Unknown", "XXX", False),
    ]
    unknown = {r.currency_code: (r.pairs, r.rows) for r in marts.unknown_currencies(staged, meta).collect()}
    assert unknown == {"XXX": (1, 1)}


def test_accepted_values_counts_case_sensitive(spark):
    rows = [(D(2024, 1, 2), "GBP", "USD", 1.2, T0), (D(2024, 1, 3), "GBP", "USD", 1.3, T0),
            (D(2024, 1, 2), "eur", "USD", 1.1, T0)]
    meta = spark.createDataFrame([], schemas.CURRENCY_META)
    rel = quality.Relations.build(raw(spark, rows), meta)
    got = {(r.relation, r.value): r.occurrences for r in quality.check_accepted_values(rel).collect()}
    assert got[("fx_rates", "GBP")] == 2 and got[("fx_rates", "eur")] == 1
    assert ("staged_rates", "eur") not in got and got[("staged_rates", "GBP")] == 2


def test_assertions_fail_on_planted_rows(spark):
    cols = "rate_key string, rate_date date, currency_pair string, exchange_rate double, " \
           "rolling_30d_avg double, rolling_30d_max double"
    fact = spark.createDataFrame([
        ("a", D(2024, 1, 2), "EUR/USD", 0.0, 1.00004, 1.0),
        ("b", D(2024, 1, 3), "EUR/USD", 1.0, 1.0002, 1.0),
        ("c", D(2024, 1, 4), "EUR/USD", 1.0, None, 1.0),
    ], cols)
    assert [r.rate_key for r in quality.check_rate_positive(fact).collect()] == ["a"]
    assert [r.rate_key for r in quality.check_mean_within_max(fact).collect()] == ["b"]


def test_report_has_22_checks(spark, sf0001):
    from fxloom.plans import analytics
    report = analytics.quality_report(spark, sf0001).collect()
    assert len(report) == 22 and len({r.check_name for r in report}) == 22
    assert all(r.passed == (r.failures == 0) for r in report)


@pytest.mark.parametrize("value, places, expected", [
    (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13), (-0.125, 2, -0.13), (1.005, 2, 1.0), (12.34565, 4, 12.3456), (0.375, 2, 0.38),
])
def test_rounding_half_away_from_zero(spark, value, places, expected):
    """Ties round away from zero; 1.005 and 12.34565 lie just below their ties in binary."""
    got = spark.range(1).select(round_half_away(F.lit(value), places).alias("r")).first().r
    assert got == expected


def test_trend_streaks_and_gaps(spark):
    days = weekdays(D(2024, 1, 1), 9)
    values = [1.0, 1.1, 1.2, 1.3, 1.4, 1.5, 1.4, 1.3, 1.3]
    df = raw(spark, [(d, "EUR", "USD", v, T0) for d, v in zip(days, values)] +
             [(D(2024, 3, 1), "EUR", "USD", 1.2, T0)])
    streaks = series.trend_streaks(series.rate_fact(df), 5).collect()
    assert len(streaks) == 1
    s = streaks[0]
    assert (s.daily_trend, s.start_date, s.end_date, s.length) == ("strengthening", days[1], days[5], 5)
    assert s.change_pct == pytest.approx(50.0)
    gaps = series.series_gaps(staging.deduplicated_rates(df), 7).collect()
    assert [(g.gap_start, g.gap_end, g.gap_days) for g in gaps] == [(days[-1], D(2024, 3, 1), 50)]


def test_smoothing_follows_the_recurrence(spark):
    values = [1.0, 2.0, 3.0, 2.5, 2.0] * 120
    days = weekdays(D(2021, 1, 4), len(values))
    current = staging.deduplicated_rates(raw(spark, [(d, "EUR", "USD", v, T0) for d, v in zip(days, values)]))
    got = [r.ewma_rate for r in series.smoothed_rates(current, 0.3).orderBy("rate_date").collect()]
    expected, y = [], None
    for v in values:
        y = v if y is None else 0.3 * v + 0.7 * y
        expected.append(y)
    assert got == pytest.approx(expected, rel=1e-12)
