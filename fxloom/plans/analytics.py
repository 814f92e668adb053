"""Read-only queries over a folder of stored tables.

Each function takes ``(spark, root)``, where ``root`` holds ``fx_rates``,
``rate_responses`` and ``currency_meta`` as Parquet, and returns a lazy
DataFrame with its documented columns.  Parameters default to the values the
dashboard uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import approx, business_days, dashboard, graph, marts, models, quality, series, staging
from fxloom.sources import responses
from fxloom.sources.tables import load_inputs


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root)[0]


def _meta(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root)[2]


def staged_rates(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw rows with normalised codes and rate keys; repeats stay."""
    return staging.staged_rates(_raw(spark, root))


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the validity filter drops, with the reason."""
    return staging.staging_rejects(_raw(spark, root))


def deduplicated_rates(spark: SparkSession, root: str) -> DataFrame:
    """One current staged row per rate key."""
    return staging.deduplicated_rates(_raw(spark, root))


def rates_as_known_at(spark: SparkSession, root: str,
                      known_at: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Current rates as known at a past load time."""
    return staging.rates_as_known_at(_raw(spark, root), known_at)


def rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys loaded with more than one distinct rate."""
    return staging.rate_revisions(_raw(spark, root))


def late_rate_rows(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Raw rows loaded at least ``min_days`` after their date."""
    return staging.late_rate_rows(_raw(spark, root), min_days)


def month_end_restatements(spark: SparkSession, root: str, close_day: int = 6) -> DataFrame:
    """Monthly averages that changed after their month was reported."""
    return staging.month_end_restatements(_raw(spark, root), close_day)


def pair_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Observed and missing business days of each pair in each month."""
    return business_days.pair_coverage_by_month(staging.deduplicated_rates(_raw(spark, root)))


def missing_rate_requests(spark: SparkSession, root: str, **configured: tuple[str, ...]) -> DataFrame:
    """Range requests that would fetch every missing rate of the configured pairs."""
    return business_days.missing_rate_requests(staging.deduplicated_rates(_raw(spark, root)), **configured)


def load_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw row counts in total and per date."""
    return staging.load_audit_counts(_raw(spark, root))


def remaining_bases(spark: SparkSession, root: str) -> DataFrame:
    """Stored base spellings with row counts."""
    return staging.remaining_bases(_raw(spark, root))


def missing_load_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates with data on which a configured base has no valid rate."""
    return staging.missing_load_dates(_raw(spark, root))


def enriched_rates(spark: SparkSession, root: str) -> DataFrame:
    """Current rates with previous rate, trailing means, extremes and calendar columns."""
    return series.enriched_rates(_raw(spark, root))


def rate_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published rate fact."""
    return series.rate_fact(_raw(spark, root))


def series_gaps(spark: SparkSession, root: str, min_gap_days: int = 7) -> DataFrame:
    """Gaps longer than ``min_gap_days`` between consecutive observations."""
    return series.series_gaps(staging.deduplicated_rates(_raw(spark, root)), min_gap_days)


def trend_streaks(spark: SparkSession, root: str, min_length: int = 5) -> DataFrame:
    """Runs of at least ``min_length`` strengthening or weakening observations."""
    return series.trend_streaks(series.rate_fact(_raw(spark, root)), min_length)


def smoothed_rates(spark: SparkSession, root: str, alpha: float = 2.0 / 31.0) -> DataFrame:
    """Exponentially smoothed rate per pair."""
    return series.smoothed_rates(staging.deduplicated_rates(_raw(spark, root)), alpha)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary per pair, ordered by month then pair."""
    fact = series.rate_fact(_raw(spark, root))
    return marts.monthly_summary(fact).orderBy("rate_month", "currency_pair")


def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly summary per pair."""
    return marts.annual_summary(series.rate_fact(_raw(spark, root)))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each pair's average rate."""
    return marts.monthly_change(marts.monthly_summary(series.rate_fact(_raw(spark, root))))


def trend_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per trend and position label per pair and month."""
    return marts.trend_label_counts(series.rate_fact(_raw(spark, root)))


def currency_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes seen as base or target in the staged rates."""
    return marts.currency_codes(staging.staged_rates(_raw(spark, root)))


def currency_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Codes with lookup attributes and defaults."""
    raw, _, meta = load_inputs(spark, root)
    return marts.currency_dimension(marts.currency_codes(staging.staged_rates(raw)), meta)


def unknown_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Codes in the rates that the lookup does not describe."""
    raw, _, meta = load_inputs(spark, root)
    return marts.unknown_currencies(staging.staged_rates(raw), meta)


def pair_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of pairs with date span, observations, months and lookup coverage."""
    raw, _, meta = load_inputs(spark, root)
    return marts.pair_inventory(staging.deduplicated_rates(raw), meta)


def _relations(spark: SparkSession, root: str) -> quality.Relations:
    raw, _, meta = load_inputs(spark, root)
    return quality.Relations.build(raw, meta)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the twelve checked columns."""
    return quality.check_not_null(_relations(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the three checked key columns."""
    return quality.check_unique(_relations(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists of the five checked columns."""
    return quality.check_accepted_values(_relations(spark, root))


def check_rate_positive(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a rate at or below zero."""
    return quality.check_rate_positive(series.rate_fact(_raw(spark, root)))


def check_mean_within_max(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose 30-row mean exceeds the 30-row maximum at four decimals."""
    return quality.check_mean_within_max(series.rate_fact(_raw(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 22 checks with failure counts and pass flags."""
    return quality.quality_report(_relations(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The checks that fail; :func:`fxloom.operators.quality.enforce` raises on them."""
    return quality.failing_checks(quality.quality_report(_relations(spark, root)))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return series.rate_fact(_raw(spark, root))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return staging.deduplicated_rates(_raw(spark, root))


def _fact_and_dimension(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw, _, meta = load_inputs(spark, root)
    staged = staging.staged_rates(raw)
    fact = series.to_fact(staging.current_versions(staged).select(*staging.STAGED_COLUMNS))
    return fact, marts.currency_dimension(marts.currency_codes(staged), meta)


def latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's rate at its own last date."""
    return dashboard.latest_rates(_fact(spark, root))


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Inverse and cross rates among EUR, USD and INR through USD."""
    return dashboard.cross_rates(_current(spark, root))


def headline_rates(spark: SparkSession, root: str) -> DataFrame:
    """Latest EUR/USD, EUR/INR and USD/INR, quoted or derived."""
    return dashboard.headline_rates(_current(spark, root))


def daily_movers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top ``n`` absolute daily moves per date."""
    return dashboard.daily_movers(_fact(spark, root), n)


def rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rate and trailing means of the dashboard pairs during 2024."""
    return dashboard.rate_trend(_fact(spark, root))


def volatility_by_base(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest monthly range per base and month."""
    return dashboard.volatility_by_base(marts.monthly_summary(_fact(spark, root)))


def rates_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Rate distribution per base and target region."""
    return dashboard.rates_by_region(*_fact_and_dimension(spark, root))


def rates_as_of(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Each pair's latest rate on or before ``as_of``."""
    return dashboard.rates_as_of(_current(spark, root), as_of)


def stale_pairs(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 30),
                max_age_days: int = 7) -> DataFrame:
    """Pairs whose latest rate up to ``as_of`` is older than ``max_age_days``."""
    return dashboard.stale_pairs(_current(spark, root), as_of, max_age_days)


def most_volatile_pairs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` pairs per month by range relative to the mean."""
    return dashboard.most_volatile_pairs(marts.monthly_summary(_fact(spark, root)), n)


def base_daily_strength(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily move and rising and falling pairs per base and date."""
    return dashboard.base_daily_strength(_fact(spark, root))


def rate_spikes(spark: SparkSession, root: str, threshold_pct: float = 10.0) -> DataFrame:
    """Observations moving at least ``threshold_pct`` in a day."""
    return dashboard.rate_spikes(_fact(spark, root), threshold_pct)


def pair_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily moves among the dashboard pairs, 2023 to 2025."""
    return dashboard.pair_return_correlation(spark, _fact(spark, root))


def cross_rate_deviation(spark: SparkSession, root: str, min_abs_deviation_pct: float = 0.5) -> DataFrame:
    """Quoted rates departing from the rate implied through a third currency."""
    return dashboard.cross_rate_deviation(staging.deduplicated_rates(_raw(spark, root), "rate_date"), min_abs_deviation_pct)


def approx_active_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows and estimated distinct pairs per date."""
    return approx.approx_active_pairs(staging.staged_rates(_raw(spark, root)))


def rate_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of rates per base and region."""
    return approx.rate_quantiles_by_region(*_fact_and_dimension(spark, root))


def move_quantiles_by_base(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute moves per month and base."""
    return approx.move_quantiles_by_base(_fact(spark, root))


def currency_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of mutually convertible currencies."""
    return graph.currency_components(_current(spark, root))


def multi_hop_rates(spark: SparkSession, root: str, on: dt.date = dt.date(2024, 6, 28),
                    source: str = "EUR", max_hops: int = 6) -> DataFrame:
    """Fewest-hop conversions from ``source`` on one date."""
    return graph.multi_hop_rates(_current(spark, root), on, source, max_hops)


def trend_direction_model(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Probability that the next observation strengthens, for rows from ``cutoff`` on."""
    return models.trend_direction_model(_fact(spark, root), cutoff)


def rate_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Next-observation rate forecasts for rows from ``cutoff`` on."""
    return models.rate_forecast(_fact(spark, root), cutoff)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root)[1]


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """One counted response per request, classified."""
    return responses.latest_responses(_responses(spark, root))


def malformed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Failed or unusable landed responses with a retried flag."""
    return responses.malformed_responses(_responses(spark, root))


def day_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of counted single-day responses."""
    return responses.day_payload_rows(_responses(spark, root))


def range_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of counted date-range responses."""
    return responses.range_payload_rows(_responses(spark, root))


def configured_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows of the configured bases and targets."""
    return responses.configured_pairs(responses.payload_rows(_responses(spark, root)))


def load_window_rows(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Range payload rows inside the 730-day window ending ``as_of``."""
    return responses.load_window_rows(responses.range_payload_rows(_responses(spark, root)), as_of)


def batch_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys offered more than once by the parsed responses."""
    return responses.batch_key_conflicts(responses.payload_rows(_responses(spark, root)))


def no_data_dates(spark: SparkSession, root: str) -> DataFrame:
    """Requested dates the daily load discards for a no-data base."""
    return responses.no_data_dates(_responses(spark, root))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses per landing day, kind and status."""
    return responses.landing_audit(_responses(spark, root))


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Counted data responses missing requested targets."""
    return responses.request_coverage(_responses(spark, root))


def raw_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed keys missing from the raw table or stored with another rate."""
    raw, landed, _ = load_inputs(spark, root)
    return responses.raw_landing_reconciliation(responses.payload_rows(landed), staging.deduplicated_rates(raw))


def pegged_pairs(spark: SparkSession, root: str, min_observations: int = 10) -> DataFrame:
    """Pairs flat for at least ``min_observations`` up to their last date."""
    return dashboard.pegged_pairs(_fact(spark, root), min_observations)
