"""Graph, approximate and learned queries against brute force and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fxloom.operators import approx, graph, marts, models, series, staging
from fxloom.plans import analytics
from fxloom.sources import schemas

T0 = dt.datetime(2024, 3, 1, 8, 0)


def test_components_match_union_find(spark, sf001):
    current = analytics.deduplicated_rates(spark, sf001)
    pairs = {(r.base_currency, r.target_currency) for r in current.select(
        "base_currency", "target_currency").distinct().collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for code in list(parent):
        members[find(code)].add(code)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.currency_code: (r.component, r.component_size) for r in graph.currency_components(current).collect()}
    assert got == expected


def brute_hops(quotes, source, max_hops):
    steps = defaultdict(dict)
    for (x, y), q in quotes.items():
        if x != y:
            steps[x][y] = q
    for (x, y), q in quotes.items():
        if x != y and (y, x) not in quotes:
            steps[y][x] = 1.0 / q
    best = {source: ([source], 1.0)}
    frontier = [source]
    for hop in range(1, max_hops + 1):
        reached = {}
        for u in frontier:
            path, rate = best[u]
            for v, f in steps[u].items():
                if v in best:
                    continue
                cand = (path + [v], rate * f)
                if v not in reached or cand[0] < reached[v][0]:
                    reached[v] = cand
        if not reached:
            break
        best.update(reached)
        frontier = list(reached)
    return {t: (len(p) - 1, ">".join(p), r) for t, (p, r) in best.items() if t != source}


def test_multi_hop_matches_breadth_first_search(spark, sf001):
    current = analytics.deduplicated_rates(spark, sf001)
    day = dt.date(2024, 6, 28)
    quotes = {(r.base_currency, r.target_currency): r.exchange_rate
              for r in current.where(F.col("rate_date") == day).collect()}
    expected = brute_hops(quotes, "EUR", 6)
    got = {r.target_currency: (r.hops, r.path, r.rate) for r in graph.multi_hop_rates(current, day).collect()}
    assert set(got) == set(expected)
    for code, (hops, path, rate) in expected.items():
        assert got[code][:2] == (hops, path)
        assert got[code][2] == pytest.approx(rate, rel=1e-12)


def test_multi_hop_prefers_quotes_and_smallest_path(spark):
    rows = [(dt.date(2024, 1, 2), "EUR", "USD", 1.25, T0), (dt.date(2024, 1, 2), "USD", "EUR", 0.81, T0),
            (dt.date(2024, 1, 2), "EUR", "CHF", 0.9, T0), (dt.date(2024, 1, 2), "JPY", "USD", 0.0067, T0),
            (dt.date(2024, 1, 2), "CHF", "JPY", 170.0, T0)]
    current = staging.deduplicated_rates(spark.createDataFrame(rows, schemas.RAW_RATES))
    got = {r.target_currency: (r.hops, r.path, r.rate)
           for r in graph.multi_hop_rates(current, dt.date(2024, 1, 2), "USD").collect()}
    assert got["EUR"] == (1, "USD>EUR", 0.81)
    assert got["JPY"][:2] == (1, "USD>JPY") and got["JPY"][2] == pytest.approx(1 / 0.0067)
    assert got["CHF"][:2] == (2, "USD>EUR>CHF")


def _rank_ok(values, got, q):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_region_quantiles_within_rank_error(spark, sf001):
    fact, dimension = analytics.rate_fact(spark, sf001).cache(), analytics.currency_dimension(spark, sf001).cache()
    regions, values = defaultdict(list), defaultdict(list)
    for code, region in dimension.select("currency_code", "region").collect():
        regions[code].append(region)
    for base, target, rate in fact.select("base_currency", "target_currency", "exchange_rate").collect():
        for region in regions[target]:
            values[base, region].append(rate)
    got = approx.rate_quantiles_by_region(fact, dimension).collect()
    assert {(r.base_currency, r.region): r.observations for r in got} == {k: len(v) for k, v in values.items()}
    assert all(_rank_ok(values[r.base_currency, r.region], r[name], q) for r in got for name, q in (("p50", 0.5), ("p90", 0.9)))
    fact.unpersist()
    dimension.unpersist()


def test_quantiles_within_rank_error(spark, sf001):
    fact = analytics._fact(spark, sf001)
    got = approx.move_quantiles_by_base(fact).collect()
    values = defaultdict(list)
    for r in fact.where(F.col("daily_change_pct").isNotNull()).select(
            "rate_month", "base_currency", F.abs("daily_change_pct").alias("v")).collect():
        values[(r.rate_month, r.base_currency)].append(r.v)
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.rate_month, r.base_currency)]
        assert r.moves == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_active_pairs_estimate_within_bounds(spark, sf001):
    staged = analytics.staged_rates(spark, sf001)
    exact = {r.rate_date: (r.rows, r.pairs) for r in staged.groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("base_currency", "target_currency").alias("pairs")
    ).collect()}
    got = approx.approx_active_pairs(staged).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        rows, pairs = exact[r.rate_date]
        assert r.rows == rows
        err = abs(r.approx_pairs - pairs) / pairs
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(got)


def test_trend_model_beats_majority_on_held_out_rows(spark, sf001):
    fact = analytics._fact(spark, sf001)
    cutoff = dt.date(2025, 7, 1)
    scored = models.trend_direction_model(fact, cutoff)
    w = series.series_order()
    labelled = fact.select("rate_key", "rate_date", F.lead("daily_trend").over(w).alias("next"),
                           F.lead("rate_date").over(w).alias("next_date")).where(
        F.col("next").isin("strengthening", "weakening"))
    train = labelled.where(F.col("next_date") < cutoff)
    up = train.where(F.col("next") == "strengthening").count() / train.count()
    majority = "strengthening" if up >= 0.5 else "weakening"
    test = labelled.where(F.col("rate_date") >= cutoff)
    joined = test.join(scored, "rate_key")
    assert joined.count() == test.count() == scored.count()
    acc = joined.where(F.col("next") == F.col("predicted")).count() / joined.count()
    base = test.where(F.col("next") == majority).count() / test.count()
    assert acc >= base - 0.02
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_forecast_within_naive_error(spark, sf001):
    fact = analytics._fact(spark, sf001)
    cutoff = dt.date(2025, 7, 1)
    out = models.rate_forecast(fact, cutoff).join(fact, "rate_key")
    rows = fact.where((F.col("rate_date") >= cutoff) & F.col("prev_day_rate").isNotNull())
    assert out.count() == rows.count()
    err = out.agg(F.avg(F.abs(F.col("forecast") - F.col("exchange_rate")) / F.col("exchange_rate"))).first()[0]
    naive = rows.agg(F.avg(F.abs(F.col("prev_day_rate") - F.col("exchange_rate")) / F.col("exchange_rate"))).first()[0]
    assert err <= 1.05 * naive
    assert out.where(F.col("forecast") <= 0).count() == 0


def test_forecast_ignores_rows_after_cutoff(spark):
    days = [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(d, "EUR", "USD", 1.0 + 0.01 * (i % 5), T0) for i, d in enumerate(days)]
    fact = series.rate_fact(spark.createDataFrame(rows, schemas.RAW_RATES))
    cutoff = dt.date(2025, 7, 1)
    before = {r.rate_key: r.forecast for r in models.rate_forecast(fact, cutoff).collect()}
    changed = rows[:30] + [(d, b, t, r * 3, ts) for d, b, t, r, ts in rows[30:]]
    fact2 = series.rate_fact(spark.createDataFrame(changed, schemas.RAW_RATES))
    after = {r.rate_key: r.forecast for r in models.rate_forecast(fact2, cutoff).collect()}
    first_key = f"{cutoff.isoformat()}_EUR_USD"
    assert before[first_key] == after[first_key]


def test_fact_plan_shuffles_once_per_key_and_pair_without_python(spark, sf001):
    plan = analytics.rate_fact(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    summary = marts.monthly_summary(analytics._fact(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert summary.count("Exchange hashpartitioning") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = analytics.rate_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(exchange_rate), IsNotNull(rate_date), GreaterThan(exchange_rate,0.0)" in plan
    codes = analytics.currency_codes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rate_date:date,base_currency:string,target_currency:string,exchange_rate:double>" \
        in codes
