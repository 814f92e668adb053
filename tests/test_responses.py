"""Response resolution and flattening against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from fxloom.plans import analytics
from fxloom.sources import responses as resp
from fxloom.sources import schemas

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _number(v) -> bool:
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            float(v)
            return True
        except ValueError:
            return False
    return False


def _date(v) -> bool:
    if not isinstance(v, str) or not ISO.match(v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _classify(r) -> tuple[str, str | None]:
    if r["status"] == 404:
        return "no_data", None
    if r["status"] != 200:
        return "failed", "bad_status"
    try:
        body = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        return "malformed", "invalid_json"
    if body is None:
        return "malformed", "invalid_json"
    ok = isinstance(body, dict) and isinstance(body.get("rates"), dict)
    if ok and r["request_kind"] == "day":
        ok = _date(body.get("date")) and all(_number(v) for v in body["rates"].values())
    elif ok:
        ok = all(_date(k) and isinstance(m, dict) and all(_number(v) for v in m.values())
                 for k, m in body["rates"].items())
    return ("data", None) if ok else ("malformed", "bad_rates")


def _key(r):
    return (r["base_currency"].strip(" ").upper(), r["request_kind"], r["range_start"], r["requested_date"],
            tuple(sorted(set(r["requested_targets"]))))


def brute(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[_key(r)].append(r)
    latest, day_rows, range_rows, bad = [], [], [], []
    for key, g in groups.items():
        last_landed = max(x["loaded_at"] for x in g)
        for x in g:
            outcome, reason = _classify(x)
            if reason:
                bad.append((x["response_id"], reason, last_landed > x["loaded_at"]))
        w = max(g, key=lambda x: (x["loaded_at"], x["response_id"]))
        outcome, _ = _classify(w)
        latest.append((w["response_id"], key[0], w["request_kind"], outcome, len(g) - 1))
        if outcome != "data":
            continue
        base = key[0]
        wanted = {t.strip(" ").upper() for t in w["requested_targets"]}
        body = json.loads(w["body"])
        dated = [(body["date"], body["rates"])] if w["request_kind"] == "day" else list(body["rates"].items())
        for d, rates in dated:
            for code, value in rates.items():
                t = code.strip(" ").upper()
                if t in wanted and t != base:
                    row = (dt.date.fromisoformat(d), base, t, float(value), w["loaded_at"], w["response_id"])
                    (day_rows if w["request_kind"] == "day" else range_rows).append(row)
    return sorted(latest), sorted(day_rows), sorted(range_rows), sorted(bad)


def spark_view(df):
    latest = sorted((r.response_id, r.base_currency, r.request_kind, r.outcome, r.superseded)
                    for r in resp.latest_responses(df).collect())
    day = sorted(tuple(r) for r in resp.day_payload_rows(df).collect())
    rng = sorted(tuple(r) for r in resp.range_payload_rows(df).collect())
    bad = sorted((r.response_id, r.reason, r.retried) for r in resp.malformed_responses(df).collect())
    return latest, day, rng, bad


def made_up_responses():
    """Made-up landed responses for the test, covering replays, dirt and failures."""
    t = dt.datetime(2024, 1, 29, 8, 0)
    later = t + dt.timedelta(hours=3)

    def day(d, rates):
        return json.dumps({"amount": 1.0, "base": "X", "date": d, "rates": rates})

    rows = [
        (1, "EUR", "day", None, dt.date(2024, 1, 27), ["USD", "GBP", "JPY"], 200,
         day("2024-01-26", {"USD": 1.08, "GBP": "0.86", "XAU": 0.0005, "EUR": 1.0}), t),
        (2, "EUR", "day", None, dt.date(2024, 1, 27), ["GBP", "USD", "JPY"], 200,
         day("2024-01-26", {"USD": 1.09, "GBP": 0.87}), later),
        (3, " usd", "day", None, dt.date(2024, 1, 27), ["EUR"], 500, "<html>upstream failure</html>", t),
        (4, "INR", "day", None, dt.date(2024, 1, 27), ["USD"], 404, '{"message":"not found"}', t),
        (5, "EUR", "range", dt.date(2024, 1, 1), dt.date(2024, 1, 5), ["USD"], 200,
         json.dumps({"rates": {"2024-01-02": {"USD": "abc"}}}), t),
        (6, "USD", "range", dt.date(2024, 1, 1), dt.date(2024, 1, 5), ["JPY", "USD"], 200,
         json.dumps({"rates": {"2024-01-02": {" jpy": 150.1, "USD": 1.0}, "2024-01-03": {"JPY": "151"}}}), t),
        (7, "CHF", "day", None, dt.date(2024, 1, 29), ["USD"], 200, '{"amount":1.0,"base":"CH', t),
        (8, "CHF", "day", None, dt.date(2024, 1, 29), ["USD"], 503, None, later),
        (9, "SEK", "day", None, dt.date(2024, 1, 29), ["USD"], 200, '{"date":"2024-01-29","rates":[1,2]}', t),
        (10, "NOK", "day", None, dt.date(2024, 1, 29), ["USD"], 200, day("2024-13-45", {"USD": 0.1}), t),
        (11, "DKK", "day", None, dt.date(2024, 1, 29), ["USD"], 200, day("2024-01-29", {"USD": True}), t),
    ]
    return rows


def test_made_up_responses_match_plain_reading(spark):
    rows = made_up_responses()
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    dicts = [dict(zip(schemas.RESPONSES.fieldNames(), r)) for r in rows]
    assert spark_view(df) == brute(dicts)


def test_made_up_specifics(spark):
    df = spark.createDataFrame(made_up_responses(), schemas.RESPONSES)
    day = {(r.target_currency): r for r in resp.day_payload_rows(df).collect()}
    assert set(day) == {"USD", "GBP"} and day["USD"].exchange_rate == 1.09
    assert day["USD"].rate_date == dt.date(2024, 1, 26) and day["USD"].response_id == 2
    outcomes = {r.response_id: r.outcome for r in resp.latest_responses(df).collect()}
    assert outcomes[3] == "failed" and outcomes[4] == "no_data" and outcomes[5] == "malformed"
    assert outcomes[8] == "failed" and outcomes[9] == outcomes[10] == outcomes[11] == "malformed"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_landed_responses_match_plain_reading(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = analytics._responses(spark, root)
    dicts = [r.asDict() for r in df.collect()]
    assert spark_view(df) == brute(dicts)


def test_day_request_of_a_no_data_date_is_blocked(spark):
    from fxloom.plans import loads
    df = spark.createDataFrame(made_up_responses(), schemas.RESPONSES)
    assert loads.daily_batch(df.where("response_id in (1, 2, 4)"), dt.date(2024, 1, 27)).count() == 0
    with pytest.raises(loads.UnusableResponses):
        loads.daily_batch(df, dt.date(2024, 1, 27))


def test_derived_response_queries_match_plain_reading(spark, sf001):
    from fxloom.operators import staging
    df = analytics._responses(spark, sf001)
    dicts = [r.asDict() for r in df.collect()]
    latest, day, rng, _ = brute(dicts)
    rows = day + rng
    bases, targets = {"EUR", "USD", "INR"}, {"USD", "GBP", "JPY", "CHF", "CAD", "AUD", "CNY", "BRL", "SEK", "NOK",
                                             "DKK", "MXN", "SGD", "HKD"}
    got = sorted(tuple(r) for r in analytics.configured_pairs(spark, sf001).collect())
    assert got == sorted(r for r in rows if r[1] in bases and r[2] in targets)

    as_of = dt.date(2025, 6, 30)
    got = sorted(tuple(r) for r in analytics.load_window_rows(spark, sf001, as_of).collect())
    assert got == sorted(r for r in rng if as_of - dt.timedelta(days=730) <= r[0] <= as_of)

    offers = defaultdict(list)
    for r in rows:
        offers[r[:3]].append(r)
    expected = sorted((k[0], k[1], k[2], len(v), len({x[5] for x in v}), len({x[3] for x in v}),
                       min(x[3] for x in v), max(x[3] for x in v)) for k, v in offers.items() if len(v) > 1)
    assert sorted(tuple(r) for r in analytics.batch_key_conflicts(spark, sf001).collect()) == expected

    by_date = defaultdict(lambda: (set(), set()))
    outcome_of = {rid: (base, kind, outcome) for rid, base, kind, outcome, _ in latest}
    for d in dicts:
        if d["response_id"] in outcome_of and d["request_kind"] == "day":
            base, _, outcome = outcome_of[d["response_id"]]
            if outcome == "no_data":
                by_date[d["requested_date"]][0].add(base)
            elif outcome == "data":
                by_date[d["requested_date"]][1].add(base)
    expected = sorted((k, len(v[0]), len(v[1])) for k, v in by_date.items() if v[0])
    assert sorted(tuple(r) for r in analytics.no_data_dates(spark, sf001).collect()) == expected

    audit = defaultdict(lambda: [0, set(), 0])
    for d in dicts:
        g = audit[(d["loaded_at"].date(), d["request_kind"], d["status"])]
        g[0] += 1
        g[1].add(_key(d))
        g[2] += len(d["body"]) if d["body"] is not None else 0
    expected = sorted((k[0], k[1], k[2], v[0], len(v[1]), v[2]) for k, v in audit.items())
    assert sorted(tuple(r) for r in analytics.landing_audit(spark, sf001).collect()) == expected

    coverage = []
    for d in dicts:
        if d["response_id"] not in outcome_of or outcome_of[d["response_id"]][2] != "data":
            continue
        base = outcome_of[d["response_id"]][0]
        wanted = {t.strip(" ").upper() for t in d["requested_targets"]} - {base}
        body = json.loads(d["body"])
        maps = [body["rates"]] if d["request_kind"] == "day" else list(body["rates"].values())
        missing_per = [wanted - {c.strip(" ").upper() for c in m} for m in maps]
        missing = sorted(set().union(*missing_per)) if missing_per else []
        if missing:
            coverage.append((d["response_id"], len(wanted), missing, sum(len(m) for m in missing_per)))
    got = sorted((r.response_id, r.requested, list(r.missing_targets), r.missing_cells)
                 for r in analytics.request_coverage(spark, sf001).collect())
    assert got == sorted(coverage)

    landed = {}
    for r in rows:
        k = r[:3]
        if k not in landed or (r[4], r[5]) > (landed[k][4], landed[k][5]):
            landed[k] = r
    stored = {(r.rate_date, r.base_currency, r.target_currency): r.exchange_rate
              for r in staging.deduplicated_rates(analytics._raw(spark, sf001)).collect()}
    expected = sorted((k[0], k[1], k[2], v[3], stored.get(k), v[5], "missing" if k not in stored else "different")
                      for k, v in landed.items() if stored.get(k) != v[3])
    got = sorted(tuple(r) for r in analytics.raw_landing_reconciliation(spark, sf001).collect())
    assert got == expected
