"""Write properties of the load, publish and streaming jobs on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from fxloom.plans import loads, raw_table
from fxloom.sources import schemas
from fxloom.streaming import ingest

D = dt.date
T0 = dt.datetime(2024, 2, 1, 8, 0)
T1 = dt.datetime(2024, 2, 2, 8, 0)


def write_raw(spark, path, rows):
    spark.createDataFrame(rows, schemas.RAW_RATES).write.partitionBy("rate_date").parquet(path)


def table_rows(spark, path):
    return sorted(tuple(r) for r in raw_table.read_raw(spark, path).collect())


def batch(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_RATES)


def test_replace_dates_is_idempotent_and_keeps_other_dates(spark, tmp_path):
    path = str(tmp_path / "raw")
    write_raw(spark, path, [
        (D(2024, 1, 2), "EUR", "USD", 1.1, T0), (D(2024, 1, 2), "eur", "USD", 1.0, T0),
        (D(2024, 1, 2), "XAF", "ZAR", 3.0, T0), (D(2024, 1, 3), "EUR", "USD", 1.2, T0),
    ])
    new = [(D(2024, 1, 2), "EUR", "USD", 1.5, T1), (D(2024, 1, 2), "USD", "JPY", 150.0, T1)]
    out = raw_table.replace_dates(spark, path, batch(spark, new), str(tmp_path / "run1"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(new)
    once = table_rows(spark, path)
    assert once == sorted(new + [(D(2024, 1, 3), "EUR", "USD", 1.2, T0)])
    raw_table.replace_dates(spark, path, batch(spark, new), str(tmp_path / "run2")).count()
    assert table_rows(spark, path) == once
    empty = raw_table.replace_dates(spark, path, batch(spark, []), str(tmp_path / "run3"))
    assert empty.count() == 0 and table_rows(spark, path) == once


def test_rejected_batch_leaves_table_intact(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = [(D(2024, 1, 2), "EUR", "USD", 1.1, T0)]
    write_raw(spark, path, rows)
    dup = [(D(2024, 1, 2), "EUR", "GBP", 0.8, T1), (D(2024, 1, 2), " eur", "GBP", 0.9, T1)]
    with pytest.raises(raw_table.BatchRejected):
        raw_table.replace_dates(spark, path, batch(spark, dup), str(tmp_path / "run"))
    with pytest.raises(raw_table.BatchRejected):
        raw_table.replace_dates(spark, path, batch(spark, [(D(2024, 1, 2), "EUR", "GBP", None, T1)]),
                                str(tmp_path / "run2"))
    assert table_rows(spark, path) == rows


def test_insert_if_absent_keeps_stored_rows(spark, tmp_path):
    path = str(tmp_path / "raw")
    write_raw(spark, path, [(D(2024, 1, 2), " eur", "USD", 1.1, T0)])
    offered = [(D(2024, 1, 2), "EUR", "USD", 9.9, T1), (D(2024, 1, 3), "EUR", "USD", 1.2, T1)]
    appended = raw_table.insert_if_absent(spark, path, batch(spark, offered), str(tmp_path / "run1"))
    assert [tuple(r) for r in appended.collect()] == [offered[1]]
    assert table_rows(spark, path) == sorted([(D(2024, 1, 2), " eur", "USD", 1.1, T0), offered[1]])
    again = raw_table.insert_if_absent(spark, path, batch(spark, offered), str(tmp_path / "run2"))
    assert again.count() == 0 and len(table_rows(spark, path)) == 2


def test_purge_removes_rows_and_emptied_dates(spark, tmp_path):
    path = str(tmp_path / "raw")
    write_raw(spark, path, [
        (D(2022, 1, 3), "GBP", "USD", 1.3, T0), (D(2022, 1, 3), "EUR", "GBP", 0.85, T0),
        (D(2022, 1, 4), "gbp ", "USD", 1.31, T0), (D(2022, 1, 4), "GBP", "JPY", 150.0, T0),
    ])
    out = loads.base_purge(spark, path, "GBP").collect()
    assert [(r.base_currency, r.total_rows) for r in out] == [("EUR", 1)]
    assert table_rows(spark, path) == [(D(2022, 1, 3), "EUR", "GBP", 0.85, T0)]
    assert not os.path.exists(os.path.join(path, "rate_date=2022-01-04"))
    again = loads.base_purge(spark, path, "GBP").collect()
    assert [(r.base_currency, r.total_rows) for r in again] == [("EUR", 1)]


def range_response(rid, base, start, end, rates, status=200, loaded=T1):
    body = json.dumps({"amount": 1.0, "base": base, "rates": rates}) if status == 200 else "error"
    targets = sorted({c for m in rates.values() for c in m}) or ["USD"]
    return (rid, base, "range", start, end, targets, status, body, loaded)


def day_response(rid, base, requested, body_date, rates, status=200, loaded=T1):
    body = json.dumps({"amount": 1.0, "base": base, "date": body_date, "rates": rates})
    if status == 404:
        body = '{"message":"not found"}'
    return (rid, base, "day", None, requested, sorted(rates) or ["USD"], status, body, loaded)


def test_backfill_refuses_failed_ranges_and_counts_keys(spark, tmp_path):
    path = str(tmp_path / "raw")
    write_raw(spark, path, [(D(2024, 1, 2), "EUR", "USD", 1.1, T0)])
    good = range_response(1, "EUR", D(2024, 1, 1), D(2024, 1, 5),
                          {"2024-01-02": {"USD": 9.9}, "2024-01-03": {"USD": 1.2, "GBP": "0.86"}})
    failed = range_response(2, "USD", D(2024, 1, 1), D(2024, 1, 5), {"2024-01-02": {"JPY": 1.0}}, status=500)
    with pytest.raises(loads.UnusableResponses):
        loads.backfill_load(spark, path, spark.createDataFrame([good, failed], schemas.RESPONSES), D(2024, 1, 5))
    assert table_rows(spark, path) == [(D(2024, 1, 2), "EUR", "USD", 1.1, T0)]
    landed = spark.createDataFrame([good], schemas.RESPONSES)
    first = loads.backfill_load(spark, path, landed, D(2024, 1, 5)).first()
    assert (first.offered, first.inserted, first.skipped) == (3, 2, 1)
    second = loads.backfill_load(spark, path, landed, D(2024, 1, 5)).first()
    assert (second.offered, second.inserted, second.skipped) == (3, 0, 3)
    assert len(table_rows(spark, path)) == 3


def _landing(spark, folder, chunks):
    for rows in chunks:
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def _stream_inputs():
    """Made-up day responses: a correction, a weekend request and a late 404 that blocks a date."""
    late = T1 + dt.timedelta(days=40)
    return [
        [day_response(1, "EUR", D(2024, 1, 5), "2024-01-05", {"USD": 1.1, "GBP": 0.86}, loaded=T1),
         day_response(2, "USD", D(2024, 1, 5), "2024-01-05", {"JPY": 150.0}, loaded=T1)],
        [day_response(3, "EUR", D(2024, 1, 6), "2024-01-05", {"USD": 1.11}, loaded=T1 + dt.timedelta(hours=1)),
         day_response(4, "EUR", D(2024, 1, 5), "2024-01-05", {"USD": 1.2, "GBP": 0.87},
                      loaded=T1 + dt.timedelta(hours=2))],
        [day_response(5, "EUR", D(2024, 1, 8), "2024-01-08", {"USD": 1.3}, loaded=T1),
         day_response(6, "INR", D(2024, 1, 8), "2024-01-08", {}, status=404, loaded=late)],
    ]


def test_incremental_ingest_does_not_depend_on_batching(spark, tmp_path):
    base_rows = [(D(2024, 1, 5), "XAF", "ZAR", 3.0, T0), (D(2024, 1, 8), "EUR", "USD", 1.25, T0),
                 (D(2024, 1, 9), "EUR", "USD", 1.26, T0)]
    results = []
    for name, chunks in (("split", _stream_inputs()), ("whole", [sum(_stream_inputs(), [])])):
        table = str(tmp_path / name / "raw")
        write_raw(spark, table, base_rows)
        landing = str(tmp_path / name / "landing")
        _landing(spark, landing, chunks)
        state = str(tmp_path / name / "state")
        out = sorted(tuple(r) for r in ingest.incremental_ingest(spark, landing, table, state).collect())
        again = sorted(tuple(r) for r in ingest.incremental_ingest(spark, landing, table, state).collect())
        assert again == out
        results.append((out, table_rows(spark, table)))
    assert results[0] == results[1]
    out, rows = results[0]
    # The weekend request repeats Friday's date; the later landed offer of its pair stays.
    assert out == [(D(2024, 1, 5), 3)]
    assert (D(2024, 1, 8), "EUR", "USD", 1.25, T0) in rows and (D(2024, 1, 9), "EUR", "USD", 1.26, T0) in rows
    assert [r for r in rows if r[:3] == (D(2024, 1, 5), "EUR", "USD")] == [
        (D(2024, 1, 5), "EUR", "USD", 1.2, T1 + dt.timedelta(hours=2))]
    assert not any(r[0] == D(2024, 1, 5) and r[1] == "XAF" for r in rows)


def test_streaming_results_equal_batch_results(spark, tmp_path):
    from fxloom.sources import responses as resp
    chunks = _stream_inputs()
    landing = str(tmp_path / "landing")
    _landing(spark, landing, chunks)
    latest = ingest.streaming_latest_rates(spark, landing, str(tmp_path / "s1"))
    counts = ingest.streaming_quote_counts(spark, landing, str(tmp_path / "s2"))
    everything = spark.createDataFrame(sum(chunks, []), schemas.RESPONSES)
    cand = resp.payload_rows(everything)
    best = F.max_by(F.struct("exchange_rate", "loaded_at", "response_id"),
                    F.struct("rate_date", "loaded_at", "response_id"))
    expected = cand.groupBy("base_currency", "target_currency").agg(
        F.max("rate_date").alias("rate_date"), best.alias("_b")).select(
        "base_currency", "target_currency", "rate_date", "_b.exchange_rate", "_b.loaded_at", "_b.response_id")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, expected.collect()))
    expected_counts = cand.groupBy("rate_date", "base_currency").agg(
        F.count_distinct("target_currency").alias("targets"), F.count_distinct("response_id").alias("responses"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected_counts.collect()))


def test_ingest_stopped_within_a_batch_ends_like_an_undisturbed_run(spark, tmp_path, monkeypatch):
    d = D(2024, 1, 5)
    # The second response corrects the payload date of the first, so 2024-01-04 gets its old row back.
    responses = [day_response(1, "EUR", d, "2024-01-04", {"USD": 1.2}),
                 day_response(2, "EUR", d, "2024-01-05", {"USD": 1.3}, loaded=T1)]

    def land(folder, rows):
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(folder)

    tables = {}
    for name in ("whole", "stopped"):
        landing, table, state = (str(tmp_path / name / x) for x in ("landing", "raw", "state"))
        write_raw(spark, table, [(D(2024, 1, 4), "EUR", "USD", 1.1, T0)])
        land(landing, responses[:1])
        ingest.incremental_ingest(spark, landing, table, state).count()
        land(landing, responses[1:])
        if name == "stopped":
            write = ingest._State.overwrite_partitions

            def stop_after_contributions(self, df, part, *by):
                write(self, df, part, *by)
                if part == "contrib":
                    raise RuntimeError("stopped")

            with monkeypatch.context() as patched:
                patched.setattr(ingest._State, "overwrite_partitions", stop_after_contributions)
                with pytest.raises(Exception, match="stopped"):
                    ingest.incremental_ingest(spark, landing, table, state)
        ingest.incremental_ingest(spark, landing, table, state).count()
        tables[name] = table_rows(spark, table)
    assert tables["stopped"] == tables["whole"]
    assert len(tables["whole"]) == 2
