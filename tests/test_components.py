"""Components of long chains of currencies."""

from __future__ import annotations

from fxloom.operators import graph


def test_long_chain_is_one_component(spark):
    codes = [f"C{i:03d}" for i in range(200)]
    rows = [*zip(codes, codes[1:], strict=False), ("XAA", "XAA")]
    got = graph.currency_components(spark.createDataFrame(rows, "base_currency string, target_currency string"))
    assert {tuple(r) for r in got.collect()} == {(c, "C000", 200) for c in codes} | {("XAA", "XAA", 1)}
