"""Explicit schemas of every stored relation and payload; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
RAW_COLUMNS = [f.name for f in RAW_RATES.fields]

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("requested_targets", T.ArrayType(T.StringType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CURRENCY_META = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("currency_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("currency_symbol", T.StringType()),
    T.StructField("is_major", T.BooleanType()),
])

# Response bodies.  Values are read as text and cast afterwards: a quoted
# number such as "1.0831" must count, and a typed map would turn the whole
# object NULL on one quoted value.
DAY_BODY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.StringType())),
])
RANGE_BODY = T.StructType([
    T.StructField("rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
])

# Typed rate rows parsed out of responses.
PAYLOAD_ROWS = T.StructType(RAW_RATES.fields + [T.StructField("response_id", T.LongType())])
