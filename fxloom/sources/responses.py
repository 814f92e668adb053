"""Landed rate-service responses: resolution, classification and flattening.

A request is identified by its normalised base, kind, range start, requested
date and the set of requested targets.  The latest landed response of each
request counts.  Bodies are validated and parsed with explicit schemas and
built-in JSON and higher-order functions, so everything runs in the JVM; values
are read as text and cast, because a quoted number must count and a typed map
would turn NULL on one such value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.functions.codes import DEFAULT_BASES, DEFAULT_TARGETS, normalise_code
from fxloom.sources import schemas

DATA, NO_DATA, FAILED, MALFORMED = "data", "no_data", "failed", "malformed"
DAY, RANGE = "day", "range"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _is_number(text: Column) -> Column:
    return text.isNotNull() & text.rlike(_NUMBER) & text.try_cast(T.DoubleType()).isNotNull()


def _is_iso_date(text: Column) -> Column:
    return text.isNotNull() & text.rlike(_ISO_DATE) & text.try_cast(T.DateType()).isNotNull()


def _numeric_map(m: Column) -> Column:
    return F.forall(F.map_values(m), _is_number)


def request_columns() -> list[Column]:
    """Columns that identify a request; targets as a sorted set."""
    return [
        normalise_code("base_currency").alias("request_base"),
        F.col("request_kind"),
        F.col("range_start"),
        F.col("requested_date"),
        F.array_sort(F.array_distinct("requested_targets")).alias("request_targets"),
    ]


REQUEST_KEY = ["request_base", "request_kind", "range_start", "requested_date", "request_targets"]


def classify(responses: DataFrame) -> DataFrame:
    """Responses with request identity, parsed bodies, ``outcome`` and ``reason``.

    ``reason`` is NULL for usable responses and for 404s; otherwise
    ``bad_status``, ``invalid_json`` or ``bad_rates``.
    """
    body = F.col("body")
    day = F.from_json(body, schemas.DAY_BODY)
    rng = F.from_json(body, schemas.RANGE_BODY)
    # As the only element of an array, so that text after the value is an error.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    valid_json = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)) == 1
    is_object = F.json_object_keys(body).isNotNull()
    day_ok = (
        is_object & day["rates"].isNotNull() & _is_iso_date(day["date"]) & _numeric_map(day["rates"])
    )
    range_ok = (
        is_object
        & rng["rates"].isNotNull()
        & F.forall(F.map_keys(rng["rates"]), _is_iso_date)
        & F.forall(F.map_values(rng["rates"]), lambda m: m.isNotNull() & _numeric_map(m))
    )
    usable = valid_json & F.when(F.col("request_kind") == DAY, day_ok).when(F.col("request_kind") == RANGE, range_ok)
    status = F.col("status")
    reason = (
        F.when(status == 404, F.lit(None).cast("string"))
        .when(status != 200, F.lit("bad_status"))
        .when(~F.coalesce(valid_json, F.lit(False)), F.lit("invalid_json"))
        .when(~F.coalesce(usable, F.lit(False)), F.lit("bad_rates"))
    )
    outcome = (
        F.when(status == 404, NO_DATA)
        .when(status != 200, FAILED)
        .when(F.coalesce(usable, F.lit(False)), DATA)
        .otherwise(MALFORMED)
    )
    return responses.select(
        "*", *request_columns(),
        F.when(F.col("request_kind") == DAY, day).alias("day_body"),
        F.when(F.col("request_kind") == RANGE, rng).alias("range_body"),
        outcome.alias("outcome"), reason.alias("reason"),
    )


def resolve(responses: DataFrame) -> DataFrame:
    """Classified responses with ``_latest`` (the one that counts) and ``superseded``.

    One window over the request identity: the shuffle is by request, and a
    request holds only its few replays.
    """
    classified = classify(responses)
    w = Window.partitionBy(*REQUEST_KEY)
    order = w.orderBy(F.col("loaded_at").desc(), F.col("response_id").desc())
    return classified.select(
        "*",
        (F.row_number().over(order) == 1).alias("_latest"),
        (F.count(F.lit(1)).over(w) - 1).alias("superseded"),
        F.max("loaded_at").over(w).alias("_last_landed"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per request: its counted response, outcome and number of other responses."""
    return resolve(responses).where("_latest").select(
        "response_id", F.col("request_base").alias("base_currency"), "request_kind", "range_start",
        "requested_date", "status", "outcome", F.col("superseded").cast("long").alias("superseded"),
    )


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Every failed or unusable landed response, and whether its request landed again later."""
    return resolve(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "base_currency", "request_kind", "requested_date", "status", "reason",
        (F.col("_last_landed") > F.col("loaded_at")).alias("retried"),
    )


def _requested(col: str = "requested_targets") -> Column:
    return F.transform(F.col(col), lambda x: F.upper(F.trim(x)))


def _counted(responses: DataFrame, kind: str) -> DataFrame:
    return resolve(responses).where(
        F.col("_latest") & (F.col("outcome") == DATA) & (F.col("request_kind") == kind)
    )


def day_rows(resolved: DataFrame, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rate rows of counted single-day responses; ``carry`` names extra columns to keep."""
    entry = F.explode(F.col("day_body.rates")).alias("code", "value")
    exploded = resolved.select(
        F.col("day_body.date").cast("date").alias("rate_date"),
        F.col("request_base").alias("base_currency"),
        _requested().alias("_wanted"), "loaded_at", "response_id", *carry, entry,
    )
    return _typed(exploded, carry)


def range_rows(resolved: DataFrame, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rate rows of counted date-range responses, one per date key and entry."""
    by_date = resolved.select(
        F.col("request_base").alias("base_currency"), _requested().alias("_wanted"), "loaded_at", "response_id",
        *carry, F.explode(F.col("range_body.rates")).alias("_date", "_rates"),
    )
    exploded = by_date.select(
        F.col("_date").cast("date").alias("rate_date"), "base_currency", "_wanted", "loaded_at", "response_id",
        *carry, F.explode("_rates").alias("code", "value"),
    )
    return _typed(exploded, carry)


def _typed(exploded: DataFrame, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    target = normalise_code("code")
    return (
        exploded.withColumn("target_currency", target)
        .where(F.array_contains(F.col("_wanted"), F.col("target_currency"))
               & (F.col("target_currency") != F.col("base_currency")))
        .select(
            "rate_date", "base_currency", "target_currency",
            F.col("value").cast("double").alias("exchange_rate"), "loaded_at", "response_id", *carry,
        )
    )


def day_payload_rows(responses: DataFrame) -> DataFrame:
    """Rows of counted single-day responses, dated by the body's own date."""
    return day_rows(_counted(responses, DAY))


def range_payload_rows(responses: DataFrame) -> DataFrame:
    """Rows of counted date-range responses; dates outside the span are kept."""
    return range_rows(_counted(responses, RANGE))


def payload_rows(responses: DataFrame) -> DataFrame:
    """Rows of every counted data response, day and range, from one resolution."""
    resolved = resolve(responses).where(F.col("_latest") & (F.col("outcome") == DATA))
    return day_rows(resolved.where(F.col("request_kind") == DAY)).unionByName(
        range_rows(resolved.where(F.col("request_kind") == RANGE))
    )


def configured_pairs(rows: DataFrame, bases: tuple[str, ...] = DEFAULT_BASES,
                     targets: tuple[str, ...] = DEFAULT_TARGETS) -> DataFrame:
    """Payload rows of the configured bases and targets only."""
    return rows.where(F.col("base_currency").isin(*bases) & F.col("target_currency").isin(*targets))


def load_window_rows(rows: DataFrame, as_of: dt.date, days: int = 730) -> DataFrame:
    """Payload rows dated from ``as_of`` minus ``days`` through ``as_of``."""
    return rows.where(F.col("rate_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))


def batch_key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys offered more than once, with responses, distinct rates and extremes.

    Offers are shuffled once, by key.  The first offer of each response is marked there, so that only one
    distinct count is left, which works on the same partitioning; two would copy every offer three times.
    """
    key = ["rate_date", "base_currency", "target_currency"]
    is_first = F.row_number().over(Window.partitionBy(*key, "response_id").orderBy("exchange_rate")) == 1
    return (
        rows.select(*key, "exchange_rate", "response_id").repartition(*key).withColumn("_first", is_first)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.count_if(F.col("_first") & F.col("response_id").isNotNull()).alias("responses"),
            F.count_distinct("exchange_rate").alias("distinct_rates"),
            F.min("exchange_rate").alias("min_rate"),
            F.max("exchange_rate").alias("max_rate"),
        )
        .where(F.col("offers") > 1)
    )


def latest_offer_per_key(rows: DataFrame) -> DataFrame:
    """One offered row per key: the latest-landed response's (ties: larger id)."""
    best = F.max_by(F.struct("exchange_rate", "loaded_at", "response_id"), F.struct("loaded_at", "response_id"))
    key = ["rate_date", "base_currency", "target_currency"]
    # Shuffled first, so that no task sorts a whole input split to combine keys that seldom repeat in it.
    return (
        rows.repartition(*key).groupBy(*key)
        .agg(best.alias("_b"))
        .select("rate_date", "base_currency", "target_currency",
                "_b.exchange_rate", "_b.loaded_at", "_b.response_id")
    )


def no_data_dates(responses: DataFrame) -> DataFrame:
    """Requested dates with a no-data day request, with bases lacking and having data."""
    latest = resolve(responses).where(F.col("_latest") & (F.col("request_kind") == DAY))
    base = F.col("request_base")
    return (
        latest.groupBy("requested_date")
        .agg(
            F.count_distinct(F.when(F.col("outcome") == NO_DATA, base)).alias("bases_no_data"),
            F.count_distinct(F.when(F.col("outcome") == DATA, base)).alias("bases_with_data"),
        )
        .where(F.col("bases_no_data") > 0)
    )


def landing_audit(responses: DataFrame) -> DataFrame:
    """Responses, distinct requests and body characters per landing day, kind and status."""
    key = F.concat_ws(
        "|", normalise_code("base_currency"), F.col("request_kind"),
        F.coalesce(F.col("range_start").cast("string"), F.lit("")),
        F.coalesce(F.col("requested_date").cast("string"), F.lit("")),
        F.array_join(F.array_sort(F.array_distinct("requested_targets")), ",", ""),
    )
    return responses.groupBy(
        F.to_date("loaded_at").alias("landing_date"), "request_kind", "status"
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(key).alias("requests"),
        F.sum(F.coalesce(F.length("body"), F.lit(0))).cast("long").alias("body_chars"),
    )


def request_coverage(responses: DataFrame) -> DataFrame:
    """Counted data responses whose body lacks some requested targets."""
    resolved = resolve(responses).where(F.col("_latest") & (F.col("outcome") == DATA))
    base = F.col("request_base")
    wanted = F.array_distinct(F.filter(_requested(), lambda x: x != base))

    def keys(m: Column) -> Column:
        return F.transform(F.map_keys(m), lambda k: F.upper(F.trim(k)))

    day_missing = F.array_except(wanted, keys(F.col("day_body.rates")))
    per_date = F.transform(F.map_values(F.col("range_body.rates")), lambda m: F.array_except(wanted, keys(m)))
    range_missing = F.array_distinct(F.flatten(per_date))
    range_cells = F.aggregate(per_date, F.lit(0).cast("long"), lambda acc, a: acc + F.size(a))
    is_day = F.col("request_kind") == DAY
    return (
        resolved.select(
            "response_id",
            F.size(wanted).cast("long").alias("requested"),
            F.array_sort(F.when(is_day, day_missing).otherwise(range_missing)).alias("missing_targets"),
            F.when(is_day, F.size(day_missing).cast("long")).otherwise(range_cells).alias("missing_cells"),
        )
        .where(F.size("missing_targets") > 0)
    )


def raw_landing_reconciliation(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Landed keys missing from the current rates or stored with another rate."""
    landed = latest_offer_per_key(rows)
    stored = current.select("rate_date", "base_currency", "target_currency",
                            F.col("exchange_rate").alias("stored_rate"))
    key = ["rate_date", "base_currency", "target_currency"]
    status = F.when(F.col("stored_rate").isNull(), "missing").otherwise("different")
    return (
        landed.join(stored, key, "left")
        .where(F.col("stored_rate").isNull() | (F.col("stored_rate") != F.col("exchange_rate")))
        .select(*key, F.col("exchange_rate").alias("landed_rate"), "stored_rate", "response_id",
                status.alias("status"))
    )
