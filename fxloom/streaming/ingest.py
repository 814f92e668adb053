"""Structured Streaming over landed responses.

Responses arrive as Parquet files in a landing folder and are read with
``readStream`` and an explicit schema.  Each micro-batch goes through
``foreachBatch``, which keeps its state as tables under a state folder:

* ``log``: every response read, partitioned by requested date and micro-batch
  id and overwritten per pair of them, so a replayed batch rewrites itself
  instead of adding twice, and re-resolving a date reads only its partitions;
* ``contrib``: the payload rows each requested date contributes, rewritten for
  the requested dates a batch touches after re-resolving their requests over
  the whole log.  A request landed months late or corrected later therefore
  replaces what it superseded, whatever the batch split.

The stream's own checkpoint records committed batches, so a restart neither
loses nor repeats input; every state write is an overwrite of what the batch
owns.  What a batch read and derived is fixed in its staging folder before the
tables change, and a replay of a stopped batch takes what is complete there, so
it leaves the same state as an undisturbed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.plans import raw_table
from fxloom.sources import responses as resp
from fxloom.sources import schemas

_SENTINEL = "_placeholder"


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landed responses as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.RESPONSES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class _State:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        return raw_table.table_exists(self.spark, self.path(name))

    def read(self, name: str, schema) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str, *by: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(self.path(name)))

    def stage(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Fix ``df`` for this batch; a replayed batch gets what it fixed before it was stopped."""
        folder = f"{self.folder}/_staging/{batch_id}"
        if raw_table.table_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        return raw_table.stage(df, folder, name)


def _extend(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in fields])


_LOG = _extend(schemas.RESPONSES, ("batch_id", T.LongType()))
_CONTRIB = _extend(schemas.PAYLOAD_ROWS, ("requested_date", T.DateType()), ("request_kind", T.StringType()),
                   (_SENTINEL, T.BooleanType()))
#: Which requested dates carry a payload date; NULL where a requested date carries none.
_CARRIERS = "rate_date date, requested_date date"
_ORIGINALS = _extend(schemas.RAW_RATES, (_SENTINEL, T.BooleanType()))


def _log_batch(state: _State, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch to the log (idempotently); return the requested dates it touches."""
    state.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), "log",
                               "requested_date", "batch_id")
    return batch.select("requested_date").distinct()


def _contributions(log: DataFrame, touched: DataFrame, day_only: bool) -> DataFrame:
    """Contributed rows of the touched requested dates, plus one placeholder per date.

    Requests are resolved over the whole log of those dates.  For day loads a
    requested date with any no-data request contributes nothing.
    """
    history = log.join(touched, "requested_date", "left_semi").drop("batch_id")
    if day_only:
        history = history.where(F.col("request_kind") == resp.DAY)
    resolved = resp.resolve(history).where("_latest")
    data = resolved.where(F.col("outcome") == resp.DATA)
    if day_only:
        blocked = resolved.where(F.col("outcome") == resp.NO_DATA).select("requested_date").distinct()
        data = data.join(blocked, "requested_date", "left_anti")
    cols = ["requested_date", "request_kind"]
    day = resp.day_rows(data.where(F.col("request_kind") == resp.DAY), carry=cols)
    rng = resp.range_rows(data.where(F.col("request_kind") == resp.RANGE), carry=cols)
    rows = day.unionByName(rng).withColumn(_SENTINEL, F.lit(False))
    placeholders = touched.select(
        F.lit(None).cast("date").alias("rate_date"), F.lit(None).cast("string").alias("base_currency"),
        F.lit(None).cast("string").alias("target_currency"), F.lit(None).cast("double").alias("exchange_rate"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit(None).cast("long").alias("response_id"),
        "requested_date", F.lit(None).cast("string").alias("request_kind"), F.lit(True).alias(_SENTINEL),
    )
    return rows.unionByName(placeholders)


def _quarantine(log: DataFrame, touched: DataFrame) -> DataFrame:
    history = log.join(touched, "requested_date", "left_semi").drop("batch_id")
    return resp.resolve(history.where(F.col("request_kind") == resp.DAY)).where(
        F.col("_latest") & F.col("outcome").isin(resp.FAILED, resp.MALFORMED)
    ).select("response_id", "requested_date", "outcome", "reason")


def _update_contrib(state: _State, touched: DataFrame, batch_id: int, day_only: bool) -> tuple[DataFrame, DataFrame]:
    """Rewrite ``contrib`` for the touched dates; return (rows before, rows after) of those dates."""
    log = state.read("log", _LOG)
    before = state.stage(
        state.read("contrib", _CONTRIB).join(touched, "requested_date", "left_semi"), "contrib_before", batch_id)
    after = state.stage(_contributions(log, touched, day_only), "contrib_after", batch_id)
    state.overwrite_partitions(after, "contrib", "requested_date")
    if day_only:
        state.overwrite_partitions(
            state.stage(_quarantine(log, touched), "quarantine", batch_id)
            .unionByName(touched.select(F.lit(None).cast("long").alias("response_id"), "requested_date",
                                        F.lit(None).cast("string").alias("outcome"),
                                        F.lit(None).cast("string").alias("reason"))),
            "quarantine", "requested_date")
    real = ~F.col(_SENTINEL)
    return before.where(real), after.where(real)


def incremental_ingest(spark: SparkSession, landing: str, table: str, state_folder: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Apply landed single-day responses to the raw table as a stream.

    For every payload date that contributing requests carry, the table holds
    one row per pair they offer, the latest landed: a weekend request repeats
    Friday's rates.  An index from payload to requested dates (``carriers``)
    tells which partitions of ``contrib`` to read for them.  The table's
    earlier rows of that date are kept aside once (``originals``) so a date
    that stops being carried gets them back.  Returns one row per carried date
    with the table's final row count.
    """
    state = _State(spark, state_folder)
    raw_table.create_raw_table(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _log_batch(state, batch.where(F.col("request_kind") == resp.DAY), batch_id)
        touched = state.stage(touched, "touched", batch_id)
        before, after = _update_contrib(state, touched, batch_id, day_only=True)
        dates = state.stage(before.select("rate_date").unionByName(after.select("rate_date")).distinct(), "dates", batch_id)
        state.overwrite_partitions(
            after.select("rate_date", "requested_date").distinct().unionByName(
                touched.select(F.lit(None).cast("date").alias("rate_date"), "requested_date")),
            "carriers", "requested_date")
        carriers = state.read("carriers", _CARRIERS).join(dates, "rate_date", "left_semi")
        # At most one value per calendar day, so that only those partitions are read.
        requested = [r.requested_date for r in carriers.select("requested_date").distinct().collect()]
        contrib = state.read("contrib", _CONTRIB).where(F.col("requested_date").isin(requested) & ~F.col(_SENTINEL))
        # Keep the table's rows of newly affected dates aside, once per date.
        originals = state.read("originals", _ORIGINALS)
        new_dates = dates.join(originals.select("rate_date").distinct(), "rate_date", "left_anti")
        kept = raw_table.read_raw(spark, table).join(new_dates, "rate_date", "left_semi").withColumn(
            _SENTINEL, F.lit(False))
        marks = new_dates.select("rate_date", *[F.lit(None).cast(f.dataType).alias(f.name)
                                               for f in schemas.RAW_RATES.fields if f.name != "rate_date"],
                                 F.lit(True).alias(_SENTINEL))
        state.overwrite_partitions(state.stage(kept.unionByName(marks), "originals_new", batch_id),
                                   "originals", "rate_date")
        carried = resp.latest_offer_per_key(contrib.join(dates, "rate_date", "left_semi")).select(*schemas.RAW_COLUMNS)
        carried_dates = carried.select("rate_date").distinct()
        restored = (state.read("originals", _ORIGINALS).where(~F.col(_SENTINEL))
                    .join(dates, "rate_date", "left_semi").join(carried_dates, "rate_date", "left_anti")
                    .select(*schemas.RAW_COLUMNS))
        final = state.stage(carried.unionByName(restored), "final", batch_id)
        emptied = [r.rate_date for r in dates.join(final.select("rate_date").distinct(), "rate_date", "left_anti")
                   .collect()]
        if final.limit(1).count():
            (final.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("rate_date").parquet(table))
        raw_table._drop_dates(spark, table, emptied)

    _run(read_landing(spark, landing, files_per_batch), handle, state.path("_checkpoint"))
    touched_dates = state.read("carriers", _CARRIERS).where(F.col("rate_date").isNotNull()).select("rate_date").distinct()
    return (raw_table.read_raw(spark, table).join(touched_dates, "rate_date", "left_semi")
            .groupBy("rate_date").agg(F.count(F.lit(1)).alias("rows")))


def _candidates_stream(spark: SparkSession, landing: str, state: _State, files_per_batch: int,
                       on_batch) -> None:
    """Run the stream, keeping ``contrib`` (day and range candidates); call ``on_batch(before, after)``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = state.stage(_log_batch(state, batch, batch_id), "touched", batch_id)
        before, after = _update_contrib(state, touched, batch_id, day_only=False)
        on_batch(before, after, batch_id)

    _run(read_landing(spark, landing, files_per_batch), handle, state.path("_checkpoint"))


def _merge_result(state: _State, name: str, schema, recomputed: DataFrame, affected: DataFrame,
                  keys: list[str], batch_id: int) -> None:
    """Replace the result rows of the affected keys; the result has one row per key."""
    old = state.read(name, schema)
    merged = old.join(affected, keys, "left_anti").unionByName(recomputed.select(*schema.fieldNames()))
    staged = state.stage(merged, name, batch_id)
    staged.write.mode("overwrite").parquet(state.path(name))




def streaming_latest_rates(spark: SparkSession, landing: str, state_folder: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Keep each pair's latest candidate rate as a table updated per micro-batch."""
    state = _State(spark, state_folder)
    pair = ["base_currency", "target_currency"]
    schema = schemas.PAYLOAD_ROWS

    def on_batch(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        affected = before.select(*pair).unionByName(after.select(*pair)).distinct()
        contrib = state.read("contrib", _CONTRIB).where(~F.col(_SENTINEL)).join(affected, pair, "left_semi")
        best = F.max_by(F.struct("exchange_rate", "loaded_at", "response_id"),
                        F.struct("rate_date", "loaded_at", "response_id"))
        recomputed = contrib.groupBy(*pair).agg(F.max("rate_date").alias("rate_date"), best.alias("_b")).select(
            "rate_date", *pair, "_b.exchange_rate", "_b.loaded_at", "_b.response_id")
        _merge_result(state, "latest", schema, recomputed, affected, pair, batch_id)

    _candidates_stream(spark, landing, state, files_per_batch, on_batch)
    return state.read("latest", schema).select(
        "base_currency", "target_currency", "rate_date", "exchange_rate", "loaded_at", "response_id")


_COUNTS = "rate_date date, base_currency string, targets bigint, responses bigint"


def streaming_quote_counts(spark: SparkSession, landing: str, state_folder: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Distinct targets and responses per rate date and base, late arrivals included."""
    state = _State(spark, state_folder)
    key = ["rate_date", "base_currency"]
    schema = spark.createDataFrame([], _COUNTS).schema

    def on_batch(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        affected = before.select(*key).unionByName(after.select(*key)).distinct()
        contrib = state.read("contrib", _CONTRIB).where(~F.col(_SENTINEL)).join(affected, key, "left_semi")
        recomputed = contrib.groupBy(*key).agg(
            F.count_distinct("target_currency").alias("targets"),
            F.count_distinct("response_id").alias("responses"),
        )
        _merge_result(state, "quote_counts", schema, recomputed, affected, key, batch_id)

    _candidates_stream(spark, landing, state, files_per_batch, on_batch)
    return state.read("quote_counts", schema)
