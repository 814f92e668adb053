"""Command-line entry for the jobs: ``python -m fxloom <job> [options]`` or spark-submit.

The session comes from the environment (spark-submit or ``SparkSession.builder``);
its ``spark.checkpoint.dir`` must name a shared folder for staging files.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fxloom", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("backfill", help="insert historical range responses for keys not yet stored")
    p.add_argument("--raw", required=True, help="raw rate table (Parquet, partitioned by rate_date)")
    p.add_argument("--responses", required=True, help="landed responses (Parquet)")
    p.add_argument("--as-of", type=_date, required=True, help="last day of the backfill window")
    p.add_argument("--days", type=int, default=730, help="window length in days")

    p = jobs.add_parser("daily-load", help="replace the payload dates of one requested date")
    p.add_argument("--raw", required=True)
    p.add_argument("--responses", required=True)
    p.add_argument("--date", type=_date, required=True, help="requested date")

    p = jobs.add_parser("purge", help="delete every raw row of a retired base currency")
    p.add_argument("--raw", required=True)
    p.add_argument("--code", default="GBP")

    p = jobs.add_parser("marts", help="rebuild rate fact, currency dimension and monthly summary")
    p.add_argument("--raw", required=True)
    p.add_argument("--lookup", required=True, help="stored currency lookup (Parquet)")
    p.add_argument("--out", required=True, help="schema folder receiving the marts")

    p = jobs.add_parser("check", help="run all data checks on the raw table and stored marts; fails if any fails")
    p.add_argument("--raw", required=True)
    p.add_argument("--marts", required=True, help="schema folder holding the marts")

    p = jobs.add_parser("seed", help="replace the stored currency lookup by a CSV file")
    p.add_argument("--seed", required=True, help="lookup CSV file")
    p.add_argument("--lookup", required=True, help="stored lookup table to replace")

    p = jobs.add_parser("refresh", help="scheduled run: load, reload lookup, build, check, publish")
    p.add_argument("--raw", required=True)
    p.add_argument("--responses", required=True)
    p.add_argument("--date", type=_date, required=True)
    p.add_argument("--seed", required=True, help="lookup CSV file")
    p.add_argument("--lookup", required=True, help="stored lookup table to replace")
    p.add_argument("--published", required=True, help="schema folder of the published marts")

    p = jobs.add_parser("export", help="export the marts as CSV files for the dashboard")
    p.add_argument("--warehouse", required=True, help="folder holding the schema folders")
    p.add_argument("--out", required=True)
    p.add_argument("--schemas", default="dev_marts,prod_marts,dev", help="schema search order")

    p = jobs.add_parser("rebuild", help="rebuild raw table, marts and CSV files from the landed responses")
    p.add_argument("--responses", required=True, help="landed responses (Parquet)")
    p.add_argument("--lookup", required=True, help="currency lookup (Parquet)")
    p.add_argument("--warehouse", required=True, help="folder whose tables and files are replaced")

    p = jobs.add_parser("ingest", help="apply newly landed day responses as a stream")
    p.add_argument("--landing", required=True, help="folder receiving response files")
    p.add_argument("--raw", required=True)
    p.add_argument("--state", required=True, help="folder for stream state and checkpoints")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    from fxloom.operators import quality
    from fxloom.plans import loads, publish, rebuild
    from fxloom.sources.tables import read_currency_meta, read_fx_rates, read_responses
    from fxloom.streaming import ingest

    if args.job == "backfill":
        out = loads.backfill_load(spark, args.raw, read_responses(spark, args.responses), args.as_of, args.days)
    elif args.job == "daily-load":
        out = loads.daily_load(spark, args.raw, read_responses(spark, args.responses), args.date)
    elif args.job == "purge":
        out = loads.base_purge(spark, args.raw, args.code)
    elif args.job == "marts":
        out = publish.write_marts(read_fx_rates(spark, args.raw), read_currency_meta(spark, args.lookup), args.out)
    elif args.job == "refresh":
        out = publish.daily_refresh(spark, args.raw, read_responses(spark, args.responses), args.date,
                                    args.seed, args.lookup, args.published)
    elif args.job == "check":
        out = quality.quality_report(publish.stored_relations(spark, read_fx_rates(spark, args.raw), args.marts))
        quality.enforce(out)
    elif args.job == "seed":
        out = publish.load_currency_seed(spark, args.seed, args.lookup)
    elif args.job == "export":
        out = publish.export_marts(spark, args.warehouse, args.out, tuple(args.schemas.split(",")))
    elif args.job == "rebuild":
        out = rebuild.rebuild_warehouse(
            spark, read_responses(spark, args.responses), read_currency_meta(spark, args.lookup), args.warehouse)
    else:
        out = ingest.incremental_ingest(spark, args.landing, args.raw, args.state)
    out.show(50, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"fxloom-{args.job}").getOrCreate()
    return run(spark, args)


if __name__ == "__main__":
    sys.exit(main())
