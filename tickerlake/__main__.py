"""Command-line launcher for the daily job.

    python -m tickerlake --tables DIR --output PATH
    python -m tickerlake --prices-folder DIR --drop-date 2020-01-30 --listings-file FILE --output PATH

Input is either a folder of raw delivery tables (`--tables`) or one
delivery folder of per-ticker CSV files (`--prices-folder`, with the
listings CSV file). Output is symbol-partitioned Parquet (`--output`) or a
catalog table (`--table`). The two reports are printed at the end.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from . import plans, sources
from .schema import DEFAULT_MA_WINDOWS, DEFAULT_VOL_WINDOW


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tickerlake", description=__doc__.split("\n\n")[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder holding deliveries/price_files/price_lines/listings Parquet tables")
    src.add_argument("--prices-folder", help="one delivery folder of per-ticker CSV files")
    p.add_argument("--drop-date", help="trading day of --prices-folder (yyyy-MM-dd); default today")
    p.add_argument("--drop-id", type=int, default=1, help="delivery id of --prices-folder")
    p.add_argument("--listings-file", help="listings CSV file (required with --prices-folder)")
    dst = p.add_mutually_exclusive_group(required=True)
    dst.add_argument("--output", help="output path for symbol-partitioned Parquet (any file-system URI)")
    dst.add_argument("--table", help="catalog table name to publish instead")
    p.add_argument("--ma-windows", type=int, nargs="*", default=list(DEFAULT_MA_WINDOWS))
    p.add_argument("--vol-window", type=int, default=DEFAULT_VOL_WINDOW)
    args = p.parse_args(argv)
    if args.prices_folder and not args.listings_file:
        p.error("--listings-file is required with --prices-folder")
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> plans.DailyRun:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("tickerlake-daily").getOrCreate()
    if args.tables:
        tables = sources.read_deliveries(spark, args.tables)
        raw_listings = sources.read_raw_listings(spark, args.tables)
    else:
        day = dt.date.fromisoformat(args.drop_date) if args.drop_date else dt.date.today()
        tables = sources.read_delivery_folder(spark, args.prices_folder, args.drop_id, day)
        raw_listings = sources.read_listings_file(spark, args.listings_file)
    if args.output:
        run = plans.run_daily_job(spark, tables, raw_listings, args.output, args.ma_windows, args.vol_window)
    else:
        run = plans.run_daily_table_job(
            spark, tables, raw_listings, args.table, None, args.ma_windows, args.vol_window
        )
    return run


if __name__ == "__main__":
    result = main()
    result.reports.sample.show(truncate=False)
    result.reports.summary.show(truncate=False)
