"""Command-line entry: run a warehouse job or a report.

    spark-submit --py-files tidemark.zip tidemark/__main__.py refresh \
        --sources s3://shop/raw --lake s3://shop/warehouse --database shop_gold
    python -m tidemark report monthly_sales --sources s3://shop/raw --output s3://shop/reports/monthly

``refresh`` runs ingestion, extraction, the Gold build and publication, then
prints the monthly report. ``ingest``, ``build-gold`` and ``publish`` run one
stage. ``report`` runs any report of ``tidemark.plans.from_sources`` from the
raw extracts and writes it as Parquet to ``--output`` (or shows it).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import from_sources, jobs
from tidemark.plans.silver import Silver
from tidemark.plans.sources import Sources
from tidemark.session import configure
from tidemark.sources.lake import Lake


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["refresh", "ingest", "build-gold", "publish", "report"])
    parser.add_argument("name", nargs="?", help="report name, for the report command")
    parser.add_argument("--sources", help="folder of raw extracts, one Parquet file per dataset")
    parser.add_argument("--lake", help="root folder of the warehouse's zones")
    parser.add_argument("--database", default="tidemark_gold", help="catalog database for the Gold tables")
    parser.add_argument("--output", help="new folder to write a report to (Parquet); shown when absent")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate())
    if args.command == "report":
        if not args.name or not args.sources:
            parser.error("report needs a name and --sources")
        result = getattr(from_sources, args.name)(spark, args.sources)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(50, truncate=False)
        return 0

    if not args.lake:
        parser.error(f"{args.command} needs --lake")
    lake = Lake(args.lake)
    if args.command in ("refresh", "ingest") and not args.sources:
        parser.error(f"{args.command} needs --sources")
    silver = Silver(spark, Sources.extracts(args.sources), split_reads=True) if args.sources else None
    if args.command == "refresh":
        jobs.warehouse_refresh(spark, silver, lake, args.database).show(50, truncate=False)
    elif args.command == "ingest":
        jobs.ingest_all(spark, silver, lake)
    elif args.command == "build-gold":
        jobs.build_gold(spark, lake).show(truncate=False)
    else:
        jobs.publish_gold(spark, lake, args.database).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
