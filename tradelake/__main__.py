"""Command line: run the end-to-end job.

    spark-submit --py-files tradelake.zip -m tradelake etl \\
        --landing s3a://bucket/landing --lake lake --warehouse warehouse --prefix shop

``--lake-location`` / ``--warehouse-location`` create the databases at those
folders when they do not exist yet.  ``--jdbc-url`` publishes to a relational
database instead of a warehouse of the catalog; its user, password and driver
class are read from the JSON file that ``--jdbc-properties`` names.
"""

from __future__ import annotations

import argparse
import json
import sys
from pathlib import Path

from tradelake.plans.etl import JobFailed, run_etl
from tradelake.session import build_session
from tradelake.sources.catalog import JdbcTarget, ensure_database


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradelake")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="load landed exports, build and check the marts, publish")
    etl.add_argument("--landing", required=True)
    etl.add_argument("--lake", required=True)
    target = etl.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="catalog database to publish to")
    target.add_argument("--jdbc-url", help="relational database to publish to")
    etl.add_argument("--jdbc-properties", type=Path, help="JSON file with the connection's properties")
    etl.add_argument("--prefix", required=True, help="source prefix of the export file names")
    etl.add_argument("--lake-location")
    etl.add_argument("--warehouse-location")
    args = parser.parse_args(argv)

    spark = build_session("tradelake-etl")
    ensure_database(spark, args.lake, args.lake_location)
    jdbc = None
    if args.jdbc_url:
        jdbc = JdbcTarget(args.jdbc_url, json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {})
    else:
        ensure_database(spark, args.warehouse, args.warehouse_location)
    try:
        run_etl(spark, args.landing, args.lake, args.prefix, warehouse=args.warehouse, jdbc=jdbc).show(truncate=False)
    except JobFailed as failure:
        print(f"job failed: {failure}", file=sys.stderr)
        if failure.report is not None:
            failure.report.show(truncate=False)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
