"""Command line: run one job over a source folder and write its output.

    python -m tessera <job> --source <folder> [--target <folder>] [...]

Jobs that return a table write it with ``--target`` (Parquet, replaced on rerun); the
billing, backlog and star jobs write their several outputs under ``--target``.
"""

from __future__ import annotations

import argparse
import json
import sys

from tessera.plans import audits, billing, bronze, feeds, mappings, profiling, quality, reports, star
from tessera.session import build_session
from tessera.sources.tables import overwrite_table

TABLE_JOBS = {
    "insurer_mapping_load": mappings.insurer_mapping_load,
    "product_mapping_load": mappings.product_mapping_load,
    "fx_rate_table": mappings.fx_rate_table,
    "insurer_country_load": mappings.insurer_country_load,
    "branch_country_load": mappings.branch_country_load,
    "transaction_type_load": mappings.transaction_type_load,
    "client_baseline_load": mappings.client_baseline_load,
    "india_billing_bronze": bronze.india_billing_bronze,
    "consolidated_billing": billing.consolidated_billing,
    "mapping_backlog": billing.mapping_backlog,
    "transaction_summary_by_policy": audits.transaction_summary_by_policy,
    "monthly_premium_summary": reports.monthly_premium_summary,
    "feed_mapping_coverage": quality.feed_mapping_coverage,
    "missing_fx_rates": quality.missing_fx_rates,
    "cardinality_profile": profiling.cardinality_profile,
    "null_profile": profiling.null_profile,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*TABLE_JOBS, "feed", "billing", "backlog", "star"]))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--target", required=True, help="output folder")
    parser.add_argument("--feed", choices=feeds.FEED_NAMES, help="feed for the 'feed' job")
    parser.add_argument("--sheets", help="map_sheets copy that the 'backlog' job appends to")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "feed":
        if not args.feed:
            parser.error("--feed is required for the feed job")
        print(json.dumps(feeds.run_feed(spark, args.source, args.feed, args.target)))
    elif args.job == "billing":
        billing.run_consolidated_billing(spark, args.source, f"{args.target}/historic", f"{args.target}/current")
    elif args.job == "backlog":
        if not args.sheets:
            parser.error("--sheets is required for the backlog job")
        print(json.dumps({"appended": billing.run_mapping_backlog(spark, args.source, f"{args.target}/backlog",
                                                                  args.sheets)}))
    elif args.job == "star":
        star.run_star(spark, args.source, args.target)
    else:
        overwrite_table(TABLE_JOBS[args.job](spark, args.source), args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
