"""Command-line entry: run one job over a data folder and write its result table.

    python -m parcelkit.cli sector_price_summary --data /path/to/tables --out /path/to/result

``--list`` prints the job names. Results are written as Parquet (or CSV with
``--csv``); counts of rejected rows are printed for the cleaning jobs.
"""

from __future__ import annotations

import argparse
import sys

from parcelkit.session import build_session

STREAMING_JOBS = ["ingest_listing_stream", "scrape_volume_by_day"]


def main(argv: list[str] | None = None) -> int:
    from parcelkit.plans.registry import JOBS

    parser = argparse.ArgumentParser(prog="parcelkit")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--state", help="folder in which a streaming job keeps its state, so that the next run resumes")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    options = {"state_dir": args.state} if args.state else {}
    if options and args.job not in STREAMING_JOBS:
        parser.error(f"--state is for {', '.join(STREAMING_JOBS)}")
    spark = build_session(f"parcelkit-{args.job}", args.master)
    df = JOBS[args.job](spark, args.data, **options)
    if args.csv:
        from parcelkit.sources import write_csv

        write_csv(df, args.out)
    else:
        from parcelkit.sources import write_table

        write_table(df, args.out)
    if args.job in ("clean_flats", "clean_houses", "combine_listings"):
        from parcelkit.plans.listings import rejected_counts

        for r in rejected_counts(spark, args.data).collect():
            print(f"dropped {r['source']} {r['reason']}: {r['rows']}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
