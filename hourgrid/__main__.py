"""Command line: ``python -m hourgrid JOB FOLDER [--show N] [--out PATH] [--state PATH]``.

Runs one job over the tables in FOLDER, then prints the first rows or
writes the whole result as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from hourgrid.jobs import JOBS
from hourgrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourgrid", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding trip_records, hourly_demand_feed and taxi_zones")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--state", help="shared folder in which merge, resume and stream jobs go on from earlier runs")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = build_session(args.master)
    result = job(spark, args.folder, **({"state": args.state} if args.state else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
