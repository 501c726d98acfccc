"""Command line: run the catalogue jobs on a folder of tables.

    python -m reelstar list
    python -m reelstar run TABLES_DIR [--csv DIR] [--out DIR]      # load, enrich, answer, check
    python -m reelstar job NAME TABLES_DIR [--out DIR] [--show N]

``--out`` writes the result as Parquet; without it the first rows are shown.
``--master`` picks the Spark master (default: the environment's).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstar import jobs
from reelstar.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstar", description="Catalogue analytics on Spark")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="load the feed into a star, enrich, answer and check")
    run.add_argument("tables_dir")
    run.add_argument("--csv", help="folder of delivered CSV files to load in place of title_feed")
    run.add_argument("--out")
    one = sub.add_parser("job", help="run one job")
    one.add_argument("name", choices=job_names())
    one.add_argument("tables_dir")
    one.add_argument("--out")
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        df = jobs.run_catalog_jobs(spark, args.tables_dir, args.csv)
    else:
        df = getattr(jobs, args.name)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(getattr(args, "show", 20), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
