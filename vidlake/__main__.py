"""Run one job from the command line, for ``spark-submit`` or ``python -m vidlake``.

    spark-submit --py-files vidlake.zip vidlake/__main__.py stage_wide /data/video_stats --output /data/out/staged
    python -m vidlake --list

The session comes from the submitting environment (``getOrCreate``); the job's
result is written as parquet to ``--output`` when given, else a few rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vidlake.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vidlake", description="Run a vidlake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--output", help="write the result as parquet to this path (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = SparkSession.builder.appName(f"vidlake-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
