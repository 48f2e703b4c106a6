"""Run one job from the command line.

    python -m tillflow <job> <tables_dir> [--out PATH] [--show N]

``<job>`` is a function name in ``tillflow.plans.jobs`` (for example
``sales_by_category`` or ``true_sales_by_state``).  With ``--out`` the result
is written as Parquet to a new folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillflow.plans import jobs


def available() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "").startswith("tillflow")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; omit to list them")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(available())}")
    spark = SparkSession.builder.appName(f"tillflow-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
