"""Run one job from the command line.

    python -m tickline daily_summary /data/tables /data/out/daily_summary
    spark-submit --py-files tickline.zip tickline/__main__.py daily_summary /data/tables /data/out/ds

The job reads the pipeline's tables from the given folder. With an output
path the result is written there as Parquet (the path must not exist yet);
without one, the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from tickline.plans import jobs, streams
from tickline.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="tickline", description="Run one tickline job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding the pipeline's <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"tickline-{args.job}")
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
