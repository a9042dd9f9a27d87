"""Run one named job: ``python -m flightlake <job> <tables_root> [--csv OUT] [--show N]``.

Without ``--csv`` the first rows of the result are printed. The session is
created here only when none is running (for example under spark-submit the
submitted configuration is used as is).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from flightlake import jobs
from flightlake.session import build_session
from flightlake.sources import export


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightlake", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the feed tables as <name>.parquet")
    parser.add_argument("--csv", help="write the result as headed CSV to this folder")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flightlake").setLevel(logging.INFO)   # what jobs report beside their rows
    spark = SparkSession.getActiveSession() or build_session()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.csv:
        export.write_csv(result, args.csv)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
