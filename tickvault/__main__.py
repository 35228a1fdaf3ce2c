"""Run a named query from the command line.

    python -m tickvault daily_batch_job /data/tables --show 20
    python -m tickvault ohlc_1min /data/tables --output /data/out/ohlc_1min

The folder holds the input tables as ``<name>.parquet``; ``--output`` writes
the result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickvault import catalog
from tickvault.session import build_session


def available() -> list[str]:
    return sorted(n for n, f in vars(catalog).items()
                  if inspect.isfunction(f) and f.__module__ == catalog.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickvault", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=available())
    parser.add_argument("folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    df = getattr(catalog, args.query)(spark, args.folder)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
