"""Command line for the four set programs over text files.

    python -m tallyset union        LEFT RIGHT OUTPUT [--shards N]
    python -m tallyset intersection LEFT RIGHT OUTPUT [--shards N]
    python -m tallyset difference   LEFT RIGHT OUTPUT [--shards N]
    python -m tallyset staged       LEFT RIGHT STAGE OUTPUT [--shards N]

Each input is a text file or a directory of them; the output directory is
replaced.  Run it with ``spark-submit -m`` style launchers or plain
``python`` (local mode); set ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from tallyset.plans.set_jobs import run_difference, run_intersection, run_staged_difference, run_union
from tallyset.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyset", description="Set algebra over the tokens of two text inputs.")
    parser.add_argument("program", choices=["union", "intersection", "difference", "staged"])
    parser.add_argument("paths", nargs="+", help="LEFT RIGHT [STAGE] OUTPUT")
    parser.add_argument("--shards", type=int, default=None, help="number of output files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    want = 4 if args.program == "staged" else 3
    if len(args.paths) != want:
        parser.error(f"{args.program} takes {want} paths")
    spark = build_session(master=args.master)
    if args.program == "union":
        run_union(spark, *args.paths, num_shards=args.shards)
    elif args.program == "intersection":
        run_intersection(spark, *args.paths, num_shards=args.shards)
    elif args.program == "difference":
        run_difference(spark, *args.paths, num_shards=args.shards)
    else:
        run_staged_difference(spark, *args.paths, num_shards=args.shards)
    return 0


if __name__ == "__main__":
    sys.exit(main())
