"""Run one job from the command line.

    python -m salesmart <job> <source_dir> [--output PATH] [--show N]

``<job>`` is the name of a ``*_job`` function in :mod:`salesmart.plans`
without the suffix, e.g. ``conform_orders``, ``daily_sales_fact`` or
``quality_gate_report``.  The result is written as Parquet to ``--output``
or printed.
"""

from __future__ import annotations

import argparse
import sys

from salesmart.plans import analytics, checks, customers, gold, history, marts, silver, withdraw
from salesmart.session import get_spark

MODULES = (silver, gold, marts, checks, analytics, customers, history, withdraw)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one salesmart job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = get_spark(app_name=f"salesmart-{args.job}")
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
