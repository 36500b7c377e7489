"""The daily refresh as a command.

    python -m salesmart.daily <landing_dir> <store_dir> [--day 2025-12-28] [--database NAME]

Takes in the files that landed on the day, refreshes every table of the store and
prints what changed.  A scheduler runs this once a day; see
:func:`salesmart.plans.daily.refresh_day`.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from salesmart.plans.daily import refresh_day
from salesmart.session import get_spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart.daily", description="Refresh a store from one day's landed files.")
    parser.add_argument("landing_dir", help="folder with the folders orders, customers and products of landed CSV files")
    parser.add_argument("store_dir", help="folder of the store; made by the first run")
    parser.add_argument("--day", type=date.fromisoformat, help="landing day in UTC, as yyyy-mm-dd; today by default")
    parser.add_argument("--database", help="catalog database for the names of the marts")
    args = parser.parse_args(argv)
    spark = get_spark(app_name="salesmart-daily")
    refresh_day(spark, args.landing_dir, args.store_dir, args.day, args.database).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
