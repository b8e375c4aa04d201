"""Run one report from the command line (for ``spark-submit`` or local use).

    python -m tillroll REPORT MONTHS FORMAT --tables DIR --output DIR [--as-of TS]
    python -m tillroll REPORT MONTHS FORMAT --receipts CSV [--items CSV] --output DIR [--as-of TS]

REPORT is 0 (state totals), 1 (category discounts) or 2 (user totals);
MONTHS is the lookback; FORMAT is csv, json or parquet.  The raw uploads are
read from CSV files or folders of them, or from the ``receipt_lines`` and
``item_lines`` tables under ``--tables``.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans.run_report import run_report, validate_arguments
from tillroll.session import build_session
from tillroll.sources.tables import read_table


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one receipt report.")
    parser.add_argument("report")
    parser.add_argument("months")
    parser.add_argument("format")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding receipt_lines and item_lines")
    source.add_argument("--receipts", help="receipt CSV files")
    parser.add_argument("--items", help="item CSV files, for report 1")
    parser.add_argument("--output", required=True, help="folder receiving the report output")
    parser.add_argument("--as-of", default=None, help="report time, yyyy-MM-dd HH:mm:ss (default: now)")
    args = parser.parse_args(argv)
    try:
        report, months, fmt = validate_arguments(args.report, args.months, args.format)
    except ValueError as err:
        parser.error(str(err))
    if args.receipts and report == 1 and not args.items:
        parser.error("report 1 needs --items")
    spark = build_session(app_name=f"tillroll-report-{report}")
    if args.tables:
        receipt_lines = read_table(spark, args.tables, "receipt_lines")
        item_lines = read_table(spark, args.tables, "item_lines") if report == 1 else None
    else:
        receipt_lines, item_lines = args.receipts, args.items
    path = run_report(spark, report, months, fmt, receipt_lines, item_lines, args.output, as_of=args.as_of)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
