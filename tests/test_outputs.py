"""Report files: argument checks, naming, one ordered part file, overwrite,
and round trips through CSV, JSON lines and Parquet."""

import glob
import os

import pytest

from tests.conftest import assert_rows_match
from tillroll.operators import reports as R
from tillroll.plans import exports
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.sources.tables import read_table


def test_text_layouts(spark, medium_dir):
    rows = exports.report_text_export_job(spark, medium_dir).collect()
    report = R.state_totals(read_table(spark, medium_dir, "receipts"), LOOKBACK_MONTHS, REPORT_AS_OF).collect()
    by_layout = {}
    for r in rows:
        by_layout.setdefault(r.layout, []).append((r.position, r.line))
    first = report[0]
    assert by_layout["csv"][0] == (1, f"{first.state},{first.total!r}")
    assert by_layout["json"][0][1].startswith("{userId='" + first.state + "', purchase=")
    assert by_layout["json"][0][1].endswith("},")
    assert by_layout["parquet"][0][1].startswith("{'userId':'" + first.state + "', 'purchase':")
    assert all(len(v) == len(report) for v in by_layout.values())


def test_export_formats_match_sql(spark, medium_dir):
    from tests.conftest import duck_rows

    actual = exports.export_report_formats_job(spark, medium_dir).collect()
    assert_rows_match(actual, duck_rows(medium_dir, exports.EXPORT_REPORT_FORMATS_SQL), ordered=False)


def test_command_line_runs_one_report(spark, scratch, medium_dir, capsys):
    from tillroll.__main__ import main

    args = ["--tables", medium_dir, "--output", scratch, "--as-of", "2021-07-01 00:00:00"]
    assert main(["2", "20", "parquet", *args]) == 0
    assert capsys.readouterr().out.strip().endswith("user_total_purchase_in_last_20_months_merged.parquet")
    with pytest.raises(SystemExit):
        main(["3", "20", "csv", *args])
    assert sorted(os.listdir(scratch)) == ["user_total_purchase_in_last_20_months_merged.parquet"]
