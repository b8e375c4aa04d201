"""Releases of tables and reports that change together."""

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillroll.plans import releases
from tillroll.sources.tables import read_table, table_path

AS_OF = "2021-07-01 00:00:00"


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_report_changes_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_rows_match(releases.refresh_reports_job(spark, tables_dir).collect(),
                      duck_rows(tables_dir, releases.REPORT_CHANGES_SQL), ordered=False)


def test_a_stopped_refresh_leaves_the_release_and_a_rerun_changes_nothing(spark, odd_dir, scratch, monkeypatch):
    lines, items = (read_table(spark, odd_dir, name) for name in ("receipt_lines", "item_lines"))
    assert releases.current_release(spark, scratch) is None
    with pytest.raises(ValueError, match="no tables have been released"):
        releases.refresh_reports(spark, scratch, lines, items, 20, AS_OF)
    first = releases.first_release(spark, scratch, table_path(odd_dir, "receipts"), table_path(odd_dir, "receipt_items"), 20, AS_OF)
    assert releases.current_release(spark, scratch) == first

    with monkeypatch.context() as stopped:
        stopped.setattr(releases.R, "category_discounts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.refresh_reports(spark, scratch, lines, items, 20, AS_OF)
    # A release whose files are there but not yet marked as complete.
    spark.createDataFrame([("receipts", "elsewhere", "")], "name string, folder string, made_from string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(f"{scratch}/releases/0000000002-half")
    assert releases.current_release(spark, scratch) == first

    second = releases.refresh_reports(spark, scratch, lines, items, 20, AS_OF)
    assert second.number == 2 and releases.current_release(spark, scratch) == second
    assert releases.refresh_reports(spark, scratch, lines.repartition(3), items, 20, AS_OF) == second
    fewer = releases.refresh_reports(spark, scratch, lines.where("line_no < 5"), items, 20, AS_OF)
    assert fewer.number == 3
    # Lines that the tables hold already change no receipt.
    assert_rows_match(fewer.read(spark, "receipts").collect(), second.read(spark, "receipts").collect(), ordered=False)
