"""Upload typing and the jobs built on it, against DuckDB statements of
the same rules."""

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillroll.plans import uploads as jobs
from tillroll.sources import uploads as U

CASES = [
    ("scan_receipts", U.SCAN_RECEIPTS_SQL, False),
    ("scan_receipt_items", U.SCAN_RECEIPT_ITEMS_SQL, False),
    ("scan_receipts_by_header", jobs.SCAN_RECEIPTS_BY_HEADER_SQL, False),
    ("quarantine_receipt_lines", U.QUARANTINE_RECEIPT_LINES_SQL, False),
    ("quarantine_item_lines", U.QUARANTINE_ITEM_LINES_SQL, False),
    ("state_totals_from_csv", jobs.STATE_TOTALS_FROM_CSV_SQL, True),
    ("category_discounts_from_csv", jobs.CATEGORY_DISCOUNTS_FROM_CSV_SQL, True),
    ("user_totals_from_csv", jobs.USER_TOTALS_FROM_CSV_SQL, True),
    ("run_report", jobs.RUN_REPORT_SQL, False),
    ("ingest_receipt_uploads", jobs.INGEST_RECEIPT_UPLOADS_SQL, False),
    ("ingest_item_uploads", jobs.INGEST_ITEM_UPLOADS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_upload_jobs_match_sql(spark, request, which, name, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    job = getattr(jobs, f"{name}_job")
    assert_rows_match(job(spark, tables_dir).collect(), duck_rows(tables_dir, sql), ordered=ordered)

