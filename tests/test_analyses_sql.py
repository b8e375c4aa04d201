"""Quality checks and analyses against SQL statements of the same rules,
on the regular tables and on the small table copy with NULLs, repeated rows
and repeated keys."""

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillroll.operators import analytics as A
from tillroll.operators import quality as Q
from tillroll.plans import analyses as jobs
from tillroll.plans import uploads as upload_jobs

CASES = [
    (jobs.latest_receipt_versions_job, Q.LATEST_RECEIPT_VERSIONS_SQL, False),
    (jobs.latest_receipt_versions_job, Q.LATEST_RECEIPT_VERSIONS_SQL, "tie_keys"),
    (jobs.dedup_receipt_items_job, Q.DEDUP_RECEIPT_ITEMS_SQL, False),
    (jobs.mask_commas_job, Q.MASK_COMMAS_SQL, False),
    (jobs.state_totals_normalized_job, Q.STATE_TOTALS_NORMALIZED_SQL, True),
    (jobs.category_name_variants_job, Q.CATEGORY_NAME_VARIANTS_SQL, False),
    (jobs.orphan_items_job, Q.ORPHAN_ITEMS_SQL, False),
    (jobs.receipts_without_items_job, Q.RECEIPTS_WITHOUT_ITEMS_SQL, False),
    (jobs.item_count_mismatches_job, Q.ITEM_COUNT_MISMATCHES_SQL, False),
    (jobs.receipt_total_reconciliation_job, Q.RECEIPT_TOTAL_RECONCILIATION_SQL, False),
    (jobs.barcode_check_digits_job, Q.BARCODE_CHECK_DIGITS_SQL, False),
    (jobs.barcode_orig_consistency_job, Q.BARCODE_ORIG_CONSISTENCY_SQL, False),
    (jobs.implausible_receipt_dates_job, Q.IMPLAUSIBLE_RECEIPT_DATES_SQL, False),
    (upload_jobs.resent_lines_job, Q.RESENT_LINES_SQL, False),
    (jobs.months_before_job, A.MONTHS_BEFORE_SQL, False),
    (jobs.format_timestamps_job, A.FORMAT_TIMESTAMPS_SQL, False),
    (jobs.state_month_totals_job, A.STATE_MONTH_TOTALS_SQL, False),
    (jobs.state_city_rollup_job, A.STATE_CITY_ROLLUP_SQL, False),
    (jobs.category_discount_by_state_job, A.CATEGORY_DISCOUNT_BY_STATE_SQL, False),
    (jobs.brand_discounts_job, A.BRAND_DISCOUNTS_SQL, True),
    (jobs.category_month_discounts_job, A.CATEGORY_MONTH_DISCOUNTS_SQL, False),
    (jobs.store_totals_job, A.STORE_TOTALS_SQL, False),
    (jobs.digital_receipt_share_job, A.DIGITAL_RECEIPT_SHARE_SQL, False),
    (jobs.user_agent_platforms_job, A.USER_AGENT_PLATFORMS_SQL, False),
    (jobs.top_users_per_state_job, A.TOP_USERS_PER_STATE_SQL, False),
    (jobs.user_running_totals_job, A.USER_RUNNING_TOTALS_SQL, False),
    (jobs.state_month_over_month_job, A.STATE_MONTH_OVER_MONTH_SQL, False),
    (jobs.user_activity_summary_job, A.USER_ACTIVITY_SUMMARY_SQL, False),
    (jobs.category_group_cube_job, A.CATEGORY_GROUP_CUBE_SQL, False),
    (jobs.top_barcodes_job, A.TOP_BARCODES_SQL, True),
    (jobs.scan_lag_by_month_job, A.SCAN_LAG_BY_MONTH_SQL, False),
    (jobs.user_rfm_job, A.USER_RFM_SQL, False),
    (jobs.user_retention_cohorts_job, A.USER_RETENTION_COHORTS_SQL, False),
    (jobs.barcode_monthly_prices_job, A.BARCODE_MONTHLY_PRICES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ + ("_keys" if c[2] == "tie_keys" else "") for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    if ordered == "tie_keys":
        # Records that tie on every ordering key may resolve either way, so
        # only the keys and the row counts are compared.
        keys = "receipt_id, modify_date, scan_date, receipt_total, n_rows"
        actual = job(spark, tables_dir).selectExpr(*keys.split(", ")).collect()
        assert_rows_match(actual, duck_rows(tables_dir, f"SELECT {keys} FROM ({sql})"), ordered=False)
        return
    if which == "odd_dir" and job is jobs.latest_receipt_versions_job:
        pytest.skip("full-record comparison needs tie-free data")
    actual = job(spark, tables_dir).collect()
    assert_rows_match(actual, duck_rows(tables_dir, sql), ordered=ordered)
