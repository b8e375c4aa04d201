"""The three spending reports against SQL statements of the same rules."""

from tests.conftest import assert_rows_match, duck_rows
from tillroll.operators import reports as R
from tillroll.plans import reports as jobs


def test_state_totals_matches_sql(spark, medium_dir):
    actual = jobs.state_totals_job(spark, medium_dir).collect()
    assert_rows_match(actual, duck_rows(medium_dir, R.STATE_TOTALS_SQL))


def test_category_discounts_matches_sql(spark, medium_dir):
    actual = jobs.category_discounts_job(spark, medium_dir).collect()
    assert_rows_match(actual, duck_rows(medium_dir, R.CATEGORY_DISCOUNTS_SQL))


def test_user_totals_matches_sql(spark, medium_dir):
    actual = jobs.user_totals_job(spark, medium_dir).collect()
    assert_rows_match(actual, duck_rows(medium_dir, R.USER_TOTALS_SQL))


def test_user_totals_sql_statement_binds_cutoff(spark, medium_dir):
    actual = jobs.user_totals_sql_job(spark, medium_dir).collect()
    assert_rows_match(actual, duck_rows(medium_dir, R.USER_TOTALS_SQL))
    assert "2019-11-01" not in R.USER_TOTALS_STATEMENT


def test_top_lists(spark, medium_dir):
    assert_rows_match(jobs.top_users_job(spark, medium_dir).collect(), duck_rows(medium_dir, R.TOP_USERS_SQL))
    assert_rows_match(
        jobs.top_discount_categories_job(spark, medium_dir).collect(),
        duck_rows(medium_dir, R.TOP_DISCOUNT_CATEGORIES_SQL),
    )


def test_join_items_receipts(spark, odd_dir):
    actual = jobs.join_items_receipts_job(spark, odd_dir).collect()
    assert_rows_match(actual, duck_rows(odd_dir, R.JOIN_ITEMS_RECEIPTS_SQL), ordered=False)


def test_null_safe_discounts_match_sql(spark, odd_dir):
    actual = jobs.category_discounts_null_safe_job(spark, odd_dir).collect()
    assert_rows_match(actual, duck_rows(odd_dir, R.CATEGORY_DISCOUNTS_NULL_SAFE_SQL), tol=1e-9)


def test_legacy_report_lines_follow_report_order(spark, medium_dir):
    from tillroll.plans.exports import legacy_report_lines_job

    rows = legacy_report_lines_job(spark, medium_dir).collect()
    users = jobs.user_totals_job(spark, medium_dir).collect()
    lines = sorted((r.position, r.line) for r in rows if r.report == 2 and r.layout == "csv")
    expected = [f"{'null' if u.user_id is None else u.user_id},{'null' if u.purchase is None else repr(u.purchase)}"
                for u in users]
    assert [line for _, line in lines] == expected
