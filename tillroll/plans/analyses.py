"""Jobs for the data-quality checks and spending analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics as A
from tillroll.operators import quality as Q
from tillroll.plans.reports import items_of, receipts_of
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF


def latest_receipt_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per receipt id."""
    return Q.latest_receipt_versions(receipts_of(spark, tables_dir))


def dedup_receipt_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item rows with their copy counts."""
    return Q.dedup_receipt_items(items_of(spark, tables_dir))


def mask_commas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table with commas in text cells replaced by ``?``."""
    return Q.mask_item_commas(items_of(spark, tables_dir))


def state_totals_normalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals with state codes trimmed and upper-cased."""
    return Q.state_totals_normalized(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)


def category_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category spellings per normalized name."""
    return Q.category_name_variants(items_of(spark, tables_dir))


def orphan_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows whose receipt does not exist."""
    return Q.orphan_items(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def receipts_without_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt ids no item refers to."""
    return Q.receipts_without_items(receipts_of(spark, tables_dir), items_of(spark, tables_dir))


def item_count_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose printed item count is not the recorded one."""
    return Q.item_count_mismatches(receipts_of(spark, tables_dir), items_of(spark, tables_dir))


def receipt_total_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose total disagrees with their item prices."""
    return Q.receipt_total_reconciliation(receipts_of(spark, tables_dir), items_of(spark, tables_dir))


def barcode_check_digits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct barcodes checked against the UPC check digit."""
    return Q.barcode_check_digits(items_of(spark, tables_dir))


def barcode_orig_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How barcodes as read relate to the normalized ones."""
    return Q.barcode_orig_consistency(items_of(spark, tables_dir))


def implausible_receipt_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with impossible purchase, scan or edit dates."""
    return Q.implausible_receipt_dates(receipts_of(spark, tables_dir), REPORT_AS_OF)


def months_before_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase times one and twenty calendar months earlier."""
    return A.with_months_before(receipts_of(spark, tables_dir), (1, 20))


def format_two_decimals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt totals as two-decimal text."""
    return A.with_total_text(receipts_of(spark, tables_dir))


def format_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan times as millisecond text."""
    return A.with_scan_text(receipts_of(spark, tables_dir))


def state_month_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per state."""
    return A.state_month_totals(receipts_of(spark, tables_dir))


def state_city_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by state and city with subtotals."""
    return A.state_city_rollup(receipts_of(spark, tables_dir))


def category_discount_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount per state and category."""
    return A.category_discount_by_state(items_of(spark, tables_dir), receipts_of(spark, tables_dir),
                                        LOOKBACK_MONTHS, REPORT_AS_OF)


def category_month_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount per category and purchase month."""
    return A.category_month_discounts(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def brand_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount per brand."""
    return A.brand_discounts(items_of(spark, tables_dir), receipts_of(spark, tables_dir),
                             LOOKBACK_MONTHS, REPORT_AS_OF)


def store_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, counts and users per store."""
    return A.store_totals(receipts_of(spark, tables_dir))


def digital_receipt_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digital receipt share per state."""
    return A.digital_receipt_share(receipts_of(spark, tables_dir))


def user_agent_platforms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and users per app and platform."""
    return A.user_agent_platforms(receipts_of(spark, tables_dir))


def top_users_per_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three biggest spenders of each state."""
    return A.top_users_per_state(receipts_of(spark, tables_dir), 3)


def user_running_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's running spend by purchase time."""
    return A.user_running_totals(receipts_of(spark, tables_dir))


def state_month_over_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of state totals."""
    return A.state_month_over_month(receipts_of(spark, tables_dir))


def user_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity summary."""
    return A.user_activity_summary(receipts_of(spark, tables_dir))


def category_group_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item spend cube over category and rewards group."""
    return A.category_group_cube(items_of(spark, tables_dir))


def top_barcodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent barcodes."""
    return A.top_barcodes(items_of(spark, tables_dir), 20)


def scan_lag_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan delay statistics per purchase month."""
    return A.scan_lag_by_month(receipts_of(spark, tables_dir))


def user_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per user."""
    return A.user_rfm(receipts_of(spark, tables_dir), REPORT_AS_OF)


def user_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return A.user_retention_cohorts(receipts_of(spark, tables_dir))


def barcode_monthly_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit prices per barcode."""
    return A.barcode_monthly_prices(items_of(spark, tables_dir), receipts_of(spark, tables_dir))
