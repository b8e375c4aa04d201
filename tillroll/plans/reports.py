"""Jobs for the spending reports over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as R
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.sources.tables import read_table


def receipts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")


def items_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_items")


def state_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total receipt amount per store state, recent scans, largest first."""
    return R.state_totals(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)


def category_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-weighted discount per item category, recent purchases."""
    return R.category_discounts(items_of(spark, tables_dir), receipts_of(spark, tables_dir),
                                LOOKBACK_MONTHS, REPORT_AS_OF)


def user_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total receipt amount per user, recent purchases, largest first."""
    return R.user_totals(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)


def user_totals_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user totals report as a parameterised SQL statement."""
    return R.user_totals_sql(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)


def join_items_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item with its receipt's user, state and purchase date."""
    return R.item_receipt_pairs(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def top_discount_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 categories with the largest discount."""
    return R.top_discount_categories(items_of(spark, tables_dir), receipts_of(spark, tables_dir),
                                     LOOKBACK_MONTHS, REPORT_AS_OF, k=50)


def top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 70 users with the largest receipt totals."""
    return R.top_users(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF, k=70)


def category_discounts_null_safe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category discounts where items without a receipt id pair with every
    receipt without an id, as the legacy pair-RDD join matched them."""
    return R.category_discounts(items_of(spark, tables_dir), receipts_of(spark, tables_dir),
                                LOOKBACK_MONTHS, REPORT_AS_OF, null_safe=True)
