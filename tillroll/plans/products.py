"""Jobs about products, how users buy them, receipts over any period and
receipts for outsiders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import periods, privacy, products, recommend, visits
from tillroll.plans.reports import items_of, receipts_of
from tillroll.session import saved


def category_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A monthly price index of each category."""
    return products.category_price_index(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def product_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean record for each barcode, written as a table."""
    return saved(products.product_catalog(items_of(spark, tables_dir)), "product-catalog")


def last_known_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item bought with the product's last known price before."""
    return products.last_known_prices(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def recommend_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each user that the user has not bought yet."""
    return recommend.recommend_from(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def recommendation_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recommended products were bought in the three months after."""
    return recommend.recommendation_hits(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def days_to_next_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon users buy again, with those who have not come back yet."""
    return visits.days_to_next_purchase(receipts_of(spark, tables_dir))


def usual_category_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders in which at least a fifth of the users buy categories."""
    return visits.usual_category_order(items_of(spark, tables_dir), receipts_of(spark, tables_dir))


def estimates_for_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and typical totals of every span of months, from
    daily summaries written once."""
    return periods.estimates_for_spans(saved(periods.daily_summaries(receipts_of(spark, tables_dir)), "daily-summaries"))


def publish_anonymous_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with place and time as exact as ten users share, written as
    a table for outsiders."""
    return saved(privacy.anonymous_receipts(receipts_of(spark, tables_dir)), "anonymous-receipts")
