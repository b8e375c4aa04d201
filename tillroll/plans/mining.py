"""Jobs for approximate statistics, market baskets, duplicate clusters,
category prediction and merges of uploads into the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, baskets, classify, clusters, forecast, merge, reviews, segments, stores
from tillroll.plans.reports import items_of, receipts_of
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.plans.uploads import item_lines_of, receipt_lines_of
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS
from tillroll.session import fresh_dir, saved
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import loadable_lines, scan_items_by_position, scan_receipts_by_position


def approx_distinct_users_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per state."""
    return approx.approx_distinct_users_by_state(receipts_of(spark, tables_dir))


def approx_total_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate total percentiles per state."""
    return approx.approx_total_quantiles(receipts_of(spark, tables_dir))


def sampled_state_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals estimated from a 1% sample."""
    return approx.sampled_state_totals(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)


def approx_top_barcodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent barcodes."""
    return approx.approx_top_barcodes(items_of(spark, tables_dir))


def frequent_barcode_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode pairs on at least 0.5% of baskets."""
    return baskets.frequent_barcode_pairs(items_of(spark, tables_dir), 0.005)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode sets on at least 1% of baskets."""
    return baskets.frequent_itemsets(items_of(spark, tables_dir), 0.01)


def association_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules with confidence at least 0.3."""
    return baskets.association_rules(items_of(spark, tables_dir), 0.01, 0.3)


def duplicate_upload_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of receipt ids that are probably one paper receipt."""
    return clusters.duplicate_upload_clusters(receipts_of(spark, tables_dir))


def category_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories for held-out and uncategorised descriptions."""
    return classify.category_predictions(items_of(spark, tables_dir))


def upsert_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts table merged with the clean uploaded receipt lines,
    written as a new table version and read back."""
    uploaded = loadable_lines(scan_receipts_by_position(receipt_lines_of(spark, tables_dir)), RECEIPT_FIELDS)
    merged = merge.upsert_receipts(receipts_of(spark, tables_dir), uploaded)
    path = fresh_dir(spark, "receipts-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def receipt_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each receipt with the time until which it held,
    written as a table."""
    uploaded = loadable_lines(scan_receipts_by_position(receipt_lines_of(spark, tables_dir)), RECEIPT_FIELDS)
    return saved(merge.receipt_version_history(receipts_of(spark, tables_dir), uploaded), "receipt-history")


def upsert_receipt_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items table with re-uploaded receipts' items replaced, written as
    a new table version and read back."""
    uploaded = loadable_lines(scan_items_by_position(item_lines_of(spark, tables_dir)), ITEM_FIELDS)
    merged = merge.upsert_receipt_items(items_of(spark, tables_dir), uploaded)
    path = fresh_dir(spark, "items-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_name_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store-name spellings matched to chains."""
    return stores.store_name_matches(receipts_of(spark, tables_dir))


def chain_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt totals per store chain across spellings."""
    return stores.chain_totals(receipts_of(spark, tables_dir))


def state_spend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of receipt totals per state from a linear trend."""
    return forecast.state_spend_forecast(receipts_of(spark, tables_dir))


def user_spend_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered into spending segments."""
    return segments.user_spend_segments(receipts_of(spark, tables_dir), items_of(spark, tables_dir))


def receipt_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a review would find each receipt misread or fraudulent,
    learnt from all reviews."""
    return reviews.receipt_risks(receipts_of(spark, tables_dir), items_of(spark, tables_dir), read_table(spark, tables_dir, "receipt_reviews"))
