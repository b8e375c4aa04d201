"""Receipts worth a manual review, learnt from earlier reviews.

A third of the receipts have been reviewed and a few turned out as misread or
fraudulent.  A random forest learns from them how the totals, times and item
lines of such receipts differ, and scores every receipt, reviewed or not, so
that reviewers can begin with the most doubtful ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import microseconds_between
from tillroll.operators.quality import latest_receipt_versions
from tillroll.session import saved

# What the forest sees of a receipt.  Values that are not known are MISSING.
SIGNALS = ["total", "total_to_items", "lag_days", "purchase_day", "purchase_hour", "edit_days", "count_gap", "n_lines", "digital"]
MISSING = -1000.0


def receipt_signals(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """``receipt_id``, ``store_state``, ``receipt_total`` and the ``SIGNALS``
    of each receipt's current record: amounts as signed logarithms, the total
    against the items' prices, days from purchase to scan and from scan to
    edit, and the printed item count against the item lines."""
    lines = items.where(F.col("rewards_receipt_id").isNotNull()).groupBy(F.col("rewards_receipt_id").alias("receipt_id")).agg(
        F.sum(F.coalesce("discounted_price", "item_price")).alias("_price"), F.countDistinct("item_index").alias("_lines"))
    joined = latest_receipt_versions(receipts).join(lines, "receipt_id", "left")

    def size(amount: str) -> Column:
        return F.signum(amount) * F.log1p(F.abs(F.col(amount)))

    def days(start: str, end: str) -> Column:
        return microseconds_between(start, end) / 86_400e6

    purchase = F.col("receipt_purchase_date")
    values = [size("receipt_total"), size("receipt_total") - size("_price"), days("receipt_purchase_date", "scan_date"),
              F.date_diff(F.to_date(purchase), F.lit("2000-01-01").cast("date")), F.hour(purchase), days("scan_date", "modify_date"),
              F.col("receipt_item_count") - F.col("_lines"), F.coalesce("_lines", F.lit(0)), F.col("digital_receipt").cast("int")]
    return joined.select("receipt_id", "store_state", "receipt_total", *[
        F.coalesce(F.nanvl(value.cast("double"), F.lit(MISSING)), F.lit(MISSING)).alias(name) for name, value in zip(SIGNALS, values)])


def review_outcomes(reviews: DataFrame) -> DataFrame:
    """``(receipt_id, bad)``: whether the last review with an outcome found
    anything wrong.  Reviews without a time come first, ties go to the later
    number."""
    known = reviews.where(F.col("receipt_id").isNotNull() & F.col("outcome").isNotNull())
    last = F.max(F.struct("reviewed_at", "review_id", "outcome")).getField("outcome")
    return known.groupBy("receipt_id").agg((last != "ok").cast("double").alias("bad"))


def receipt_risks(receipts: DataFrame, items: DataFrame, reviews: DataFrame, trees: int = 60, depth: int = 7, seed: int = 11) -> DataFrame:
    """``(receipt_id, store_state, receipt_total, <SIGNALS>, score)``: the
    estimated chance, from 0 to 1, that a review would find something wrong
    with the receipt.  Without reviews of both kinds there is nothing to
    learn, and every receipt scores the share of bad reviews, or 0.
    """
    signals = saved(receipt_signals(receipts, items), "receipt-signals")
    taught = saved(signals.join(review_outcomes(reviews), "receipt_id"), "reviewed-receipts")
    n, bad = taught.agg(F.count(F.lit(1)), F.sum("bad")).first()
    if not bad or bad == n:
        return signals.withColumn("score", F.lit(float((bad or 0) / max(n, 1))))
    forest = RandomForestClassifier(featuresCol="_signals", labelCol="bad", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=SIGNALS, outputCol="_signals"), forest]).fit(taught)
    return model.transform(signals).select(*signals.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
