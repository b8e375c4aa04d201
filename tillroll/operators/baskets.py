"""Market-basket analysis over receipts with Spark ML's FP-growth.

A basket is the set of distinct barcodes on one receipt.  FP-growth mines
frequent itemsets without enumerating candidate pairs: it shards
conditional transactions by item across tasks and grows itemsets per shard.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def receipt_baskets(items: DataFrame) -> DataFrame:
    """``(rewards_receipt_id, items)``: the distinct non-null barcodes of
    each receipt id, for receipts with at least one barcode.

    A basket holds one receipt's lines, at most a few hundred, so collecting
    it per receipt is bounded.
    """
    return (
        items.where(F.col("rewards_receipt_id").isNotNull() & F.col("barcode").isNotNull())
        .groupBy("rewards_receipt_id")
        .agg(F.collect_set("barcode").alias("items"))
    )


def _support_threshold(min_support: float, n_baskets: int) -> float:
    """A support fraction that FP-growth turns into exactly
    ``ceil(min_support * n_baskets)`` baskets, free of rounding error."""
    wanted = Fraction(str(min_support)) * n_baskets
    needed = max(1, -(-wanted.numerator // wanted.denominator))
    return (needed - 0.5) / n_baskets


def fit_fp_growth(baskets: DataFrame, min_support: float, min_confidence: float = 0.0):
    """Fit FP-growth; returns the model and the number of baskets."""
    baskets = baskets.cache()
    n_baskets = baskets.count()
    if n_baskets == 0:
        return None, 0
    model = FPGrowth(
        itemsCol="items",
        minSupport=_support_threshold(min_support, n_baskets),
        minConfidence=min_confidence,
    ).fit(baskets)
    return model, n_baskets


def frequent_itemsets(items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every barcode set contained in at least ``min_support`` of baskets:
    ``items`` (sorted), ``size``, ``n_baskets`` and ``support``."""
    model, n = fit_fp_growth(receipt_baskets(items), min_support)
    spark = items.sparkSession
    if model is None:
        return spark.createDataFrame([], "items array<string>, size int, n_baskets bigint, support double")
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("n_baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def frequent_barcode_pairs(items: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Pairs of distinct barcodes found together in at least ``min_support``
    of baskets, ``barcode_a < barcode_b``."""
    sets = frequent_itemsets(items, min_support).where(F.col("size") == 2)
    return sets.select(
        F.col("items")[0].alias("barcode_a"),
        F.col("items")[1].alias("barcode_b"),
        "n_baskets",
        "support",
    )


def association_rules(items: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules ``X -> y`` among frequent itemsets with their support,
    confidence and lift."""
    model, n = fit_fp_growth(receipt_baskets(items), min_support, min_confidence)
    spark = items.sparkSession
    if model is None:
        return spark.createDataFrame(
            [], "antecedent array<string>, consequent string, support double, confidence double, lift double"
        )
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )
