"""Approximate statistics with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) and Bernoulli sampling keep per-group state small and mergeable,
so each query is one aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import lookback_cutoff


def approx_distinct_users_by_state(receipts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per state: exact receipt count and a HyperLogLog++ estimate of the
    distinct users (standard error ``relative_sd``)."""
    return (
        receipts.where(F.col("store_state").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("store_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            F.approx_count_distinct("user_id", rsd=relative_sd).alias("approx_users"),
        )
    )


def approx_total_quantiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: row count and the 50th, 90th and 99th percentile of the
    receipt totals, each an actual total whose rank is within ``n/accuracy``
    of the target."""
    kept = receipts.where(
        F.col("store_state").isNotNull() & F.col("receipt_total").isNotNull() & ~F.isnan("receipt_total")
    )
    q = F.percentile_approx("receipt_total", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy(F.col("store_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sampled_state_totals(receipts: DataFrame, months: int = 20, as_of=None, fraction: float = 0.01,
                         seed: int = 20190101) -> DataFrame:
    """State totals estimated from a Bernoulli sample of the qualifying
    receipts: ``n_sampled`` and ``estimate`` = sampled sum / ``fraction``.

    Each row is kept independently; the seed makes reruns over the same
    files agree.
    """
    kept = receipts.where(
        (F.col("scan_date") > lookback_cutoff(months, as_of))
        & F.col("store_state").isNotNull()
        & F.col("receipt_total").isNotNull()
    ).select("store_state", "receipt_total")
    sample = kept.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(F.col("store_state").alias("state")).agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum("receipt_total") / F.lit(fraction)).alias("estimate"),
    )


def approx_top_barcodes(items: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """``(barcode, approx_rows)``: all barcodes on at least ``report_share``
    of the rows, those without a barcode included.

    One pass keeps the ``tracked`` most frequent barcodes of each task in a
    mergeable sketch, however many barcodes there are.  Its counts are off by
    at most 3.5 / ``tracked`` of the rows.
    """
    # No more barcodes than this can have the share.
    most = int(1 / report_share) + 1
    found = items.agg(F.count(F.lit(1)).alias("_n"), F.expr(
        f"approx_top_k(barcode, {most}, {int(tracked)}) FILTER (WHERE barcode IS NOT NULL)").alias("_top"))
    return found.select("_n", F.inline("_top")).where(F.col("count") >= report_share * F.col("_n")).select(
        F.col("item").alias("barcode"), F.col("count").alias("approx_rows")).orderBy(F.desc("approx_rows"), "barcode")
