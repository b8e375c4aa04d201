"""Distinct users and typical totals of any span of months, answered from
stored daily summaries.

Distinct users and quantiles cannot be added up over days, but sketches of
them can be merged.  A day's summary has a bounded size, however many
receipts it has, so questions about years of receipts read a few megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.visits import purchase_days

# Sketch sizes: 1.6% standard error of distinct users, 0.5% of a quantile's rank.
USER_BITS, TOTAL_ITEMS = 12, 600


def daily_summaries(receipts: DataFrame, first_day: str = "2019-01-01", end_day: str = "2021-07-01") -> DataFrame:
    """``(day, n_receipts, users, totals)`` for each purchase day: the number
    of receipts with a user and a total, and sketches of their users and
    totals."""
    known = purchase_days(receipts, first_day, end_day, "receipt_total").where(
        F.col("receipt_total").isNotNull() & ~F.isnan("receipt_total"))
    return known.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.hll_sketch_agg("user_id", USER_BITS).alias("users"),
        F.kll_sketch_agg_double("receipt_total", TOTAL_ITEMS).alias("totals"))


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n_receipts").alias("n_receipts"), F.hll_union_agg("users").alias("users"),
                                        F.kll_merge_agg_double("totals").alias("totals"))


def estimates_for_spans(summaries: DataFrame, first_month: str = "2019-01-01", months: int = 30) -> DataFrame:
    """``(first_month, last_month, n_receipts, approx_users, p50, p90)`` for
    every span of whole months, from :func:`daily_summaries` alone.

    ``n_receipts`` is exact; ``p50`` and ``p90`` are totals that occur.  A
    span without receipts has 0, 0 and NULLs.
    """
    place = F.months_between(F.trunc("day", "month"), F.lit(first_month).cast("date")).cast("int")
    monthly = _merged(summaries, place.alias("month"))
    # A month is part of all spans that begin by it and end no earlier.
    begins, ends = F.sequence(F.lit(0), "month"), F.sequence("month", F.lit(months - 1))
    spans = _merged(monthly.withColumn("begin", F.explode(begins)).withColumn("end", F.explode(ends)), "begin", "end")
    every = summaries.sparkSession.range(months).select(F.col("id").cast("int").alias("begin")).withColumn(
        "end", F.explode(F.sequence("begin", F.lit(months - 1))))

    def month(number: str):
        return F.add_months(F.lit(first_month).cast("date"), F.col(number))

    return every.join(spans, ["begin", "end"], "left").select(
        month("begin").alias("first_month"), month("end").alias("last_month"), F.coalesce("n_receipts", F.lit(0)).alias("n_receipts"),
        F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("approx_users"),
        *[F.kll_sketch_get_quantile_double("totals", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])
