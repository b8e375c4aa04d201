"""Exact per-group order statistics without gathering a group in one task.

A group (one month, one barcode) can hold a large share of all rows, so the
rows of a group are never sorted together.  Instead a first pass counts rows
per value bucket, a small per-group running count over the buckets locates
the bucket that holds the wanted rank, and only that bucket's rows are
ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: list[str], value: str, bucket: Column) -> DataFrame:
    """Per group of ``keys``: ``(keys..., n, median, low, high)`` where
    ``median`` is the smallest value ``L`` such that at least half of the
    rows are <= L, and ``low`` and ``high`` are the extremes.

    ``bucket`` must be a coarse, non-decreasing function of ``value`` (for
    example the whole hours of a lag); it bounds how many different values are put in
    order.  Rows with a NULL value are ignored.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), bucket.alias("_b"))
    counts = v.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    counted = counts.select(
        *keys, "_b", "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
        F.min("_lo").over(whole).alias("_low"),
        F.max("_hi").over(whole).alias("_high"),
    )
    wanted = F.floor((F.col("_n") + 1) / 2)
    target = counted.where((F.col("_cum") >= wanted) & (F.col("_cum") - F.col("_c") < wanted)).select(
        *keys, "_b", (wanted - (F.col("_cum") - F.col("_c"))).alias("_r"), "_n", "_low", "_high"
    )
    # Rows of the bucket are counted by value, so that no task sorts the rows
    # of a bucket that holds a large share of them.
    values = v.join(target, [*keys, "_b"]).groupBy(*keys, "_v").agg(
        F.count(F.lit(1)).alias("_c"), *[F.first(c).alias(c) for c in ("_r", "_n", "_low", "_high")])
    up_to = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v"))
    return values.withColumn("_cum", up_to).where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))).select(
        *keys, F.col("_n").alias("n"), F.col("_v").alias("median"), F.col("_low").alias("low"), F.col("_high").alias("high"))
