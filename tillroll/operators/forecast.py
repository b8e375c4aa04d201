"""Forecasting monthly receipt totals per store state.

Each state's monthly totals are fitted with a least-squares line over the
month index (closed form from five per-state sums, one aggregation), and the
line is extended over the next months.  Months without receipts count as
zero between a state's first and last month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp


def state_spend_forecast(receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                         end: str = "2021-07-01 00:00:00", horizon: int = 3) -> DataFrame:
    """``(state, month, forecast, slope, n_months)`` for the ``horizon``
    calendar months from ``end``, per exact store state with a history."""
    kept = receipts.where(
        F.col("store_state").isNotNull() & F.col("receipt_total").isNotNull() & ~F.isnan("receipt_total")
        & (F.col("receipt_purchase_date") >= as_timestamp(start))
        & (F.col("receipt_purchase_date") < as_timestamp(end))
    )
    base = F.trunc(as_timestamp(start).cast("date"), "month")
    monthly = kept.groupBy(
        F.col("store_state").alias("state"),
        F.trunc(F.col("receipt_purchase_date").cast("date"), "month").alias("month"),
    ).agg(F.sum("receipt_total").alias("total"))
    indexed = monthly.withColumn("x", F.months_between("month", base).cast("double"))
    spans = indexed.groupBy("state").agg(F.min("x").alias("x0"), F.max("x").alias("x1"))
    # Fill the months between a state's first and last month with zeros.
    grid = spans.select("state", F.explode(F.sequence(F.col("x0").cast("int"), F.col("x1").cast("int"))).alias("xi"))
    series = grid.join(indexed.select("state", F.col("x").cast("int").alias("xi"), "total"), ["state", "xi"], "left") \
        .select("state", F.col("xi").cast("double").alias("x"), F.coalesce("total", F.lit(0.0)).alias("y"))
    fit = series.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denominator = F.col("n_months") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n_months") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    lines = fit.select("state", "n_months", slope.alias("slope"), "sx", "sy")
    lines = lines.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n_months"))
    first_future = F.months_between(F.trunc(as_timestamp(end).cast("date"), "month"), base).cast("int")
    ahead = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(int(horizon) - 1))).alias("k"))
    x = (first_future + F.col("k")).cast("double")
    return ahead.select(
        "state",
        F.add_months(F.trunc(as_timestamp(end).cast("date"), "month"), F.col("k")).alias("month"),
        (F.col("intercept") + F.col("slope") * x).alias("forecast"),
        "slope", F.col("n_months").cast("long").alias("n_months"),
    )
