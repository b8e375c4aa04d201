"""Spending analyses over receipts and items: monthly and regional totals,
rollups, per-user summaries, rankings, cohorts and price tracking.

Everything is a grouped aggregation, a window over already-aggregated rows
or a join of aggregates, so the heavy work is combined inside each task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp, format_timestamp_text, microseconds_between, months_before
from tillroll.functions.numbers import format_two_decimals
from tillroll.functions.text import user_agent_app, user_agent_platform
from tillroll.operators.quantiles import lower_median
from tillroll.operators.reports import discount_ratio, priced_recent_pairs


def _month(ts) -> F.Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.col(ts).cast("date"), "month")


def _in_range(ts: str, start: str, end: str) -> F.Column:
    return (F.col(ts) >= as_timestamp(start)) & (F.col(ts) < as_timestamp(end))


def with_months_before(receipts: DataFrame, months=(1, 20)) -> DataFrame:
    """Receipts with the purchase time shifted back by each lookback."""
    kept = receipts.where(F.col("receipt_purchase_date").isNotNull())
    return kept.select(
        "receipt_id",
        "receipt_purchase_date",
        *[months_before("receipt_purchase_date", m).alias(f"minus_{m}") for m in months],
    )


def with_total_text(receipts: DataFrame) -> DataFrame:
    """Receipt totals rendered with exactly two decimals."""
    return receipts.select("receipt_id", "receipt_total", format_two_decimals("receipt_total").alias("total_text"))


def with_scan_text(receipts: DataFrame) -> DataFrame:
    """Scan times rendered as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return receipts.select("receipt_id", "scan_date", format_timestamp_text("scan_date").alias("scan_text"))


def state_month_totals(receipts: DataFrame) -> DataFrame:
    """Totals, receipt counts and distinct users per state and purchase month."""
    kept = receipts.where(
        F.col("store_state").isNotNull() & F.col("receipt_purchase_date").isNotNull()
        & F.col("receipt_total").isNotNull()
    )
    return kept.groupBy(F.col("store_state").alias("state"), _month("receipt_purchase_date").alias("month")).agg(
        F.sum("receipt_total").alias("total"),
        F.count(F.lit(1)).alias("n_receipts"),
        F.countDistinct("user_id").alias("n_users"),
    )


def state_city_rollup(receipts: DataFrame) -> DataFrame:
    """Totals by (state, city), by state, and overall, in one rollup."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("city"))
        .when(F.grouping_id() == 1, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return (
        receipts.where(F.col("receipt_total").isNotNull())
        .rollup(F.col("store_state").alias("state"), F.col("store_city").alias("city"))
        .agg(level.alias("level"), F.sum("receipt_total").alias("total"), F.count(F.lit(1)).alias("n_receipts"))
        .select("level", "state", "city", "total", "n_receipts")
    )


def category_discount_by_state(items: DataFrame, receipts: DataFrame, months: int = 20, as_of=None) -> DataFrame:
    """Price-weighted discount per (state, category) with the pair count."""
    pairs = priced_recent_pairs(items, receipts, months, as_of, "category").where(F.col("store_state").isNotNull())
    return pairs.groupBy(F.col("store_state").alias("state"), "category").agg(
        discount_ratio(F.sum("discounted_price"), F.sum("item_price")).alias("discount"),
        F.count(F.lit(1)).alias("n_items"),
    )


def category_month_discounts(items: DataFrame, receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                             end: str = "2021-07-01 00:00:00") -> DataFrame:
    """The discount report as a monthly trend: price-weighted discount per
    category and purchase month, with the pair count.

    Pairs and filters are those of the category discounts, with the
    purchase month taken from the receipt."""
    kept_items = items.where(
        F.col("category").isNotNull() & F.col("discounted_price").isNotNull()
        & F.col("item_price").isNotNull() & (F.col("item_price") != 0)
    ).select("rewards_receipt_id", "category", "discounted_price", "item_price")
    kept_receipts = receipts.where(_in_range("receipt_purchase_date", start, end)).select(
        "receipt_id", _month("receipt_purchase_date").alias("month")
    )
    pairs = kept_items.join(kept_receipts, F.col("rewards_receipt_id") == F.col("receipt_id"), "inner")
    return pairs.groupBy("category", "month").agg(
        discount_ratio(F.sum("discounted_price"), F.sum("item_price")).alias("discount"),
        F.count(F.lit(1)).alias("n_items"),
    )


def brand_discounts(items: DataFrame, receipts: DataFrame, months: int = 20, as_of=None) -> DataFrame:
    """Price-weighted discount per brand, largest first."""
    pairs = priced_recent_pairs(items, receipts, months, as_of, "brand")
    return (
        pairs.groupBy("brand")
        .agg(
            discount_ratio(F.sum("discounted_price"), F.sum("item_price")).alias("discount"),
            F.count(F.lit(1)).alias("n_items"),
        )
        .orderBy(F.col("discount").desc_nulls_last(), F.col("brand").asc())
    )


def store_totals(receipts: DataFrame) -> DataFrame:
    """Per store (name, number, state as written): total, receipts, distinct
    users and the latest purchase."""
    return receipts.groupBy("store_name", "store_number", "store_state").agg(
        F.sum("receipt_total").alias("total"),
        F.count(F.lit(1)).alias("n_receipts"),
        F.countDistinct("user_id").alias("n_users"),
        F.max("receipt_purchase_date").alias("last_purchase"),
    )


def digital_receipt_share(receipts: DataFrame) -> DataFrame:
    """Digital, paper and unknown receipt counts per state and the digital
    share among receipts of known kind."""
    kind = F.col("digital_receipt")
    counted = (
        receipts.where(F.col("store_state").isNotNull())
        .groupBy(F.col("store_state").alias("state"))
        .agg(
            F.count(F.when(kind, 1)).alias("n_digital"),
            F.count(F.when(~kind, 1)).alias("n_paper"),
            F.count(F.when(kind.isNull(), 1)).alias("n_unknown"),
        )
    )
    known = F.col("n_digital") + F.col("n_paper")
    return counted.withColumn(
        "share", F.when(known > 0, F.col("n_digital").cast("double") / known.cast("double"))
    )


def user_agent_platforms(receipts: DataFrame) -> DataFrame:
    """Receipts and distinct users per app and device platform."""
    return (
        receipts.select(
            user_agent_app("consumer_user_agent").alias("app"),
            user_agent_platform("consumer_user_agent").alias("platform"),
            "user_id",
        )
        .groupBy("app", "platform")
        .agg(F.count(F.lit(1)).alias("n_receipts"), F.countDistinct("user_id").alias("n_users"))
    )


def top_users_per_state(receipts: DataFrame, k: int = 3) -> DataFrame:
    """The biggest-spending users of each state; tied users share a rank.

    The rank filter lets Spark keep only the top rows of each state inside
    every task before the shuffle, so a populous state is never ranked whole.
    """
    totals = (
        receipts.where(
            F.col("store_state").isNotNull() & F.col("user_id").isNotNull() & F.col("receipt_total").isNotNull()
        )
        .groupBy(F.col("store_state").alias("state"), "user_id")
        .agg(F.sum("receipt_total").alias("total"))
    )
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("total").desc()))
    return totals.select("state", "user_id", "total", rank.cast("int").alias("rank")).where(F.col("rank") <= k)


def user_running_totals(receipts: DataFrame) -> DataFrame:
    """Each user's cumulative spend as of each receipt, by purchase time.

    Rows sharing a purchase time share the running total.  The running sum
    is split in two levels so that a heavy user is never one sorted group:
    per-day sums are accumulated per user (one row per user and day), and
    only one user's day is ranked row by row, then offset by earlier days.
    """
    rows = receipts.where(
        F.col("user_id").isNotNull() & F.col("receipt_purchase_date").isNotNull()
        & F.col("receipt_total").isNotNull()
    ).select("user_id", "receipt_id", "receipt_purchase_date", "receipt_total",
             F.col("receipt_purchase_date").cast("date").alias("_day"))
    days = rows.groupBy("user_id", "_day").agg(F.sum("receipt_total").alias("_day_sum"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("user_id", "_day", F.coalesce(F.sum("_day_sum").over(before), F.lit(0.0)).alias("_offset"))
    within = Window.partitionBy("user_id", "_day").orderBy("receipt_purchase_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.join(offsets, ["user_id", "_day"], "inner").select(
        "user_id", "receipt_id", "receipt_purchase_date", "receipt_total",
        (F.col("_offset") + F.sum("receipt_total").over(within)).alias("running_total"),
    )


def state_month_over_month(receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                           end: str = "2021-07-01 00:00:00") -> DataFrame:
    """Monthly state totals with the previous calendar month's total, the
    change and the growth rate (NULL without a previous non-zero total)."""
    kept = receipts.where(_in_range("receipt_purchase_date", start, end))
    monthly = state_month_totals(kept).select("state", "month", "total")
    previous = monthly.select(
        "state", F.add_months("month", 1).alias("month"), F.col("total").alias("prev_total")
    )
    joined = monthly.join(previous, ["state", "month"], "left")
    change = F.col("total") - F.col("prev_total")
    return joined.select(
        "state", "month", "total", "prev_total", change.alias("change"),
        F.try_divide(change, F.col("prev_total")).alias("growth"),
    )


def user_activity_summary(receipts: DataFrame) -> DataFrame:
    """Per user: first and last purchase, rows, distinct receipts, spend."""
    return (
        receipts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("receipt_purchase_date").alias("first_purchase"),
            F.max("receipt_purchase_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("receipt_id").alias("n_receipts"),
            F.sum("receipt_total").alias("total"),
        )
    )


def category_group_cube(items: DataFrame) -> DataFrame:
    """Item counts and spend for every combination of category and rewards
    group, with subtotals over either and both (a cube)."""
    return (
        items.cube("category", "rewards_group")
        .agg(
            (F.grouping("category") == 0).alias("by_category"),
            (F.grouping("rewards_group") == 0).alias("by_group"),
            F.count(F.lit(1)).alias("n_items"),
            F.sum("item_price").alias("spend"),
        )
        .select("by_category", "by_group", "category", "rewards_group", "n_items", "spend")
    )


def top_barcodes(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` barcodes on the most item rows, with distinct receipts and
    their share of all item rows.

    The denominator is summed over the per-barcode counts (one row per
    product), which stays small as the data grows.
    """
    per_barcode = items.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("rewards_receipt_id").alias("n_receipts")
    )
    with_total = per_barcode.withColumn("_all", F.sum("n_rows").over(Window.partitionBy(F.lit(1))))
    ranked = with_total.where(F.col("barcode").isNotNull()).orderBy(
        F.col("n_rows").desc(), F.col("barcode").asc()
    ).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("barcode").asc())).cast("int")
    return ranked.select(
        rank.alias("rank"), "barcode", "n_rows", "n_receipts",
        (F.col("n_rows").cast("double") / F.col("_all").cast("double")).alias("share"),
    ).orderBy("rank")


def scan_lag_by_month(receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                      end: str = "2021-07-01 00:00:00", late_hours: float = 720.0) -> DataFrame:
    """Per purchase month: receipts, late scans and the median scan delay in
    hours (the smallest lag with at least half the rows at or below it)."""
    lag = microseconds_between("receipt_purchase_date", "scan_date").cast("double") / 3.6e9
    rows = receipts.where(
        F.col("scan_date").isNotNull() & _in_range("receipt_purchase_date", start, end)
    ).select(_month("receipt_purchase_date").alias("month"), lag.alias("lag"))
    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("lag") > late_hours, 1)).alias("n_late")
    )
    median = lower_median(rows, ["month"], "lag", F.floor(F.col("lag")))
    return counts.join(median.select("month", F.col("median").alias("median_lag_hours")), "month", "left")


def user_rfm(receipts: DataFrame, as_of=None) -> DataFrame:
    """Recency (whole days since the last purchase), frequency (distinct
    receipts) and monetary value (total spend) per user as of ``as_of``."""
    moment = as_timestamp(as_of)
    kept = receipts.where(
        F.col("user_id").isNotNull() & F.col("receipt_purchase_date").isNotNull()
        & (F.col("receipt_purchase_date") <= moment)
    )
    summary = kept.groupBy("user_id").agg(
        F.max("receipt_purchase_date").alias("_last"),
        F.countDistinct("receipt_id").alias("frequency"),
        F.sum("receipt_total").alias("monetary"),
    )
    return summary.select(
        "user_id", F.floor(microseconds_between("_last", moment) / 86_400_000_000).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def user_retention_cohorts(receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                           end: str = "2021-07-01 00:00:00") -> DataFrame:
    """Active users per (first-purchase month, months since) and cohort size."""
    active = (
        receipts.where(F.col("user_id").isNotNull() & _in_range("receipt_purchase_date", start, end))
        .select("user_id", _month("receipt_purchase_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    counts = (
        active.join(cohorts, "user_id")
        .groupBy("cohort", offset.alias("offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counts.join(sizes, "cohort").select("cohort", "offset", "active_users", "cohort_size")


def barcode_monthly_prices(items: DataFrame, receipts: DataFrame, start: str = "2019-01-01 00:00:00",
                           end: str = "2021-07-01 00:00:00") -> DataFrame:
    """Per barcode and purchase month: pairs, median, lowest and highest
    unit price (line price over a positive quantity).

    The bottle-deposit barcode is on a tenth of all item rows, so its
    monthly groups are large; the exact median never sorts a group whole.
    """
    kept_items = items.where(
        F.col("barcode").isNotNull() & (F.col("quantity") > 0) & (F.col("item_price") > 0)
        & ~F.isnan("item_price")
    ).select("rewards_receipt_id", "barcode", (F.col("item_price") / F.col("quantity")).alias("unit"))
    kept_receipts = receipts.where(_in_range("receipt_purchase_date", start, end)).select(
        "receipt_id", _month("receipt_purchase_date").alias("month")
    )
    pairs = kept_items.join(kept_receipts, F.col("rewards_receipt_id") == F.col("receipt_id"), "inner").select(
        "barcode", "month", "unit"
    )
    # Cent-wide buckets: only the rows of one cent value are ranked exactly.
    bucket = F.floor(F.least(F.col("unit") * 100, F.lit(1e15)))
    stats = lower_median(pairs, ["barcode", "month"], "unit", bucket)
    return stats.select(
        "barcode", "month", "n", F.col("median").alias("median_unit"),
        F.col("low").alias("min_unit"), F.col("high").alias("max_unit"),
    )


# DuckDB statements of the same results over tables registered under their
# own names (as of 2021-07-01 00:00:00; lookback cutoff 2019-11-01 00:00:00;
# monthly analyses over purchases in [2019-01-01, 2021-07-01)).
MONTHS_BEFORE_SQL = """
SELECT receipt_id, receipt_purchase_date,
       receipt_purchase_date - INTERVAL 1 MONTH AS minus_1,
       receipt_purchase_date - INTERVAL 20 MONTH AS minus_20
FROM receipts WHERE receipt_purchase_date IS NOT NULL
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT receipt_id, scan_date, strftime(scan_date, '%Y-%m-%d %H:%M:%S.%g') AS scan_text
FROM receipts
"""

STATE_MONTH_TOTALS_SQL = """
SELECT store_state AS state, CAST(date_trunc('month', receipt_purchase_date) AS DATE) AS month,
       sum(receipt_total) AS total, count(*) AS n_receipts, count(DISTINCT user_id) AS n_users
FROM receipts
WHERE store_state IS NOT NULL AND receipt_purchase_date IS NOT NULL AND receipt_total IS NOT NULL
GROUP BY 1, 2
"""

STATE_CITY_ROLLUP_SQL = """
SELECT CASE grouping(store_state, store_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       store_state AS state, store_city AS city, sum(receipt_total) AS total, count(*) AS n_receipts
FROM receipts WHERE receipt_total IS NOT NULL
GROUP BY ROLLUP (store_state, store_city)
"""

CATEGORY_DISCOUNT_BY_STATE_SQL = """
SELECT r.store_state AS state, i.category,
       1 - sum(i.discounted_price) / nullif(sum(i.item_price), 0) AS discount, count(*) AS n_items
FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
WHERE r.receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00' AND r.store_state IS NOT NULL
  AND i.category IS NOT NULL AND i.discounted_price IS NOT NULL
  AND i.item_price IS NOT NULL AND i.item_price <> 0
GROUP BY 1, 2
"""

CATEGORY_MONTH_DISCOUNTS_SQL = """
SELECT i.category, CAST(date_trunc('month', r.receipt_purchase_date) AS DATE) AS month,
       1 - sum(i.discounted_price) / nullif(sum(i.item_price), 0) AS discount, count(*) AS n_items
FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
WHERE r.receipt_purchase_date >= TIMESTAMP '2019-01-01 00:00:00'
  AND r.receipt_purchase_date < TIMESTAMP '2021-07-01 00:00:00'
  AND i.category IS NOT NULL AND i.discounted_price IS NOT NULL
  AND i.item_price IS NOT NULL AND i.item_price <> 0
GROUP BY 1, 2
"""

BRAND_DISCOUNTS_SQL = """
SELECT i.brand, 1 - sum(i.discounted_price) / nullif(sum(i.item_price), 0) AS discount, count(*) AS n_items
FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
WHERE r.receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00'
  AND i.brand IS NOT NULL AND i.discounted_price IS NOT NULL
  AND i.item_price IS NOT NULL AND i.item_price <> 0
GROUP BY 1
ORDER BY discount DESC NULLS LAST, brand
"""

STORE_TOTALS_SQL = """
SELECT store_name, store_number, store_state, sum(receipt_total) AS total, count(*) AS n_receipts,
       count(DISTINCT user_id) AS n_users, max(receipt_purchase_date) AS last_purchase
FROM receipts
GROUP BY 1, 2, 3
"""

DIGITAL_RECEIPT_SHARE_SQL = """
SELECT store_state AS state,
       count(*) FILTER (WHERE digital_receipt) AS n_digital,
       count(*) FILTER (WHERE NOT digital_receipt) AS n_paper,
       count(*) FILTER (WHERE digital_receipt IS NULL) AS n_unknown,
       CAST(count(*) FILTER (WHERE digital_receipt) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE digital_receipt IS NOT NULL), 0) AS share
FROM receipts WHERE store_state IS NOT NULL
GROUP BY 1
"""

USER_AGENT_PLATFORMS_SQL = """
SELECT split_part(consumer_user_agent, '/', 1) AS app,
       CASE WHEN strpos(consumer_user_agent, '(') > 0
            THEN trim(regexp_extract(consumer_user_agent, '\\(([^;)]*)', 1)) END AS platform,
       count(*) AS n_receipts, count(DISTINCT user_id) AS n_users
FROM receipts
GROUP BY 1, 2
"""

TOP_USERS_PER_STATE_SQL = """
SELECT state, user_id, total, CAST(rnk AS INTEGER) AS rank
FROM (SELECT store_state AS state, user_id, sum(receipt_total) AS total,
             rank() OVER (PARTITION BY store_state ORDER BY sum(receipt_total) DESC) AS rnk
      FROM receipts
      WHERE store_state IS NOT NULL AND user_id IS NOT NULL AND receipt_total IS NOT NULL
      GROUP BY 1, 2)
WHERE rnk <= 3
"""

USER_RUNNING_TOTALS_SQL = """
SELECT user_id, receipt_id, receipt_purchase_date, receipt_total,
       sum(receipt_total) OVER (PARTITION BY user_id ORDER BY receipt_purchase_date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM receipts
WHERE user_id IS NOT NULL AND receipt_purchase_date IS NOT NULL AND receipt_total IS NOT NULL
"""

STATE_MONTH_OVER_MONTH_SQL = """
WITH monthly AS (
  SELECT store_state AS state, CAST(date_trunc('month', receipt_purchase_date) AS DATE) AS month,
         sum(receipt_total) AS total
  FROM receipts
  WHERE store_state IS NOT NULL AND receipt_total IS NOT NULL
    AND receipt_purchase_date >= TIMESTAMP '2019-01-01 00:00:00'
    AND receipt_purchase_date < TIMESTAMP '2021-07-01 00:00:00'
  GROUP BY 1, 2
)
SELECT m.state, m.month, m.total, p.total AS prev_total, m.total - p.total AS change,
       (m.total - p.total) / nullif(p.total, 0) AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.state = m.state AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, min(receipt_purchase_date) AS first_purchase, max(receipt_purchase_date) AS last_purchase,
       count(*) AS n_rows, count(DISTINCT receipt_id) AS n_receipts, sum(receipt_total) AS total
FROM receipts WHERE user_id IS NOT NULL
GROUP BY 1
"""

CATEGORY_GROUP_CUBE_SQL = """
SELECT grouping(category) = 0 AS by_category, grouping(rewards_group) = 0 AS by_group,
       category, rewards_group, count(*) AS n_items, sum(item_price) AS spend
FROM receipt_items
GROUP BY CUBE (category, rewards_group)
"""

TOP_BARCODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, barcode) AS INTEGER) AS rank, barcode, n_rows, n_receipts,
       CAST(n_rows AS DOUBLE) / (SELECT count(*) FROM receipt_items) AS share
FROM (SELECT barcode, count(*) AS n_rows, count(DISTINCT rewards_receipt_id) AS n_receipts
      FROM receipt_items WHERE barcode IS NOT NULL GROUP BY 1)
ORDER BY rank
LIMIT 20
"""

SCAN_LAG_BY_MONTH_SQL = """
SELECT month, count(*) AS n, count(*) FILTER (WHERE lag > 720) AS n_late,
       quantile_disc(lag, 0.5) AS median_lag_hours
FROM (SELECT CAST(date_trunc('month', receipt_purchase_date) AS DATE) AS month,
             (epoch_us(scan_date) - epoch_us(receipt_purchase_date)) / 3.6e9 AS lag
      FROM receipts
      WHERE scan_date IS NOT NULL
        AND receipt_purchase_date >= TIMESTAMP '2019-01-01 00:00:00'
        AND receipt_purchase_date < TIMESTAMP '2021-07-01 00:00:00')
GROUP BY 1
"""

USER_RFM_SQL = """
SELECT user_id,
       CAST(floor((epoch_us(TIMESTAMP '2021-07-01 00:00:00') - epoch_us(max(receipt_purchase_date)))
                  / 86400000000) AS INTEGER) AS recency_days,
       count(DISTINCT receipt_id) AS frequency, sum(receipt_total) AS monetary
FROM receipts
WHERE user_id IS NOT NULL AND receipt_purchase_date IS NOT NULL
  AND receipt_purchase_date <= TIMESTAMP '2021-07-01 00:00:00'
GROUP BY 1
"""

USER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', receipt_purchase_date) AS DATE) AS month
  FROM receipts
  WHERE user_id IS NOT NULL
    AND receipt_purchase_date >= TIMESTAMP '2019-01-01 00:00:00'
    AND receipt_purchase_date < TIMESTAMP '2021-07-01 00:00:00'
), cohorts AS (
  SELECT user_id, min(month) AS cohort FROM active GROUP BY 1
)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS "offset",
       count(*) AS active_users,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort = c.cohort) AS cohort_size
FROM active a JOIN cohorts c USING (user_id)
GROUP BY 1, 2
"""

BARCODE_MONTHLY_PRICES_SQL = """
SELECT barcode, month, count(*) AS n, quantile_disc(unit, 0.5) AS median_unit,
       min(unit) AS min_unit, max(unit) AS max_unit
FROM (SELECT i.barcode, CAST(date_trunc('month', r.receipt_purchase_date) AS DATE) AS month,
             i.item_price / i.quantity AS unit
      FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
      WHERE i.barcode IS NOT NULL AND i.quantity > 0 AND i.item_price > 0 AND NOT isnan(i.item_price)
        AND r.receipt_purchase_date >= TIMESTAMP '2019-01-01 00:00:00'
        AND r.receipt_purchase_date < TIMESTAMP '2021-07-01 00:00:00')
GROUP BY 1, 2
"""
