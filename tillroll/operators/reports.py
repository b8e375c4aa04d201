"""The three spending reports and the join beneath the discount report.

* state totals: receipt totals per store state over recent scans;
* category discounts: the price-weighted discount per item category over
  recent purchases;
* user totals: receipt totals per user over recent purchases.

Each takes a lookback in calendar months and an ``as_of`` time (default: now).
The cutoff is exclusive and has no upper bound: receipts dated after
``as_of`` still count.  Keys are compared exactly, so ``wi`` and ``WI`` are
different states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import cutoff_text
from tillroll.functions.dates import lookback_cutoff

# DuckDB statements stating the reports over tables registered under their
# own names, for the standard report settings (as of 2021-07-01 00:00:00,
# a 20 month lookback, so the cutoff is 2019-11-01 00:00:00).
STATE_TOTALS_SQL = """
SELECT store_state AS state, sum(receipt_total) AS total
FROM receipts
WHERE scan_date > TIMESTAMP '2019-11-01 00:00:00'
  AND store_state IS NOT NULL AND receipt_total IS NOT NULL
GROUP BY store_state
ORDER BY total DESC, state
"""

CATEGORY_DISCOUNTS_SQL = """
SELECT category, 1 - sum(discounted_price) / nullif(sum(item_price), 0) AS discount
FROM receipt_items JOIN receipts ON rewards_receipt_id = receipt_id
WHERE receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00'
  AND category IS NOT NULL AND discounted_price IS NOT NULL
  AND item_price IS NOT NULL AND item_price <> 0
GROUP BY category
ORDER BY discount DESC NULLS LAST, category
"""

USER_TOTALS_SQL = """
SELECT user_id, sum(receipt_total) AS purchase
FROM receipts
WHERE receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00'
GROUP BY user_id
ORDER BY purchase DESC NULLS LAST, user_id NULLS LAST
"""

JOIN_ITEMS_RECEIPTS_SQL = """
SELECT i.rewards_receipt_id, i.item_index, i.category, i.quantity, i.item_price,
       i.discounted_price, r.user_id, r.store_state, r.receipt_purchase_date
FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
"""

CATEGORY_DISCOUNTS_NULL_SAFE_SQL = """
SELECT category, 1 - sum(discounted_price) / nullif(sum(item_price), 0) AS discount
FROM receipt_items JOIN receipts ON rewards_receipt_id IS NOT DISTINCT FROM receipt_id
WHERE receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00'
  AND category IS NOT NULL AND discounted_price IS NOT NULL
  AND item_price IS NOT NULL AND item_price <> 0
GROUP BY category
ORDER BY discount DESC NULLS LAST, category
"""

TOP_DISCOUNT_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY discount DESC NULLS LAST, category) AS INTEGER) AS rank,
       category, discount
FROM (""" + CATEGORY_DISCOUNTS_SQL + """) d
ORDER BY rank
LIMIT 50
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchase DESC NULLS LAST, user_id NULLS LAST) AS INTEGER) AS rank,
       user_id, purchase
FROM (""" + USER_TOTALS_SQL + """) u
ORDER BY rank
LIMIT 70
"""

# Report 2 as Spark SQL over a view named ``receipts``; the cutoff is a
# bound parameter, never pasted into the text.
USER_TOTALS_STATEMENT = """
SELECT user_id, sum(receipt_total) AS purchase
FROM receipts
WHERE receipt_purchase_date > CAST(:cutoff AS TIMESTAMP_NTZ)
GROUP BY user_id
ORDER BY purchase DESC NULLS LAST, user_id ASC NULLS LAST
"""


def _recent(df: DataFrame, date_column: str, months: int, as_of) -> DataFrame:
    """Rows whose date is strictly after the lookback cutoff; NULL dates drop."""
    return df.where(F.col(date_column) > lookback_cutoff(months, as_of))


def state_totals(receipts: DataFrame, months: int = 20, as_of=None) -> DataFrame:
    """Report 0: ``(state, total)``, total receipt amount per store state.

    Keeps receipts scanned after the cutoff that have a state and a total;
    zero and negative totals count, NaN makes NaN.  Largest first (NaN
    first), ties by state.
    """
    recent = _recent(receipts, "scan_date", months, as_of).where(
        F.col("store_state").isNotNull() & F.col("receipt_total").isNotNull()
    )
    return (
        recent.groupBy("store_state")
        .agg(F.sum("receipt_total").alias("total"))
        .select(F.col("store_state").alias("state"), "total")
        .orderBy(F.col("total").desc(), F.col("state").asc())
    )


def join_items_receipts(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pair every item with every receipt row of the same id.

    The match is exact text; a receipt id on two rows pairs its items twice,
    items without a receipt drop out and NULL ids never match (a NULL-keyed
    match would pair every id-less item with every id-less receipt).  Both
    tables grow with the data, so the join is a shuffle join; adaptive
    execution switches to a broadcast only when the receipts side measures
    small at run time.
    """
    i = items.alias("i")
    r = receipts.alias("r")
    return i.join(r, F.col("i.rewards_receipt_id") == F.col("r.receipt_id"), "inner")


def item_receipt_pairs(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """The columns of each item/receipt pair that the item analyses read."""
    return join_items_receipts(items, receipts).select(
        F.col("i.rewards_receipt_id").alias("rewards_receipt_id"),
        F.col("i.item_index").alias("item_index"),
        F.col("i.category").alias("category"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.item_price").alias("item_price"),
        F.col("i.discounted_price").alias("discounted_price"),
        F.col("r.user_id").alias("user_id"),
        F.col("r.store_state").alias("store_state"),
        F.col("r.receipt_purchase_date").alias("receipt_purchase_date"),
    )


def discount_ratio(discounted_sum: Column, price_sum: Column) -> Column:
    """``1 - discounted / price``: a fraction, negative for a markup, NULL
    when the prices sum to zero."""
    return F.lit(1.0) - F.try_divide(discounted_sum, price_sum)


def priced_recent_pairs(items: DataFrame, receipts: DataFrame, months: int, as_of, key: str) -> DataFrame:
    """Item/receipt pairs purchased after the cutoff whose ``key``,
    discounted price and non-zero price are all present.

    The item-side filters and the receipt date filter are applied before the
    join so that only the needed rows and columns are shuffled.
    """
    kept_items = _priced_items(items, key)
    receipt_cols = ["receipt_id", "store_state", "user_id"]
    kept_receipts = _recent(receipts, "receipt_purchase_date", months, as_of).select(*receipt_cols)
    i = kept_items.alias("i")
    r = kept_receipts.alias("r")
    condition = F.col("i.rewards_receipt_id") == F.col("r.receipt_id")
    return i.join(r, condition, "inner").select("i.*", "r.store_state", "r.user_id")


def _priced_items(items: DataFrame, key: str) -> DataFrame:
    item_cols = {"rewards_receipt_id", "discounted_price", "item_price", key}
    return items.where(
        F.col(key).isNotNull()
        & F.col("discounted_price").isNotNull()
        & F.col("item_price").isNotNull()
        & (F.col("item_price") != 0)
    ).select(*sorted(item_cols))


def _null_safe_weighted_items(items: DataFrame, receipts: DataFrame, months: int, as_of, key: str) -> DataFrame:
    """Items weighted by the number of recent receipt rows sharing their id,
    NULL ids matching each other.

    Receipts are first counted per id (one row per id, one row for all NULL
    ids), so each item meets at most one row: the many-to-many pairing of
    id-less items with id-less receipts becomes a multiplication, never an
    enumeration of pairs.
    """
    counts = (
        _recent(receipts, "receipt_purchase_date", months, as_of)
        .groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("n_receipts"))
    )
    i = _priced_items(items, key).alias("i")
    c = counts.alias("c")
    joined = i.join(c, F.col("i.rewards_receipt_id").eqNullSafe(F.col("c.receipt_id")), "inner")
    return joined.select(
        F.col(f"i.{key}").alias(key),
        (F.col("i.discounted_price") * F.col("c.n_receipts")).alias("discounted_price"),
        (F.col("i.item_price") * F.col("c.n_receipts")).alias("item_price"),
    )


def category_discounts(items: DataFrame, receipts: DataFrame, months: int = 20, as_of=None,
                       null_safe: bool = False) -> DataFrame:
    """Report 1: ``(category, discount)``, the price-weighted discount per
    category: ``1 - sum(discounted_price) / sum(item_price)``.

    Quantity is ignored; negative prices stay; NULL when the prices sum to
    zero.  Largest first, NULL last, ties by category.  With ``null_safe``,
    items without a receipt id pair with every recent receipt without one.
    """
    if null_safe:
        pairs = _null_safe_weighted_items(items, receipts, months, as_of, "category")
    else:
        pairs = priced_recent_pairs(items, receipts, months, as_of, "category")
    return (
        pairs.groupBy("category")
        .agg(discount_ratio(F.sum("discounted_price"), F.sum("item_price")).alias("discount"))
        .orderBy(F.col("discount").desc_nulls_last(), F.col("category").asc())
    )


def user_totals(receipts: DataFrame, months: int = 20, as_of=None) -> DataFrame:
    """Report 2: ``(user_id, purchase)``, total receipt amount per user.

    The NULL user is a group of its own; NULL totals are skipped and a group
    with no total is NULL.  Largest first, NULL last, ties by user.
    Heavy users are pre-aggregated inside each task before the shuffle, so a
    user holding a large share of the receipts costs one row per task.
    """
    recent = _recent(receipts, "receipt_purchase_date", months, as_of)
    return (
        recent.groupBy("user_id")
        .agg(F.sum("receipt_total").alias("purchase"))
        .orderBy(F.col("purchase").desc_nulls_last(), F.col("user_id").asc_nulls_last())
    )


def user_totals_sql(receipts: DataFrame, months: int = 20, as_of=None, view_name: str = "receipts") -> DataFrame:
    """Report 2 as a SQL statement over ``receipts`` registered as a view.

    The cutoff is bound as a named parameter; Catalyst plans the statement
    exactly as it plans :func:`user_totals`.
    """
    receipts.createOrReplaceTempView(view_name)
    statement = USER_TOTALS_STATEMENT.replace("FROM receipts", f"FROM {view_name}")
    return receipts.sparkSession.sql(statement, args={"cutoff": cutoff_text(months, as_of)})


def ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` = position from 1.

    The limit runs first, as a per-task top-k merged into one small result,
    so only ``k`` rows ever meet in the final ranking.
    """
    top = df.orderBy(*order).limit(int(k))
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *df.columns).orderBy("rank")


def top_discount_categories(items: DataFrame, receipts: DataFrame, months: int = 20, as_of=None,
                            k: int = 50) -> DataFrame:
    """The ``k`` categories with the largest price-weighted discount."""
    report = category_discounts(items, receipts, months, as_of)
    return ranked_top(report, k, [F.col("discount").desc_nulls_last(), F.col("category").asc()])


def report_order(key: str, value: str) -> list:
    """The order of all reports: largest value first, ties by key."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_users(receipts: DataFrame, months: int = 20, as_of=None, k: int = 70) -> DataFrame:
    """The ``k`` users with the largest receipt totals."""
    report = user_totals(receipts, months, as_of)
    return ranked_top(report, k, [F.col("purchase").desc_nulls_last(), F.col("user_id").asc_nulls_last()])
