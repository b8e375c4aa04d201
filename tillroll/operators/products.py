"""Products over time: clean product records, price indexes per category and
the last known price before each purchase.

Items get the date of every receipt row with their id; NULL ids never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp
from tillroll.operators.reports import join_items_receipts


def dated_prices(items: DataFrame, receipts: DataFrame, first_day, end_day) -> DataFrame:
    """Items bought from ``first_day`` until before ``end_day``, with the
    purchase date: those with a barcode, a positive quantity and a positive,
    finite price."""
    date = F.col("receipt_purchase_date")
    bought = receipts.where((date >= as_timestamp(first_day)) & (date < as_timestamp(end_day)))
    priced = items.where(F.col("barcode").isNotNull() & (F.col("quantity") > 0) & (F.col("item_price") > 0)
                         & (F.col("item_price") < float("inf")))
    return join_items_receipts(priced, bought.select("receipt_id", "receipt_purchase_date")).select("i.*", "r.receipt_purchase_date")


def category_price_index(items: DataFrame, receipts: DataFrame, first_month: str = "2019-01-01", months: int = 30) -> DataFrame:
    """``(category, month, n_matched, price_change, price_index)`` for each
    category and each of ``months`` months.

    Only products sold in both a month and the one before are compared:
    ``price_change`` is the geometric mean of their unit prices' ratios.  The
    index chains these changes, starting at 100; a month without a match
    leaves it as it is.  Category spellings that differ in letter case or
    outer spaces are one category.
    """
    start = F.lit(first_month).cast("date")
    category = F.lower(F.trim("category"))
    pairs = dated_prices(items, receipts, start, F.add_months(start, months)).where(category != "")
    monthly = pairs.groupBy(category.alias("category"), "barcode", F.trunc("receipt_purchase_date", "month").alias("month")).agg(
        (F.sum("item_price") / F.sum("quantity")).alias("price"))
    # One row for each month of a product, so that a window holds few rows.
    before = Window.partitionBy("category", "barcode").orderBy("month")
    matched = monthly.withColumn("_earlier", F.lag(F.struct("month", "price")).over(before)).withColumn(
        "_ratio", F.when(F.col("_earlier.month") == F.add_months("month", -1), F.ln(F.col("price") / F.col("_earlier.price"))))
    changes = matched.groupBy("category", "month").agg(F.count("_ratio").alias("n_matched"), F.avg("_ratio").alias("_change"))
    calendar = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.add_months(start, m)))
    every = changes.select("category").distinct().select("category", calendar.alias("month"))
    so_far = F.sum(F.coalesce("_change", F.lit(0.0))).over(Window.partitionBy("category").orderBy("month"))
    return every.join(changes, ["category", "month"], "left").select(
        "category", "month", F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"), F.exp("_change").alias("price_change"),
        (100 * F.exp(so_far)).alias("price_index"))


def product_catalog(items: DataFrame) -> DataFrame:
    """``(barcode, product_name, brand, category, n_rows, category_share)``,
    one clean record for each barcode.

    Each field is voted on twice: the value on most rows wins, where values
    that differ in letter case or outer spaces are one, and then its most
    frequent spelling.  Ties go to the text first by code point; missing and
    blank values have no vote.  ``category_share`` is the winner's share of
    the category votes.
    """
    fields = ["product_name", "brand", "category"]
    known = items.where(F.col("barcode").isNotNull())
    # Rows are counted by spelling in each task, so a barcode on a tenth of all rows is no burden.
    votes = known.select("barcode", F.inline(F.array(
        *[F.struct(F.lit(f).alias("field"), F.trim(f).alias("spelling")) for f in fields],
        F.struct(F.lit("rows").alias("field"), F.lit("row").alias("spelling")))))
    spellings = votes.where(F.col("spelling") != "").groupBy("barcode", "field", "spelling").agg(F.count(F.lit(1)).alias("n"))

    def most(text: str) -> Column:
        return F.min(F.struct((-F.col("n")).alias("less"), F.col(text).alias("text")))

    values = spellings.groupBy("barcode", "field", F.lower("spelling").alias("value")).agg(
        F.sum("n").alias("total"), most("spelling").getField("text").alias("spelling"))
    best = F.min(F.struct((-F.col("total")).alias("less"), "value", "spelling"))
    chosen = values.groupBy("barcode", "field").agg(best.alias("best"), F.sum("total").alias("votes"))

    def of(field: str, column: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.col(column)))

    return chosen.groupBy("barcode").agg(
        *[of(f, "best.spelling").alias(f) for f in fields], of("rows", "votes").alias("n_rows"),
        (-of("category", "best.less") / of("category", "votes")).alias("category_share"))


def last_known_prices(items: DataFrame, receipts: DataFrame, first_day: str = "2019-01-01", end_day: str = "2021-07-01") -> DataFrame:
    """Each item bought, with the product's last known price before.

    ``previous_date`` is the latest earlier time at which anybody bought the
    barcode, ``previous_price`` the lowest unit price at that time, and
    ``price_ratio`` the change since.  They are NULL for a first purchase.

    The search never sorts all purchases of a product: it looks among those
    of the same day, and takes the last price of an earlier day from a table
    with one row for each day.
    """
    pairs = dated_prices(items, receipts, first_day, end_day).withColumn("unit_price", F.col("item_price") / F.col("quantity"))
    day = F.to_date("receipt_purchase_date").alias("_day")
    known = pairs.groupBy("barcode", day, "receipt_purchase_date").agg(F.min("unit_price").alias("price"))
    price = F.struct(F.col("receipt_purchase_date").alias("date"), "price")
    in_day = Window.partitionBy("barcode", "_day").orderBy("receipt_purchase_date")
    days = known.groupBy("barcode", "_day").agg(F.max(price).alias("_last"))
    days = days.select("barcode", "_day", F.lag("_last").over(Window.partitionBy("barcode").orderBy("_day")).alias("_before"))
    previous = known.withColumn("_same_day", F.lag(price).over(in_day)).join(days, ["barcode", "_day"]).select(
        "barcode", "receipt_purchase_date", F.coalesce("_same_day", "_before").alias("_previous"))
    return pairs.join(previous, ["barcode", "receipt_purchase_date"]).select(
        "rewards_receipt_id", "item_index", "barcode", "receipt_purchase_date", "unit_price",
        F.col("_previous.date").alias("previous_date"), F.col("_previous.price").alias("previous_price"),
        (F.col("unit_price") / F.col("_previous.price")).alias("price_ratio"))


# DuckDB statements of the operators over the tables under their own names.
_DATED_PRICES = """
  SELECT i.*, r.receipt_purchase_date, item_price / quantity AS unit_price
  FROM receipt_items i JOIN receipts r ON i.rewards_receipt_id = r.receipt_id
  WHERE barcode IS NOT NULL AND quantity > 0 AND item_price > 0 AND isfinite(item_price)
    AND receipt_purchase_date >= TIMESTAMP '2019-01-01' AND receipt_purchase_date < TIMESTAMP '2021-07-01'
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH monthly AS (
  SELECT lower(trim(category, ' ')) AS category, barcode, date_trunc('month', receipt_purchase_date)::DATE AS month,
         sum(item_price) / sum(quantity) AS price
  FROM ({_DATED_PRICES}) WHERE trim(category, ' ') <> '' GROUP BY ALL
), changes AS (
  SELECT a.category, a.month, count(*) AS n_matched, exp(avg(ln(a.price / b.price))) AS price_change
  FROM monthly a JOIN monthly b ON a.category = b.category AND a.barcode = b.barcode AND a.month = b.month + INTERVAL 1 MONTH
  GROUP BY ALL
), calendar AS (
  SELECT category, unnest(generate_series(DATE '2019-01-01', DATE '2021-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT DISTINCT category FROM monthly)
)
SELECT category, month, coalesce(n_matched, 0) AS n_matched, price_change,
       100 * product(coalesce(price_change, 1)) OVER (PARTITION BY category ORDER BY month) AS price_index
FROM calendar LEFT JOIN changes USING (category, month)
"""


def _vote_statement(field: str) -> str:
    return f"""
  SELECT barcode, arg_min(spelling, (-total, value)) AS {field}, max(total) / sum(total) AS share
  FROM (SELECT barcode, lower(spelling) AS value, sum(n) AS total, arg_min(spelling, (-n, spelling)) AS spelling
        FROM (SELECT barcode, trim({field}, ' ') AS spelling, count(*) AS n FROM receipt_items GROUP BY ALL)
        WHERE spelling <> '' GROUP BY ALL)
  GROUP BY barcode"""


PRODUCT_CATALOG_SQL = f"""
SELECT b.barcode, product_name, brand, category, n_rows, c.share AS category_share
FROM (SELECT barcode, count(*) AS n_rows FROM receipt_items WHERE barcode IS NOT NULL GROUP BY barcode) b
LEFT JOIN ({_vote_statement("product_name")}) p USING (barcode)
LEFT JOIN ({_vote_statement("brand")}) r USING (barcode)
LEFT JOIN ({_vote_statement("category")}) c USING (barcode)
"""

LAST_KNOWN_PRICES_SQL = f"""
WITH pairs AS ({_DATED_PRICES}),
known AS (SELECT barcode, receipt_purchase_date, min(unit_price) AS price FROM pairs GROUP BY ALL),
previous AS (
  SELECT barcode, receipt_purchase_date, lag(receipt_purchase_date) OVER product AS previous_date, lag(price) OVER product AS previous_price
  FROM known WINDOW product AS (PARTITION BY barcode ORDER BY receipt_purchase_date)
)
SELECT rewards_receipt_id, item_index, barcode, receipt_purchase_date, unit_price, previous_date, previous_price,
       unit_price / previous_price AS price_ratio
FROM pairs JOIN previous USING (barcode, receipt_purchase_date)
"""
