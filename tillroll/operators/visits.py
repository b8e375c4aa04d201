"""How users come back: the time to their next purchase, and the order in
which they buy product categories."""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp
from tillroll.operators.reports import join_items_receipts
from tillroll.session import saved

# Histories of so many users are searched at a time.
USERS = 2000


def purchase_days(receipts: DataFrame, first_day: str, end_day: str, *columns: str) -> DataFrame:
    """Receipts of known users bought from ``first_day`` until before
    ``end_day``: ``user_id``, ``day`` and ``columns``."""
    date = F.col("receipt_purchase_date")
    kept = receipts.where(F.col("user_id").isNotNull() & (date >= as_timestamp(first_day)) & (date < as_timestamp(end_day)))
    return kept.select("user_id", F.to_date(date).alias("day"), *columns)


def days_to_next_purchase(receipts: DataFrame, first_day: str = "2019-01-01", end_day: str = "2021-07-01") -> DataFrame:
    """``(days, at_risk, returned, still_away)`` for each number of days after
    which somebody bought again.

    The wait after a user's last purchase has not ended when the data does.
    It counts among those ``at_risk`` up to its length, so ``still_away``,
    the share of waits that last longer, is not biased towards the users who
    came back (the product-limit estimate).
    """
    days = purchase_days(receipts, first_day, end_day).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    last_day = F.date_sub(F.lit(end_day).cast("date"), 1)
    waits = days.withColumn("_next", following).select(
        F.date_diff(F.coalesce("_next", last_day), "day").alias("days"), F.col("_next").isNotNull().alias("ended"))
    # One row for each length, so at most as many as there are days.
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("returned"))
    by_length = Window.orderBy("days")
    ended = lengths.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where(F.col("returned") > 0)
    return ended.select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_length).alias("still_away"))


def count_followers(histories: DataFrame, orders: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many users follow each of ``orders``, for those that any follows.

    ``sequence`` holds a user's days as sets of categories.  A user follows an
    order if its first category is met on some day, the next one on a later
    day, and so on, so it is enough to look for each on the first day possible.
    """
    orders = sorted(orders)
    names = sorted({category for order in orders for category in order})
    numbered = [tuple(map(names.index, order)) for order in orders]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbered), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, USERS):
                users = batch.column(0).slice(at, USERS)
                days = users.flatten()
                met = pc.index_in(days.flatten(), pa.array(names, days.type.value_type)).fill_null(-1).to_numpy()
                n_days, n_met = (pc.list_value_length(x).to_numpy() for x in (users, days))
                # One place for each day, and one after the last day of each user.
                end = np.cumsum(n_days + 1) - 1
                place = np.repeat(np.arange(len(days)) + np.repeat(np.arange(len(users)), n_days), n_met)
                # The place after the next day with a category, seen from each place.
                after = np.full((len(names), int(end[-1]) + 1), np.iinfo(np.int32).max, np.int32)
                after[met[met >= 0], place[met >= 0]] = place[met >= 0] + 1
                after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
                # Where the followers of each beginning of an order are, and their ends.
                followers, before = [(end - n_days, end)], ()
                for i, order in enumerate(numbered):
                    known = len(commonprefix([before, order]))
                    del followers[known + 1:]
                    for category in order[known:]:
                        now, last = followers[-1]
                        now = after[category][now]
                        followers.append((now[now <= last], last[now <= last]))
                    total[i] += len(followers[-1][0])
                    before = order
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["number", "n"])

    counted = histories.select("sequence").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    return {orders[number]: n for number, n in counted.where("n > 0").collect()}


def usual_category_order(items: DataFrame, receipts: DataFrame, first_day: str = "2019-01-01", end_day: str = "2021-07-01",
                         min_support: float = 0.2) -> DataFrame:
    """``(categories, length, n_users, support)``: the sequences of categories
    that at least ``min_support`` of the users buy in this order, each on a
    later day than the one before; other purchases may lie between.

    A user's history is a list of days with the set of categories bought on
    each, so it is bounded by the period, whatever the user buys.  Each pass
    over the histories counts the orders that are one category longer than
    those found before, and only if all their parts were found.
    """
    category = F.lower(F.trim("category"))
    days = join_items_receipts(items.where(category != "").select("rewards_receipt_id", category.alias("category")),
                               purchase_days(receipts, first_day, end_day, "receipt_id")).groupBy("user_id", "day").agg(
        F.collect_set("category").alias("categories"))
    by_day = F.array_sort(F.collect_list(F.struct("day", "categories")))
    histories = saved(days.groupBy("user_id").agg(F.transform(by_day, lambda d: d["categories"]).alias("sequence")), "user-histories")
    n_users = histories.count()
    least = max(1, math.ceil(min_support * n_users - 1e-9))
    single = histories.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("category")).groupBy("category").count()
    level = {(name,): n for name, n in single.where(F.col("count") >= least).collect()}
    found, usual = dict(level), sorted(level)
    while level:
        longer = [order + last for order in level for last in usual]
        longer = [order for order in longer if all(order[:i] + order[i + 1:] in level for i in range(len(order)))]
        level = {order: n for order, n in count_followers(histories, longer).items() if n >= least} if longer else {}
        found |= level
    return items.sparkSession.createDataFrame([(list(order), len(order), n, n / n_users) for order, n in found.items()],
                                              "categories array<string>, length int, n_users bigint, support double")


# DuckDB statements of the operators over the tables under their own names.
DAYS_TO_NEXT_PURCHASE_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, receipt_purchase_date::DATE AS day FROM receipts
  WHERE user_id IS NOT NULL AND receipt_purchase_date >= TIMESTAMP '2019-01-01' AND receipt_purchase_date < TIMESTAMP '2021-07-01'
), waits AS (
  SELECT coalesce(following, DATE '2021-06-30') - day AS length, following IS NOT NULL AS ended
  FROM (SELECT *, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS following FROM days)
), ends AS (
  SELECT length AS days, (SELECT count(*) FROM waits w WHERE w.length >= e.length) AS at_risk, count(*) AS returned
  FROM waits e WHERE ended GROUP BY length
)
SELECT days::INTEGER AS days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_away FROM ends
"""
