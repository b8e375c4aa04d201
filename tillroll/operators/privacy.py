"""Users' data leaving the tables: erased on request, or released to
outsiders only where many users share the same place and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import RECEIPT_COLUMNS
from tillroll.session import saved
from tillroll.sources.uploads import raw_csv_cells, strip_line_end, unquote_cell


def _cell(position: int) -> Column:
    """A cell of a data line; NULL in headers, blank and short lines."""
    text = strip_line_end("line")
    return F.when((F.col("line_no") != 1) & (text != ""), unquote_cell(F.get(raw_csv_cells(text), F.lit(position))))


# Where each table keeps the receipt id and, if it has one, the user.
OWNERS = {
    "receipts": (F.col, "receipt_id", "user_id"),
    "receipt_items": (F.col, "rewards_receipt_id", None),
    "receipt_lines": (_cell, 0, RECEIPT_COLUMNS.index("user_id")),
    "item_lines": (_cell, 0, None),
    "receipt_reviews": (F.col, "receipt_id", None),
}


def named_users(receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """``user_id``: every user that the receipts or their raw lines name."""
    position = RECEIPT_COLUMNS.index("user_id")
    return receipts.select("user_id").union(receipt_lines.select(_cell(position))).where("user_id is not null").distinct()


def erase_users(tables: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """``tables`` (those of ``OWNERS``) without the data of ``users``.

    A receipt belongs to a user if any record or raw line of it, old versions
    included, names the user.  All rows of such receipts go, in every table,
    and rows that name the user without a receipt id.  Letter case does not
    matter.  All other rows stay as they are, header lines too.
    """
    asked = users.select(F.lower("user_id").alias("_user")).where("_user is not null").distinct()

    def keyed(name: str) -> DataFrame:
        at, receipt, user = OWNERS[name]
        table = tables[name].withColumn("_receipt", F.lower(at(receipt)))
        return table if user is None else table.withColumn("_user", F.lower(at(user)))

    owned = [keyed(name).join(asked, "_user", "left_semi").select("_receipt") for name, owner in OWNERS.items() if owner[2] is not None]
    # Stored, as every table is compared with it.
    marked = saved(reduce(DataFrame.union, owned).where("_receipt is not null").distinct(), "erased-receipts")

    def left(name: str) -> DataFrame:
        rows = keyed(name).join(marked, "_receipt", "left_anti")
        rows = rows if OWNERS[name][2] is None else rows.join(asked, "_user", "left_anti")
        return rows.select(*[F.col(f"`{c}`") for c in tables[name].columns])

    return {name: left(name) for name in OWNERS}


def anonymous_receipts(receipts: DataFrame, least_users: int = 10) -> DataFrame:
    """``(level, state, city, period, receipt_total, digital_receipt)``: the
    receipts with their place and time only as exact as ``least_users`` users
    share.

    Each receipt is released at the first level at which its group has enough
    users: 1 state, city and day; 2 state, city and month; 3 state and month;
    4 state and year.  A group is judged by the receipts not released before,
    so no combination of what is released has fewer users behind it.  What is
    left is withheld, as are receipts without a user, a date or a state.
    """
    state, city, date = F.upper(F.trim("store_state")), F.upper(F.trim("store_city")), F.col("receipt_purchase_date")
    left = receipts.where(F.col("user_id").isNotNull() & date.isNotNull() & (state != "")).select(
        state.alias("state"), F.when(city != "", city).alias("city"), F.to_date(date).alias("day"), "user_id", "receipt_total", "digital_receipt")
    released = []
    for level, (place, unit) in enumerate([("city", "day"), ("city", "month"), (None, "month"), (None, "year")], 1):
        period = F.col("day") if unit == "day" else F.trunc("day", unit)
        keys = ["state", "_place", "_period"]
        # Rows without a city have no group at the levels that show it.
        rows = left.withColumn("_place", F.col(place) if place else F.lit("")).withColumn("_period", period)
        users = rows.where("_place is not null").select(*keys, "user_id").distinct()
        # Stored, so that the joins are planned by its measured size.
        groups = saved(users.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_users).drop("_n"), "shared-places")
        released.append(rows.join(groups, keys, "left_semi").select(
            F.lit(level).alias("level"), "state", (F.col("city") if place else F.lit(None).cast("string")).alias("city"),
            F.col("_period").alias("period"), "receipt_total", "digital_receipt"))
        left = rows.join(groups, keys, "left_anti").drop("_place", "_period")
    return reduce(DataFrame.unionByName, released)


# DuckDB statement of anonymous_receipts over the table under its own name.
def _level(number: int, source: str, city: str, unit: str) -> str:
    keys = f"state, {city} AS place, date_trunc('{unit}', day)::DATE AS period"
    return f"""
level{number} AS (
  SELECT *, place IS NOT NULL AND n >= 10 AS shared
  FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY state, place, period) AS n FROM (SELECT * EXCLUDE (place, period, n, shared), {keys} FROM {source}))
)"""


ANONYMOUS_RECEIPTS_SQL = f"""
WITH level0 AS (
  SELECT upper(trim(store_state, ' ')) AS state, nullif(upper(trim(store_city, ' ')), '') AS city, receipt_purchase_date::DATE AS day, user_id,
         receipt_total, digital_receipt, '' AS place, NULL::DATE AS period, 0 AS n, false AS shared
  FROM receipts WHERE user_id IS NOT NULL AND receipt_purchase_date IS NOT NULL AND trim(store_state, ' ') <> ''
), {_level(1, "level0", "city", "day")}, {_level(2, "level1 WHERE NOT shared", "city", "month")},
{_level(3, "level2 WHERE NOT shared", "''", "month")}, {_level(4, "level3 WHERE NOT shared", "''", "year")}
""" + " UNION ALL ".join(
    f"SELECT {n} AS level, state, {'city' if n < 3 else 'NULL'} AS city, period, receipt_total, digital_receipt FROM level{n} WHERE shared"
    for n in (1, 2, 3, 4)) + "\n"
