"""Data-quality operators: duplicates, versions, orphans, mismatches,
barcode checks and implausible dates.

Receipts arrive more than once (exact repeats and older versions with an
earlier ``modify_date``), items can point at receipts that do not exist, and
barcodes and dates are often wrong.  These operators find or resolve those
cases as plain aggregations and joins, so each runs as one or two shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import as_timestamp, lookback_cutoff
from tillroll.functions.text import mask_commas, normalize_code, normalize_label, upc_check_digit_valid
from tillroll.schemas import ITEM_COLUMNS, RECEIPT_COLUMNS
from tillroll.sources.uploads import data_lines


def latest_receipt_versions(receipts: DataFrame) -> DataFrame:
    """One current record per receipt id, with ``n_rows`` = rows seen.

    The winner has the greatest ``modify_date`` (NULL oldest), then the
    greater ``scan_date``, then the greater ``receipt_total`` (NULLs lowest).
    Taking the maximum of a struct ordered by those fields is an aggregate,
    so it is combined inside each task before the shuffle.
    """
    ranked = F.struct(
        F.col("modify_date").alias("k1"),
        F.col("scan_date").alias("k2"),
        F.col("receipt_total").alias("k3"),
        F.struct(*RECEIPT_COLUMNS).alias("row"),
    )
    latest = (
        receipts.where(F.col("receipt_id").isNotNull())
        .groupBy("receipt_id")
        .agg(F.max(ranked).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    )
    return latest.select(*[F.col(f"best.row.{c}").alias(c) for c in RECEIPT_COLUMNS], "n_rows")


def dedup_receipt_items(items: DataFrame) -> DataFrame:
    """Distinct item rows (all 13 columns equal, NULL equal to NULL) with
    ``n_copies``, the number of input rows equal to each.

    Most rows have no copy, so each task keeps nearly all its rows in memory
    to find the copies among them.  The rows are first dealt into partitions
    of the advisory size, so this does not grow with the files, and many
    copies of one row are still counted by many tasks.
    """
    dealt = items.withColumn("_row", F.monotonically_increasing_id()).hint("rebalance", "_row")
    return dealt.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def mask_item_commas(items: DataFrame) -> DataFrame:
    """The item table with every comma in its text cells replaced by ``?``."""
    columns = []
    for field in items.schema.fields:
        if isinstance(field.dataType, T.StringType):
            columns.append(mask_commas(F.col(field.name)).alias(field.name))
        else:
            columns.append(F.col(field.name))
    return items.select(*columns)


def state_totals_normalized(receipts: DataFrame, months: int = 20, as_of=None) -> DataFrame:
    """State totals where case and surrounding spaces of the state code do
    not matter; codes empty after trimming are dropped."""
    kept = receipts.where(
        (F.col("scan_date") > lookback_cutoff(months, as_of))
        & F.col("store_state").isNotNull()
        & F.col("receipt_total").isNotNull()
    ).select(normalize_code("store_state").alias("state"), "receipt_total")
    return (
        kept.where(F.col("state") != "")
        .groupBy("state")
        .agg(F.sum("receipt_total").alias("total"))
        .orderBy(F.col("total").desc(), F.col("state").asc())
    )


def category_name_variants(items: DataFrame) -> DataFrame:
    """Category spellings grouped by their trimmed, lower-cased form.

    ``variants`` lists the raw texts in code-point order.  The set per name
    is small (a handful of spellings), so collecting it is bounded.
    """
    named = items.where(F.col("category").isNotNull()).select(
        normalize_label("category").alias("normalized"), "category"
    )
    grouped = (
        named.where(F.col("normalized") != "")
        .groupBy("normalized")
        .agg(F.array_sort(F.collect_set("category")).alias("variants"), F.count(F.lit(1)).alias("n_rows"))
    )
    return grouped.select(
        "normalized", "variants", F.size("variants").cast("long").alias("n_variants"), "n_rows"
    )


def orphan_items(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Item rows whose receipt id matches no receipt exactly."""
    ids = receipts.where(F.col("receipt_id").isNotNull()).select(F.col("receipt_id").alias("rewards_receipt_id"))
    return (
        items.where(F.col("rewards_receipt_id").isNotNull())
        .join(ids, "rewards_receipt_id", "left_anti")
        .select("rewards_receipt_id", "item_index", "category", "item_price", "discounted_price")
    )


def receipts_without_items(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipt ids that no item row refers to, with their row count and the
    largest printed item count."""
    per_id = (
        receipts.where(F.col("receipt_id").isNotNull())
        .groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("receipt_item_count").alias("receipt_item_count"))
    )
    referenced = items.where(F.col("rewards_receipt_id").isNotNull()).select(
        F.col("rewards_receipt_id").alias("receipt_id")
    )
    return per_id.join(referenced, "receipt_id", "left_anti")


def _latest_by_modify(receipts: DataFrame, tie_column: str) -> DataFrame:
    """Per receipt id, ``tie_column`` of the latest record (greatest
    ``modify_date``, NULL oldest; ties to the greater value)."""
    best = F.max(F.struct(F.col("modify_date").alias("m"), F.col(tie_column).alias("v")))
    return (
        receipts.where(F.col("receipt_id").isNotNull())
        .groupBy("receipt_id")
        .agg(best.alias("best"))
        .select("receipt_id", F.col("best.v").alias(tie_column))
    )


def item_count_mismatches(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts whose printed item count differs from the number of distinct
    item positions recorded for them (0 when none)."""
    printed = _latest_by_modify(receipts, "receipt_item_count").where(F.col("receipt_item_count").isNotNull())
    actual = (
        items.where(F.col("rewards_receipt_id").isNotNull() & F.col("item_index").isNotNull())
        .select(F.col("rewards_receipt_id").alias("receipt_id"), "item_index")
        .groupBy("receipt_id")
        .agg(F.countDistinct("item_index").alias("actual"))
    )
    joined = printed.join(actual, "receipt_id", "left").select(
        "receipt_id",
        F.col("receipt_item_count").alias("printed"),
        F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
    )
    return joined.where(F.col("printed") != F.col("actual"))


def receipt_total_reconciliation(receipts: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Receipts whose total disagrees with the sum of their item prices.

    The item side counts exact repeated rows once and prices each line at
    its discounted price, or its price when that is missing.
    """
    totals = _latest_by_modify(receipts, "receipt_total").where(F.col("receipt_total").isNotNull())
    line_price = F.coalesce(F.col("discounted_price"), F.col("item_price"))
    sums = (
        items.where(F.col("rewards_receipt_id").isNotNull())
        .dropDuplicates(ITEM_COLUMNS)
        .groupBy(F.col("rewards_receipt_id").alias("receipt_id"))
        .agg(F.sum(line_price).alias("items_sum"))
    )
    joined = totals.join(sums, "receipt_id", "left").select(
        "receipt_id", "receipt_total", "items_sum", (F.col("receipt_total") - F.col("items_sum")).alias("diff")
    )
    return joined.where(F.col("items_sum").isNull() | (F.abs(F.col("diff")) > F.lit(tolerance)))


def barcode_check_digits(items: DataFrame) -> DataFrame:
    """Each distinct barcode with its row count and whether it passes the
    12-digit UPC check-digit rule."""
    return (
        items.where(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("barcode", "n_rows", upc_check_digit_valid("barcode").alias("valid"))
    )


def barcode_orig_consistency(items: DataFrame) -> DataFrame:
    """How the barcode as read relates to the normalized barcode:
    ``same``, ``zeros_dropped``, ``check_digit_dropped`` or ``other``."""
    stripped = F.regexp_replace("barcode", "^0+", "")
    without_check = F.substring(stripped, F.lit(1), F.length(stripped) - 1)
    relation = (
        F.when(F.col("barcode_orig") == F.col("barcode"), F.lit("same"))
        .when(stripped == F.col("barcode_orig"), F.lit("zeros_dropped"))
        .when(without_check == F.col("barcode_orig"), F.lit("check_digit_dropped"))
        .otherwise(F.lit("other"))
    )
    return (
        items.where(F.col("barcode_orig").isNotNull() & F.col("barcode").isNotNull())
        .select(relation.alias("relation"), "barcode")
        .groupBy("relation")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("barcode").alias("n_barcodes"))
    )


def implausible_receipt_dates(receipts: DataFrame, as_of=None, earliest: str = "2000-01-01 00:00:00") -> DataFrame:
    """One row per receipt row and reason its dates cannot be right:
    ``early_purchase``, ``future_purchase``, ``scan_before_purchase`` or
    ``modify_before_scan``.  A NULL date makes its tests false."""
    purchase, scan, modify = F.col("receipt_purchase_date"), F.col("scan_date"), F.col("modify_date")
    reasons = F.array_compact(
        F.array(
            F.when(purchase < as_timestamp(earliest), F.lit("early_purchase")),
            F.when(purchase > as_timestamp(as_of), F.lit("future_purchase")),
            F.when(scan < purchase, F.lit("scan_before_purchase")),
            F.when(modify < scan, F.lit("modify_before_scan")),
        )
    )
    return receipts.select(
        "receipt_id", F.explode(reasons).alias("reason"), "receipt_purchase_date", "scan_date"
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose text appears in two or more upload files, with the
    number of files, copies and the first file holding it."""
    return (
        data_lines(lines)
        .groupBy(F.col("text").alias("line"))
        .agg(
            F.countDistinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("n_files") >= 2)
    )


# DuckDB statements of the same results over tables registered under their
# own names (as of 2021-07-01 00:00:00; lookback cutoff 2019-11-01 00:00:00).
LATEST_RECEIPT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, count(*) OVER (PARTITION BY receipt_id) AS n_rows,
         row_number() OVER (PARTITION BY receipt_id
                            ORDER BY modify_date DESC NULLS LAST, scan_date DESC NULLS LAST,
                                     receipt_total DESC NULLS LAST) AS rn
  FROM receipts WHERE receipt_id IS NOT NULL
) WHERE rn = 1
"""

DEDUP_RECEIPT_ITEMS_SQL = """
SELECT rewards_receipt_id, item_index, receipt_description, barcode_orig, barcode, quantity,
       item_price, discounted_price, weight, rewards_group, brand, category, product_name,
       count(*) AS n_copies
FROM receipt_items
GROUP BY ALL
"""

MASK_COMMAS_SQL = """
SELECT replace(rewards_receipt_id, ',', '?') AS rewards_receipt_id, item_index,
       replace(receipt_description, ',', '?') AS receipt_description,
       replace(barcode_orig, ',', '?') AS barcode_orig, replace(barcode, ',', '?') AS barcode,
       quantity, item_price, discounted_price, weight,
       replace(rewards_group, ',', '?') AS rewards_group, replace(brand, ',', '?') AS brand,
       replace(category, ',', '?') AS category, replace(product_name, ',', '?') AS product_name
FROM receipt_items
"""

STATE_TOTALS_NORMALIZED_SQL = """
SELECT upper(trim(store_state, ' \t')) AS state, sum(receipt_total) AS total
FROM receipts
WHERE scan_date > TIMESTAMP '2019-11-01 00:00:00'
  AND store_state IS NOT NULL AND receipt_total IS NOT NULL
  AND trim(store_state, ' \t') <> ''
GROUP BY 1
ORDER BY total DESC, state
"""

CATEGORY_NAME_VARIANTS_SQL = """
SELECT normalized, list_sort(list(DISTINCT category)) AS variants,
       count(DISTINCT category) AS n_variants, count(*) AS n_rows
FROM (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized, category
      FROM receipt_items WHERE category IS NOT NULL)
WHERE normalized <> ''
GROUP BY normalized
"""

ORPHAN_ITEMS_SQL = """
SELECT rewards_receipt_id, item_index, category, item_price, discounted_price
FROM receipt_items i
WHERE rewards_receipt_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = i.rewards_receipt_id)
"""

RECEIPTS_WITHOUT_ITEMS_SQL = """
SELECT receipt_id, count(*) AS n_rows, max(receipt_item_count) AS receipt_item_count
FROM receipts r
WHERE receipt_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receipt_items i WHERE i.rewards_receipt_id = r.receipt_id)
GROUP BY receipt_id
"""

ITEM_COUNT_MISMATCHES_SQL = """
WITH latest AS (
  SELECT receipt_id, receipt_item_count AS printed
  FROM (SELECT receipt_id, receipt_item_count,
               row_number() OVER (PARTITION BY receipt_id
                                  ORDER BY modify_date DESC NULLS LAST, receipt_item_count DESC NULLS LAST) AS rn
        FROM receipts WHERE receipt_id IS NOT NULL)
  WHERE rn = 1 AND receipt_item_count IS NOT NULL
), actual AS (
  SELECT rewards_receipt_id AS receipt_id, count(DISTINCT item_index) AS actual
  FROM receipt_items WHERE rewards_receipt_id IS NOT NULL AND item_index IS NOT NULL
  GROUP BY 1
)
SELECT l.receipt_id, l.printed, coalesce(a.actual, 0) AS actual
FROM latest l LEFT JOIN actual a USING (receipt_id)
WHERE l.printed <> coalesce(a.actual, 0)
"""

RECEIPT_TOTAL_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT receipt_id, receipt_total
  FROM (SELECT receipt_id, receipt_total,
               row_number() OVER (PARTITION BY receipt_id
                                  ORDER BY modify_date DESC NULLS LAST, receipt_total DESC NULLS LAST) AS rn
        FROM receipts WHERE receipt_id IS NOT NULL)
  WHERE rn = 1 AND receipt_total IS NOT NULL
), items AS (
  SELECT rewards_receipt_id AS receipt_id, sum(coalesce(discounted_price, item_price)) AS items_sum
  FROM (SELECT DISTINCT * FROM receipt_items WHERE rewards_receipt_id IS NOT NULL)
  GROUP BY 1
)
SELECT l.receipt_id, l.receipt_total, i.items_sum, l.receipt_total - i.items_sum AS diff
FROM latest l LEFT JOIN items i USING (receipt_id)
WHERE i.items_sum IS NULL OR abs(l.receipt_total - i.items_sum) > 0.01
"""

BARCODE_CHECK_DIGITS_SQL = """
SELECT barcode, count(*) AS n_rows,
       coalesce(regexp_full_match(barcode, '[0-9]{12}') AND
         (3 * (CAST(substr(barcode, 1, 1) AS INT) + CAST(substr(barcode, 3, 1) AS INT)
               + CAST(substr(barcode, 5, 1) AS INT) + CAST(substr(barcode, 7, 1) AS INT)
               + CAST(substr(barcode, 9, 1) AS INT) + CAST(substr(barcode, 11, 1) AS INT))
          + CAST(substr(barcode, 2, 1) AS INT) + CAST(substr(barcode, 4, 1) AS INT)
          + CAST(substr(barcode, 6, 1) AS INT) + CAST(substr(barcode, 8, 1) AS INT)
          + CAST(substr(barcode, 10, 1) AS INT) + CAST(substr(barcode, 12, 1) AS INT)) % 10 = 0,
         false) AS valid
FROM receipt_items
WHERE barcode IS NOT NULL
GROUP BY barcode
"""

BARCODE_ORIG_CONSISTENCY_SQL = """
SELECT relation, count(*) AS n_rows, count(DISTINCT barcode) AS n_barcodes
FROM (
  SELECT barcode,
         CASE WHEN barcode_orig = barcode THEN 'same'
              WHEN ltrim(barcode, '0') = barcode_orig THEN 'zeros_dropped'
              WHEN left(ltrim(barcode, '0'), length(ltrim(barcode, '0')) - 1) = barcode_orig
                THEN 'check_digit_dropped'
              ELSE 'other' END AS relation
  FROM receipt_items WHERE barcode_orig IS NOT NULL AND barcode IS NOT NULL
)
GROUP BY relation
"""

IMPLAUSIBLE_RECEIPT_DATES_SQL = """
SELECT receipt_id, 'early_purchase' AS reason, receipt_purchase_date, scan_date FROM receipts
WHERE receipt_purchase_date < TIMESTAMP '2000-01-01 00:00:00'
UNION ALL
SELECT receipt_id, 'future_purchase', receipt_purchase_date, scan_date FROM receipts
WHERE receipt_purchase_date > TIMESTAMP '2021-07-01 00:00:00'
UNION ALL
SELECT receipt_id, 'scan_before_purchase', receipt_purchase_date, scan_date FROM receipts
WHERE scan_date < receipt_purchase_date
UNION ALL
SELECT receipt_id, 'modify_before_scan', receipt_purchase_date, scan_date FROM receipts
WHERE modify_date < scan_date
"""

RESENT_LINES_SQL = """
SELECT line, count(DISTINCT file_name) AS n_files, count(*) AS n_copies, min(file_name) AS first_file
FROM (SELECT file_name, regexp_replace(line, '\r$', '') AS line
      FROM receipt_lines WHERE line_no <> 1)
WHERE line <> ''
GROUP BY line
HAVING count(DISTINCT file_name) >= 2
"""
