"""Merging uploaded lines into the typed tables.

Uploads correct receipts already stored (same id, later ``modify_date``) and
resend the items of receipts.  The merges are a union and one aggregation
(receipts) or an anti join and one aggregation (items); both are
deterministic, so rerunning a merge with the same uploads gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import ITEM_COLUMNS, RECEIPT_COLUMNS
from tillroll.sources.uploads import LOADED_ITEM_LINES_SQL, LOADED_RECEIPT_LINES_SQL

# Bits of the marks for replaced receipts: 16 MB, however many there are.
MARKS = 1 << 27


def _ranked_records(receipts: DataFrame, uploaded: DataFrame) -> DataFrame:
    """``receipt_id``, ``modify_date`` and ``ranked``, by which records of a
    receipt compare: the greatest ``modify_date`` (NULL oldest); then an
    uploaded line beats a table row; then the later file, the greater line
    number, the greater ``scan_date`` and ``receipt_total`` (NULLs lowest),
    and the greater value in the first column that differs."""
    stored = receipts.select(
        *RECEIPT_COLUMNS, F.lit(0).alias("_source"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
    )
    fresh = uploaded.select(*RECEIPT_COLUMNS, F.lit(1).alias("_source"), "file_name", "line_no")
    ranked = F.struct(
        F.col("modify_date").alias("k1"), F.col("_source").alias("k2"), F.col("file_name").alias("k3"),
        F.col("line_no").alias("k4"), F.col("scan_date").alias("k5"), F.col("receipt_total").alias("k6"),
        F.struct(*RECEIPT_COLUMNS).alias("row"),
    )
    return stored.unionByName(fresh).where(F.col("receipt_id").isNotNull()).select("receipt_id", "modify_date", ranked.alias("ranked"))


def upsert_receipts(receipts: DataFrame, uploaded: DataFrame) -> DataFrame:
    """The newest record of each receipt id across the table and the uploaded
    lines.  ``uploaded`` holds clean typed lines with ``file_name`` and
    ``line_no``."""
    merged = _ranked_records(receipts, uploaded).groupBy("receipt_id").agg(F.max("ranked").alias("best"))
    return merged.select(*[F.col(f"best.row.{c}").alias(c) for c in RECEIPT_COLUMNS])


def receipt_version_history(receipts: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Every version of each receipt: one record for each ``modify_date``, and
    ``valid_until``, the time of the next version, NULL for the newest.

    The version that held at a time is the one with ``modify_date`` up to it
    and ``valid_until`` after it.  Records sent again add no versions, so the
    history merged with the same uploads is the same history.
    """
    versions = _ranked_records(receipts, uploaded).groupBy("receipt_id", "modify_date").agg(F.max("ranked").alias("best"))
    following = F.lead("modify_date").over(Window.partitionBy("receipt_id").orderBy(F.col("modify_date").asc_nulls_first()))
    return versions.withColumn("valid_until", following).select(*[F.col(f"best.row.{c}").alias(c) for c in RECEIPT_COLUMNS], "valid_until")


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in none of the distinct ``ids``.

    Each id marks one bit by its hash.  Rows without a mark are none of the
    ids and stay where they are; only the others are shuffled and compared.
    """
    place = F.pmod(F.xxhash64(column), F.lit(MARKS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left").withColumn(
        "_marked", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    compared = marked.where("_marked").select(*rows.columns).join(ids, column, "left_anti")
    return marked.where("not _marked").select(*rows.columns).unionByName(compared)


def upsert_receipt_items(items: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Replace the items of every receipt id found in the uploads.

    Stored rows of other receipts (and rows without an id) stay as they are,
    repeats included; for each (receipt id, item index) of the uploads the
    line from the latest file, then the greatest line number, wins.
    """
    fresh = uploaded.where(F.col("rewards_receipt_id").isNotNull())
    replaced_ids = fresh.select("rewards_receipt_id").distinct()
    kept = without_ids(items.select(*ITEM_COLUMNS), replaced_ids, "rewards_receipt_id")
    ranked = F.struct(
        F.col("file_name").alias("k1"), F.col("line_no").alias("k2"), F.struct(*ITEM_COLUMNS).alias("row")
    )
    latest = (
        fresh.groupBy("rewards_receipt_id", "item_index")
        .agg(F.max(ranked).alias("best"))
        .select(*[F.col(f"best.row.{c}").alias(c) for c in ITEM_COLUMNS])
    )
    return kept.unionByName(latest)


# DuckDB statements of the merges over the tables and upload tables
# registered under their own names.
_RECEIPTS = ", ".join(RECEIPT_COLUMNS)
_ITEMS = ", ".join(ITEM_COLUMNS)

UPSERT_RECEIPTS_SQL = f"""
SELECT {_RECEIPTS}
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY receipt_id
           ORDER BY modify_date DESC NULLS LAST, source DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                    scan_date DESC NULLS LAST, receipt_total DESC NULLS LAST,
                    {", ".join(f"{c} DESC NULLS LAST" for c in RECEIPT_COLUMNS)}) AS rn
  FROM (SELECT {_RECEIPTS}, 0 AS source, NULL AS file_name, NULL AS line_no FROM receipts
        UNION ALL
        SELECT {_RECEIPTS}, 1, file_name, line_no FROM ({LOADED_RECEIPT_LINES_SQL}))
  WHERE receipt_id IS NOT NULL
) WHERE rn = 1
"""
UPSERT_RECEIPT_ITEMS_SQL = f"""
WITH uploaded AS (SELECT * FROM ({LOADED_ITEM_LINES_SQL}) WHERE rewards_receipt_id IS NOT NULL)
SELECT {_ITEMS} FROM receipt_items
WHERE rewards_receipt_id IS NULL OR rewards_receipt_id NOT IN (SELECT rewards_receipt_id FROM uploaded)
UNION ALL
SELECT {_ITEMS}
FROM (SELECT *, row_number() OVER (PARTITION BY rewards_receipt_id, item_index
                                   ORDER BY file_name DESC, line_no DESC) AS rn FROM uploaded)
WHERE rn = 1
"""

RECEIPT_VERSION_HISTORY_SQL = f"""
SELECT {_RECEIPTS}, lead(modify_date) OVER (PARTITION BY receipt_id ORDER BY modify_date NULLS FIRST) AS valid_until
FROM ({UPSERT_RECEIPTS_SQL.replace("PARTITION BY receipt_id", "PARTITION BY receipt_id, modify_date")})
"""
