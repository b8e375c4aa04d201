"""Jobs over the raw CSV uploads (receipt_lines and item_lines tables)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import YEAR_PATTERN
from tillroll.operators.quality import resent_lines
from tillroll.plans import ingest
from tillroll.plans import run_report as RR
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS
from tillroll.session import fresh_dir
from tillroll.sinks.writers import read_report
from tillroll.sources import uploads as uploads_sql
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import (
    scan_items_by_position,
    scan_receipts_by_header,
    scan_receipts_by_position,
)


def receipt_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def item_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_lines")


def scan_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt uploads typed by position, with the cells that failed."""
    return scan_receipts_by_position(receipt_lines_of(spark, tables_dir))


def scan_receipt_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item uploads typed by position, with the cells that failed."""
    return scan_items_by_position(item_lines_of(spark, tables_dir))


def scan_receipts_by_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt uploads as text columns named by each file's header."""
    return scan_receipts_by_header(receipt_lines_of(spark, tables_dir))


def load_and_quarantine(scanned: DataFrame, fields, table_root: str) -> DataFrame:
    """Write clean lines and quarantined lines (with their reason) in one
    pass over the uploads, to ``table_root/destination=loaded`` and
    ``table_root/destination=quarantined``; return the quarantine table.

    The typed table is ``read_loaded(spark, table_root, fields)``.
    """
    names = [name for name, _ in fields]
    tagged = scanned.select(
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("destination"),
        "file_name", "line_no", *names, "line", "reason",
    )
    tagged.write.mode("overwrite").partitionBy("destination").parquet(table_root)
    return read_quarantine(scanned.sparkSession, table_root)


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """The quarantined lines of a load: ``file_name, line_no, line, reason``."""
    return spark.read.parquet(table_root).where(F.col("destination") == "quarantined") \
        .select("file_name", "line_no", "line", "reason")


def read_loaded(spark: SparkSession, table_root: str, fields) -> DataFrame:
    """The typed rows of a load, with ``file_name`` and ``line_no``."""
    names = [name for name, _ in fields]
    return spark.read.parquet(table_root).where(F.col("destination") == "loaded") \
        .select("file_name", "line_no", *names)


def _quarantine_job(spark: SparkSession, lines: DataFrame, scan, fields, name: str) -> DataFrame:
    scanned = scan(lines, keep_text=True)
    return load_and_quarantine(scanned, fields, fresh_dir(spark, f"{name}-load"))


def quarantine_receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt upload lines that cannot be typed, with their reason; the
    clean lines are loaded into a table beside them."""
    return _quarantine_job(spark, receipt_lines_of(spark, tables_dir), scan_receipts_by_position,
                           RECEIPT_FIELDS, "receipts")


def quarantine_item_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item upload lines that cannot be typed, with their reason."""
    return _quarantine_job(spark, item_lines_of(spark, tables_dir), scan_items_by_position,
                           ITEM_FIELDS, "receipt_items")


def resent_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt data lines uploaded in more than one file."""
    return resent_lines(receipt_lines_of(spark, tables_dir))


def _report_file_job(spark: SparkSession, tables_dir: str, report: int) -> DataFrame:
    out = fresh_dir(spark, "reports")
    item_lines = item_lines_of(spark, tables_dir) if report == 1 else None
    path = RR.run_report(spark, report, LOOKBACK_MONTHS, "csv", receipt_lines_of(spark, tables_dir),
                         item_lines, out, as_of=REPORT_AS_OF)
    return read_report(spark, path, "csv", RR.REPORT_SCHEMAS[report])


def state_totals_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals from the raw receipt uploads, written as one ordered CSV."""
    return _report_file_job(spark, tables_dir, 0)


def category_discounts_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category discounts from both raw uploads, written as one ordered CSV."""
    return _report_file_job(spark, tables_dir, 1)


def user_totals_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User totals from receipt uploads read by header, one ordered CSV."""
    return _report_file_job(spark, tables_dir, 2)


def run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports 0, 1 and 2 written as JSON lines and read back in file order:
    ``(report, position, key, value)``."""
    return all_reports(spark, receipt_lines_of(spark, tables_dir), item_lines_of(spark, tables_dir), "json")


def all_reports(spark: SparkSession, receipt_lines: DataFrame | str, item_lines: DataFrame | str, fmt: str) -> DataFrame:
    """The three reports with the standard settings, over upload tables or
    paths of CSV files, written as ``fmt`` and read back in file order."""
    out = fresh_dir(spark, "reports")
    parts = []
    for report in (0, 1, 2):
        path = RR.run_report(spark, report, LOOKBACK_MONTHS, fmt, receipt_lines, item_lines, out, as_of=REPORT_AS_OF)
        rows = RR.read_written_report(spark, report, path, fmt)
        parts.append(rows.select(F.lit(report).alias("report"), "position", "key", "value"))
    return reduce(DataFrame.unionByName, parts).orderBy("report", "position")


def _ingest_job(spark: SparkSession, lines: DataFrame, fields, name: str) -> DataFrame:
    root = fresh_dir(spark, f"{name}-ingest")
    ingest.ingest_uploads(lines, root, fields)
    # A second run finds every file in the ledger and loads nothing.
    ingest.ingest_uploads(lines, root, fields)
    return ingest.ingested_table(spark, root, fields)


def ingest_receipt_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt uploads loaded file by file into a typed table; rerunning the
    load adds nothing."""
    return _ingest_job(spark, receipt_lines_of(spark, tables_dir), RECEIPT_FIELDS, "receipts")


def ingest_item_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item uploads loaded file by file into a typed table."""
    return _ingest_job(spark, item_lines_of(spark, tables_dir), ITEM_FIELDS, "receipt_items")


# DuckDB statements of the jobs above over the upload tables registered
# under their own names (as of 2021-07-01 00:00:00, a 20 month lookback:
# cutoff 2019-11-01 00:00:00).
_CELL_PATTERN_SQL = "',(\"(?:[^\"]|\"\")*\"|[^,]*)'"
_UNQUOTE_SQL = ("CASE WHEN x = '' THEN NULL WHEN x LIKE '\"%\"' AND length(x) >= 2 "
                "THEN nullif(replace(substring(x, 2, length(x) - 2), '\"\"', '\"'), '') ELSE x END")

STATE_TOTALS_FROM_CSV_SQL = f"""
SELECT store_state AS state, sum(receipt_total) AS total
FROM ({uploads_sql.TYPED_RECEIPT_LINES_SQL})
WHERE scan_date > TIMESTAMP '2019-11-01 00:00:00' AND store_state IS NOT NULL AND receipt_total IS NOT NULL
GROUP BY store_state
ORDER BY total DESC, state
"""

CATEGORY_DISCOUNTS_FROM_CSV_SQL = f"""
SELECT i.category, 1 - sum(i.discounted_price) / nullif(sum(i.item_price), 0) AS discount
FROM ({uploads_sql.TYPED_ITEM_LINES_SQL}) i
JOIN ({uploads_sql.TYPED_RECEIPT_LINES_SQL}) r ON i.rewards_receipt_id = r.receipt_id
WHERE r.receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00' AND i.category IS NOT NULL
  AND i.discounted_price IS NOT NULL AND i.item_price IS NOT NULL AND i.item_price <> 0
GROUP BY i.category
ORDER BY discount DESC NULLS LAST, i.category
"""

USER_TOTALS_FROM_CSV_SQL = f"""
WITH headers AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), {_CELL_PATTERN_SQL}, 1),
                        lambda x: lower({_UNQUOTE_SQL})) AS names
  FROM receipt_lines WHERE line_no = 1
), cells AS (
  SELECT d.file_name,
         list_transform(regexp_extract_all(',' || d.text, {_CELL_PATTERN_SQL}, 1), lambda x: {_UNQUOTE_SQL}) AS c,
         h.names
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM receipt_lines) d
  JOIN headers h USING (file_name)
  WHERE d.line_no <> 1 AND d.text <> ''
), named AS (
  SELECT c[list_position(names, 'user_id')] AS user_id,
         c[list_position(names, 'receipt_purchase_date')] AS purchase_text,
         c[list_position(names, 'receipt_total')] AS total_text
  FROM cells
)
SELECT user_id,
       sum(CASE WHEN regexp_full_match(total_text, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)|NaN')
                THEN TRY_CAST(total_text AS DOUBLE) END) AS purchase
FROM named
WHERE CASE WHEN regexp_full_match(purchase_text,
                  '{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{{3}}')
           THEN TRY_CAST(purchase_text AS TIMESTAMP) END > TIMESTAMP '2019-11-01 00:00:00'
GROUP BY user_id
ORDER BY purchase DESC NULLS LAST, user_id NULLS LAST
"""

RUN_REPORT_SQL = f"""
SELECT 0 AS report, row_number() OVER (ORDER BY total DESC, state) AS position, state AS key, total AS value
FROM ({STATE_TOTALS_FROM_CSV_SQL})
UNION ALL
SELECT 1, row_number() OVER (ORDER BY discount DESC NULLS LAST, category), category, discount
FROM ({CATEGORY_DISCOUNTS_FROM_CSV_SQL})
UNION ALL
SELECT 2, row_number() OVER (ORDER BY purchase DESC NULLS LAST, user_id NULLS LAST), user_id, purchase
FROM ({USER_TOTALS_FROM_CSV_SQL})
"""

INGEST_RECEIPT_UPLOADS_SQL = uploads_sql.LOADED_RECEIPT_LINES_SQL
INGEST_ITEM_UPLOADS_SQL = uploads_sql.LOADED_ITEM_LINES_SQL

SCAN_RECEIPTS_BY_HEADER_SQL = f"""
WITH headers AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), {_CELL_PATTERN_SQL}, 1),
                        lambda x: lower({_UNQUOTE_SQL})) AS names
  FROM receipt_lines WHERE line_no = 1
), cells AS (
  SELECT d.file_name, d.line_no,
         list_transform(regexp_extract_all(',' || d.text, {_CELL_PATTERN_SQL}, 1), lambda x: {_UNQUOTE_SQL}) AS c,
         h.names
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM receipt_lines) d
  JOIN headers h USING (file_name)
  WHERE d.line_no <> 1 AND d.text <> ''
)
SELECT file_name, line_no,
       {", ".join(f"c[list_position(names, '{name}')] AS {name}" for name, _ in RECEIPT_FIELDS)}
FROM cells
"""
