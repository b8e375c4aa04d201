"""Jobs that write report outputs and read them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import reports as R
from tillroll.plans.reports import items_of, receipts_of
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.session import fresh_dir
from tillroll.sinks.writers import (
    FORMATS,
    TEXT_LAYOUTS,
    read_report,
    render_text_line,
    with_file_position,
    with_position,
    write_report,
    write_text_lines,
)


def report_text_lines(report: DataFrame, key: str, value: str, order) -> DataFrame:
    """``(layout, position, line)``: each report row rendered in every
    legacy layout.  The report is small (one row per state or category), so
    numbering it with a single window is cheap."""
    numbered = report.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), key, value
    )
    parts = [
        numbered.select(F.lit(layout).alias("layout"), "position",
                        render_text_line(layout, F.col(key), F.col(value)).alias("line"))
        for layout in TEXT_LAYOUTS
    ]
    return reduce(DataFrame.unionByName, parts)


def report_text_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals saved as text lines in each legacy layout, one file per
    layout in report order, and read back as ``(layout, position, line)``."""
    report = R.state_totals(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)
    order = [F.col("total").desc(), F.col("state").asc()]
    lines = report_text_lines(report, "state", "total", order)
    out = fresh_dir(spark, "text-export")
    parts = []
    for layout in TEXT_LAYOUTS:
        path = write_text_lines(lines.where(F.col("layout") == layout), f"{out}/{layout}", [F.col("position")])
        read = with_file_position(spark.read.text(path)).withColumnRenamed("value", "line")
        parts.append(read.select(F.lit(layout).alias("layout"), "position", "line"))
    return reduce(DataFrame.unionByName, parts)


def export_report_formats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User totals written as CSV, JSON lines and Parquet (one ordered part
    file each) and read back as ``(format, position, user_id, purchase)``."""
    report = R.user_totals(receipts_of(spark, tables_dir), LOOKBACK_MONTHS, REPORT_AS_OF)
    out = fresh_dir(spark, "format-export")
    parts = []
    for fmt in FORMATS:
        path = write_report(report, f"{out}/user_total_purchase.{fmt}", fmt, R.report_order("user_id", "purchase"))
        read = with_file_position(read_report(spark, path, fmt, report.schema))
        parts.append(read.select(F.lit(fmt).alias("format"), "position", "user_id", "purchase"))
    return reduce(DataFrame.unionByName, parts)


def legacy_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three reports rendered in each legacy one-line layout:
    ``(report, layout, position, line)``, position in report order."""
    receipts = receipts_of(spark, tables_dir)
    items = items_of(spark, tables_dir)
    specs = [
        (0, R.state_totals(receipts, LOOKBACK_MONTHS, REPORT_AS_OF), "state", "total",
         [F.col("total").desc(), F.col("state").asc()]),
        (1, R.category_discounts(items, receipts, LOOKBACK_MONTHS, REPORT_AS_OF), "category", "discount",
         [F.col("discount").desc_nulls_last(), F.col("category").asc()]),
        (2, R.user_totals(receipts, LOOKBACK_MONTHS, REPORT_AS_OF), "user_id", "purchase",
         [F.col("purchase").desc_nulls_last(), F.col("user_id").asc_nulls_last()]),
    ]
    parts = []
    for report, df, key, value, order in specs:
        numbered = with_position(df.orderBy(*order).select(key, value))
        for layout in TEXT_LAYOUTS:
            parts.append(numbered.select(
                F.lit(report).alias("report"), F.lit(layout).alias("layout"), "position",
                render_text_line(layout, F.col(key), F.col(value)).alias("line"),
            ))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement of the rows read back from the three exported formats
# (user totals as of 2021-07-01 00:00:00 over 20 months).
EXPORT_REPORT_FORMATS_SQL = """
WITH report AS (
  SELECT user_id, sum(receipt_total) AS purchase
  FROM receipts
  WHERE receipt_purchase_date > TIMESTAMP '2019-11-01 00:00:00'
  GROUP BY user_id
), numbered AS (
  SELECT row_number() OVER (ORDER BY purchase DESC NULLS LAST, user_id NULLS LAST) AS position, user_id, purchase
  FROM report
)
SELECT f.format, n.position, n.user_id, n.purchase
FROM numbered n CROSS JOIN (VALUES ('csv'), ('json'), ('parquet')) AS f(format)
"""
