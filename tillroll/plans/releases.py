"""Tables and reports that change together.

A release is a list of tables and the folders that hold them.  To change
several tables at once, a job writes their new versions to new folders and
then publishes one small release that names them all.  Readers follow the
newest release that was written in full, so a job stopped at any point
leaves them with the old tables, and once the release is there they see all
the new ones.

:func:`refresh_reports` keeps the receipts, their items and the three
reports in step in this way.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators import reports as R
from tillroll.plans.run_report import REPORT_SCHEMAS
from tillroll.plans.settings import LOOKBACK_MONTHS, REPORT_AS_OF
from tillroll.plans.uploads import item_lines_of, receipt_lines_of
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS
from tillroll.session import fresh_dir
from tillroll.sinks.writers import write_report
from tillroll.sources.complete import complete_folders
from tillroll.sources.tables import table_path
from tillroll.sources.uploads import loadable_lines, scan_items_by_position, scan_receipts_by_position

REPORTS = {0: "state_totals", 1: "category_discounts", 2: "user_totals"}


class Release(NamedTuple):
    """``tables`` gives the folder of each table, ``made_from`` the input
    that the release was made from."""

    number: int
    tables: dict[str, str]
    made_from: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.tables[name])


def current_release(spark: SparkSession, root: str) -> Release | None:
    """The newest release under ``root`` that was published in full."""
    published = complete_folders(spark, f"{root}/releases/*")
    if not published:
        return None
    rows = spark.read.schema("name string, folder string, made_from string").json(published[-1]).collect()
    number = int(published[-1].rsplit("/", 1)[1].split("-")[0])
    return Release(number, {r["name"]: r["folder"] for r in rows}, rows[0]["made_from"])


def publish(spark: SparkSession, root: str, tables: dict[str, str], made_from: str) -> Release:
    """Make ``tables`` the current release of ``root``; one job at a time may
    do so.  Nothing of earlier releases is changed or deleted."""
    before = current_release(spark, root)
    number = before.number + 1 if before else 1
    rows = spark.createDataFrame([(name, folder, made_from) for name, folder in tables.items()],
                                 "name string, folder string, made_from string")
    rows.coalesce(1).write.json(f"{root}/releases/{number:010d}-{uuid.uuid4().hex}")
    return Release(number, tables, made_from)


def _with_reports(spark: SparkSession, tables: dict[str, str], folder: str, months: int, as_of: str) -> dict[str, str]:
    """Write the three reports on ``tables`` and name them beside these."""
    receipts, items = (spark.read.parquet(tables[name]) for name in ("receipts", "receipt_items"))
    results = {"state_totals": R.state_totals(receipts, months, as_of), "user_totals": R.user_totals(receipts, months, as_of),
               "category_discounts": R.category_discounts(items, receipts, months, as_of)}
    # User totals grow with the data, so they are spread over files.
    return tables | {name: write_report(result, f"{folder}/{name}", "parquet", R.report_order(*result.columns),
                                        single_file=name != "user_totals") for name, result in results.items()}


def first_release(spark: SparkSession, root: str, receipts: str, items: str, months: int, as_of: str) -> Release:
    """Publish the tables in the folders ``receipts`` and ``items`` as they
    are, with reports on them."""
    tables = _with_reports(spark, {"receipts": receipts, "receipt_items": items}, f"{root}/data-{uuid.uuid4().hex}", months, as_of)
    return publish(spark, root, tables, "given tables")


def _fingerprint(lines: DataFrame) -> str:
    """The same text for the same lines, in whatever order and files."""
    line = F.xxhash64("file_name", "line_no", "line")
    return "-".join(map(str, lines.agg(F.count(F.lit(1)), F.bit_xor(line), F.sum(F.shiftright(line, 24))).first()))


def refresh_reports(spark: SparkSession, root: str, receipt_lines: DataFrame, item_lines: DataFrame, months: int,
                    as_of: str) -> Release:
    """Merge all uploads into both tables of the current release, run the
    reports again and publish the result.

    Uploads that the current release was made from are not merged again.  A
    run that stops leaves the current release as it is, and the next run
    starts anew.
    """
    current = current_release(spark, root)
    if current is None:
        raise ValueError(f"no tables have been released in {root} yet")
    made_from = f"{_fingerprint(receipt_lines)} {_fingerprint(item_lines)} {months} {as_of}"
    if current.made_from == made_from:
        return current
    folder = f"{root}/data-{uuid.uuid4().hex}"
    receipts = loadable_lines(scan_receipts_by_position(receipt_lines), RECEIPT_FIELDS)
    items = loadable_lines(scan_items_by_position(item_lines), ITEM_FIELDS)
    tables = {"receipts": f"{folder}/receipts", "receipt_items": f"{folder}/receipt_items"}
    merge.upsert_receipts(current.read(spark, "receipts"), receipts).write.parquet(tables["receipts"])
    merge.upsert_receipt_items(current.read(spark, "receipt_items"), items).write.parquet(tables["receipt_items"])
    return publish(spark, root, _with_reports(spark, tables, folder, months, as_of), made_from)


def report_changes(spark: SparkSession, before: Release, after: Release) -> DataFrame:
    """``(report, key, value_before, value_after)`` for every key that a
    report of either release has; the null user is a key too."""
    parts = []
    for report, name in REPORTS.items():
        key, value = REPORT_SCHEMAS[report].fieldNames()
        for release in (before, after):
            values = [F.when(F.lit(release is side), F.col(value)).alias(n) for side, n in
                      ((before, "value_before"), (after, "value_after"))]
            parts.append(release.read(spark, name).select(F.lit(report).alias("report"), F.col(key).alias("key"), *values))
    # Each release has one row for a key, so the greatest value is the only one.
    return reduce(DataFrame.unionByName, parts).groupBy("report", "key").agg(
        F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"))


def refresh_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every figure of the three reports changes once the uploads are
    merged into the tables."""
    root = fresh_dir(spark, "releases")
    before = first_release(spark, root, table_path(tables_dir, "receipts"), table_path(tables_dir, "receipt_items"),
                           LOOKBACK_MONTHS, REPORT_AS_OF)
    after = refresh_reports(spark, root, receipt_lines_of(spark, tables_dir), item_lines_of(spark, tables_dir),
                            LOOKBACK_MONTHS, REPORT_AS_OF)
    return report_changes(spark, before, after)


# DuckDB statement of the job above: both tables and their merged versions.
def _reports_statement(receipts: str, items: str) -> str:
    tables = f"WITH receipts AS (SELECT * FROM {receipts}), receipt_items AS (SELECT * FROM {items})"
    reports = (R.STATE_TOTALS_SQL, R.CATEGORY_DISCOUNTS_SQL, R.USER_TOTALS_SQL)
    return " UNION ALL ".join(f"SELECT {n} AS report, * FROM ({tables} {sql}) AS r(key, value)" for n, sql in enumerate(reports))


REPORT_CHANGES_SQL = f"""
SELECT coalesce(b.report, a.report) AS report, coalesce(b.key, a.key) AS key, b.value AS value_before, a.value AS value_after
FROM ({_reports_statement("main.receipts", "main.receipt_items")}) b
FULL JOIN ({_reports_statement(f"({merge.UPSERT_RECEIPTS_SQL.replace('FROM receipts', 'FROM main.receipts')})",
                               f"({merge.UPSERT_RECEIPT_ITEMS_SQL.replace('FROM receipt_items', 'FROM main.receipt_items')})")}) a
  ON b.report = a.report AND b.key IS NOT DISTINCT FROM a.key
"""
