"""Resumable batch loading of upload files into typed tables.

Each run loads only the upload files not loaded before.  A run writes, in a
single Spark write, the typed rows of the new files, their quarantined
lines and one ledger row per new file, into a new ``batch=<id>`` folder.
A batch counts once Spark has marked it as complete, for the ledger and for
all readers: a run that stops part-way is redone by the next run, and no file
is loaded twice or skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS
from tillroll.sources.complete import complete_folders
from tillroll.sources.uploads import scan_items_by_position, scan_receipts_by_position


def _committed(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The batches that Spark has marked as complete, or None without any."""
    batches = complete_folders(spark, f"{table_root.rstrip('/')}/batch=*")
    return spark.read.option("basePath", table_root).parquet(*batches) if batches else None


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The ledger: one row per upload file already loaded."""
    committed = _committed(spark, table_root)
    if committed is None:
        return None
    return committed.where(F.col("kind") == "ledger").select("file_name").distinct()


def ingest_uploads(lines: DataFrame, table_root: str, fields) -> str | None:
    """Load the upload files of ``lines`` that are not in the ledger yet.

    Returns the new batch folder, or None when there was nothing new.
    """
    spark = lines.sparkSession
    done = loaded_files(spark, table_root)
    new_lines = lines if done is None else lines.join(done, "file_name", "left_anti")
    if new_lines.limit(1).count() == 0:
        return None
    scan = scan_receipts_by_position if fields is RECEIPT_FIELDS else scan_items_by_position
    scanned = scan(new_lines, keep_text=True)
    names = [name for name, _ in fields]
    rows = scanned.select(
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("kind"),
        "file_name", "line_no", *names, "line", "reason",
    )
    ledger = new_lines.select("file_name").distinct().select(
        F.lit("ledger").alias("kind"), "file_name", *[F.lit(None).alias(c) for c in rows.columns[2:]]
    )
    batch = rows.unionByName(ledger.select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns]))
    path = f"{table_root.rstrip('/')}/batch={uuid.uuid4().hex}"
    batch.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return path


def _batches(spark: SparkSession, table_root: str) -> DataFrame:
    committed = _committed(spark, table_root)
    if committed is None:
        raise ValueError(f"nothing has been loaded into {table_root} yet")
    return committed


def ingested_table(spark: SparkSession, table_root: str, fields) -> DataFrame:
    """The typed rows loaded so far, with ``file_name`` and ``line_no``."""
    names = [name for name, _ in fields]
    return _batches(spark, table_root).where(F.col("kind") == "loaded").select("file_name", "line_no", *names)


def ingested_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """The quarantined lines so far, with their reason."""
    return _batches(spark, table_root).where(F.col("kind") == "quarantined").select(
        "file_name", "line_no", "line", "reason"
    )


def ingest_receipt_uploads(lines: DataFrame, table_root: str) -> str | None:
    """Load new receipt upload files into the typed receipts table."""
    return ingest_uploads(lines, table_root, RECEIPT_FIELDS)


def ingest_item_uploads(lines: DataFrame, table_root: str) -> str | None:
    """Load new item upload files into the typed items table."""
    return ingest_uploads(lines, table_root, ITEM_FIELDS)
