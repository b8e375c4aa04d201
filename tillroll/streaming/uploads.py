"""Streaming jobs over a landing folder of upload files.

Upload files land in a folder as line tables (``file_name``, ``line_no``,
``line``), one file per upload.  Every job here reads that folder with the
file stream source, which records in its checkpoint which files it has
taken, so a stopped job resumes with the next unseen file.  Results go to
sinks that commit each micro-batch once:

* the file sink, whose metadata log makes every micro-batch appear exactly
  once to readers (ingest);
* ``foreachBatch`` writers that put each micro-batch in its own
  ``epoch=<batch id>`` folder, so a replayed batch rewrites exactly the
  folder it wrote before (running aggregates).  Such a folder holds the rows
  that the micro-batch changed; every ``EPOCHS_PER_TABLE``-th one holds the
  whole table, so that readers need no older folders.

``trigger="once"`` processes whatever has arrived and stops (the
``availableNow`` trigger); any other value is a processing-time interval
for a job that keeps watching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp, lookback_cutoff
from tillroll.operators import reports as R
from tillroll.schemas import RECEIPT_FIELDS, UPLOAD_LINES_SCHEMA
from tillroll.sources.complete import complete_folders
from tillroll.sources.uploads import scan_items_by_position, scan_receipts_by_position


# Fixed for an output folder: its readers rely on it.
EPOCHS_PER_TABLE = 20


def upload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The upload lines of files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, trigger: str):
    if trigger == "once":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _await(queries, trigger: str):
    if trigger == "once":
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def ingest_receipts_stream(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, trigger: str = "once"):
    """Load arriving receipt uploads: clean lines into ``table_dir``, lines
    with problems (and their reason) into ``quarantine_dir``.

    Two file-sink queries share the source; each has its own checkpoint
    and commits each micro-batch atomically through its metadata log.
    """
    scanned = scan_receipts_by_position(upload_stream(spark, landing_dir), keep_text=True)
    names = [name for name, _ in RECEIPT_FIELDS]
    clean = scanned.where(F.col("reason").isNull()).select("file_name", "line_no", *names)
    bad = scanned.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    queries = [
        _start(clean.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/table")
               .option("path", table_dir).outputMode("append"), trigger),
        _start(bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
               .option("path", quarantine_dir).outputMode("append"), trigger),
    ]
    return _await(queries, trigger)


def _epoch_writer(out_dir: str, keys: list[str] | None = None):
    """Writes each micro-batch to its epoch folder.  With ``keys`` (update-mode
    outputs) the rows of earlier epochs join it where a whole table is due."""
    def write(batch: DataFrame, batch_id: int):
        if keys and batch_id and batch_id % EPOCHS_PER_TABLE == 0:
            earlier = _since_whole_table(batch.sparkSession, out_dir, batch_id)
            batch = _newest_rows(earlier.unionByName(batch.withColumn("epoch", F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={batch_id}")
    return write


def _complete_epochs(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, str]:
    """The folder of each epoch that was written in full, oldest first."""
    folders = {int(path.rsplit("=", 1)[1]): path for path in complete_folders(spark, f"{out_dir.rstrip('/')}/epoch=*")}
    return {epoch: folders[epoch] for epoch in sorted(folders) if before is None or epoch < before}


def _read_epochs(spark: SparkSession, out_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        raise ValueError(f"no epoch of {out_dir} has been written in full yet")
    return spark.read.option("basePath", out_dir).parquet(*folders)


def _since_whole_table(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The epochs from the last whole table on; older folders are not read."""
    epochs = _complete_epochs(spark, out_dir, before)
    newest = max(epochs, default=0)
    return _read_epochs(spark, out_dir, [path for epoch, path in epochs.items() if epoch >= newest - newest % EPOCHS_PER_TABLE])


def _newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", "epoch")


def latest_epoch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the newest complete epoch (complete-mode outputs)."""
    return _read_epochs(spark, out_dir, list(_complete_epochs(spark, out_dir).values())[-1:]).drop("epoch")


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest epoch that emitted it (update-mode
    outputs)."""
    return _newest_rows(_since_whole_table(spark, out_dir), keys)


def state_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        months: int, as_of, trigger: str = "once"):
    """Running state totals over arriving receipt uploads (recent scans).

    Sums only grow, so the ``months`` are counted back from a fixed ``as_of``;
    a report for another time starts with a new checkpoint.

    The per-state sums live in the checkpointed state store; each
    micro-batch writes the complete, current table to its epoch folder.
    """
    typed = scan_receipts_by_position(upload_stream(spark, landing_dir))
    kept = typed.where(
        (F.col("scan_date") > lookback_cutoff(months, as_of))
        & F.col("store_state").isNotNull() & F.col("receipt_total").isNotNull()
    )
    totals = kept.groupBy(F.col("store_state").alias("state")).agg(F.sum("receipt_total").alias("total"))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(_epoch_writer(out_dir))
    return _await([_start(writer, trigger)], trigger)


def user_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       months: int, as_of, trigger: str = "once"):
    """Per-user totals of recent purchases, counted back from a fixed
    ``as_of``; each micro-batch emits the users whose totals changed."""
    typed = scan_receipts_by_position(upload_stream(spark, landing_dir))
    kept = typed.where(F.col("receipt_purchase_date") > lookback_cutoff(months, as_of))
    totals = kept.groupBy("user_id").agg(F.sum("receipt_total").alias("purchase"))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(_epoch_writer(out_dir, ["user_id"]))
    return _await([_start(writer, trigger)], trigger)


def dedup_receipts_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          trigger: str = "once"):
    """Pass on the first clean line of each receipt id, by file name and line
    number, once and for all: later resends and corrections change nothing.

    The ids passed on so far are those in the complete epochs before, which a
    restart finds as they were; only their id column is read.
    """
    typed = scan_receipts_by_position(upload_stream(spark, landing_dir))
    clean = typed.where((F.size("bad_cells") == 0) & F.col("receipt_id").isNotNull()).select(
        "receipt_id", F.struct("file_name", "line_no", "receipt_total", "modify_date").alias("_line"))

    def pass_on(batch: DataFrame, batch_id: int):
        firsts = batch.groupBy("receipt_id").agg(F.min("_line").alias("_line")).select("receipt_id", "_line.*")
        earlier = _complete_epochs(batch.sparkSession, out_dir, before=batch_id)
        if earlier:
            seen = _read_epochs(batch.sparkSession, out_dir, list(earlier.values())).select("receipt_id")
            firsts = firsts.join(seen, "receipt_id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{out_dir}/epoch={batch_id}")

    writer = clean.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(pass_on)
    return _await([_start(writer, trigger)], trigger)


def first_sightings(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(receipt_id, file_name, line_no, receipt_total, modify_date)``."""
    return _read_epochs(spark, out_dir, list(_complete_epochs(spark, out_dir).values())).drop("epoch")


def category_discount_parts_stream(spark: SparkSession, receipt_landing: str, item_landing: str, out_dir: str,
                                   checkpoint_dir: str, months: int, as_of, trigger: str = "once"):
    """Running per-receipt-id parts of the category discount report.

    Items and receipts arrive separately and in any order.  For each
    receipt id the stream keeps the number of qualifying receipt lines and,
    per category, the sums of the qualifying item prices; a pair of an item
    and a receipt line contributes the product, so
    ``sum(discounted) = sum over ids of receipts(id) * discounted(id)``.
    These partial sums are one streaming aggregation of a union of both
    streams, however late either side arrives: the join of items with
    receipt lines on the receipt id is carried out through the shared key
    of that aggregation, so its state holds sums per id and category rather
    than every row of both streams, and no match is ever dropped.
    """
    receipts = scan_receipts_by_position(upload_stream(spark, receipt_landing)).where(
        (F.col("receipt_purchase_date") > lookback_cutoff(months, as_of)) & F.col("receipt_id").isNotNull()
    ).select(
        F.col("receipt_id").alias("id"), F.lit(None).cast("string").alias("category"),
        F.lit(0.0).alias("d"), F.lit(0.0).alias("p"), F.lit(1).cast("long").alias("r"),
    )
    items = scan_items_by_position(upload_stream(spark, item_landing)).where(
        F.col("rewards_receipt_id").isNotNull() & F.col("category").isNotNull()
        & F.col("discounted_price").isNotNull() & F.col("item_price").isNotNull() & (F.col("item_price") != 0)
    ).select(
        F.col("rewards_receipt_id").alias("id"), "category",
        F.col("discounted_price").alias("d"), F.col("item_price").alias("p"), F.lit(0).cast("long").alias("r"),
    )
    parts = receipts.unionByName(items).groupBy("id", "category").agg(
        F.sum("d").alias("d"), F.sum("p").alias("p"), F.sum("r").alias("r"), F.count(F.lit(1)).alias("n")
    )
    writer = parts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(_epoch_writer(out_dir, ["id", "category"]))
    return _await([_start(writer, trigger)], trigger)


def category_discounts_from_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The category discount report from the current per-id parts."""
    parts = latest_per_key(spark, out_dir, ["id", "category"])
    receipt_counts = parts.where(F.col("category").isNull()).select("id", F.col("r").alias("n_receipts"))
    item_sums = parts.where(F.col("category").isNotNull()).select("id", "category", "d", "p")
    weighted = item_sums.join(receipt_counts, "id").where(F.col("n_receipts") > 0)
    return (
        weighted.groupBy("category")
        .agg(R.discount_ratio(F.sum(F.col("d") * F.col("n_receipts")),
                              F.sum(F.col("p") * F.col("n_receipts"))).alias("discount"))
        .orderBy(F.col("discount").desc_nulls_last(), F.col("category").asc())
    )


def hourly_scans_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, trigger: str = "once"):
    """Scanned receipts per hour of scan time; each micro-batch emits the
    hours whose counts changed.

    The state holds one count for each hour, so no hour has to be given up
    and a late line still counts.  :func:`hourly_scans` tells which hours are
    closed.
    """
    typed = scan_receipts_by_position(upload_stream(spark, landing_dir))
    counts = typed.where(F.col("scan_date").isNotNull()).groupBy(F.window("scan_date", "1 hour").alias("_hour")).agg(
        F.count(F.lit(1)).alias("n_scans")).select(F.col("_hour.start").alias("hour"), "n_scans")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(_epoch_writer(out_dir, ["hour"]))
    return _await([_start(writer, trigger)], trigger)


def hourly_scans(spark: SparkSession, out_dir: str, lateness_hours: int = 2, as_of=None) -> DataFrame:
    """``(hour, n_scans, closed)``: an hour is closed once scans have been
    seen from ``lateness_hours`` after its end.  Scans dated after ``as_of``
    (now by default) are mistakes and close no hour."""
    hours = latest_per_key(spark, out_dir, ["hour"])
    seen = hours.where(F.col("hour") <= as_timestamp(as_of)).agg(F.max("hour").alias("_seen"))
    closes = F.timestamp_add("HOUR", F.lit(1 + lateness_hours), F.col("hour"))
    return hours.join(F.broadcast(seen)).select("hour", "n_scans", F.coalesce(closes <= F.col("_seen"), F.lit(False)).alias("closed"))


__all__ = [
    "upload_stream",
    "ingest_receipts_stream",
    "state_totals_stream",
    "user_totals_stream",
    "dedup_receipts_stream",
    "first_sightings",
    "category_discount_parts_stream",
    "category_discounts_from_parts",
    "hourly_scans_stream",
    "hourly_scans",
    "latest_epoch",
    "latest_per_key",
]
