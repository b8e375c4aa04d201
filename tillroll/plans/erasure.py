"""Erasing users from all tables at once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.privacy import OWNERS, erase_users
from tillroll.plans.releases import Release, publish


def erase_from_tables(spark: SparkSession, root: str, tables: dict[str, str], users: DataFrame) -> Release:
    """Write all ``tables`` (name and folder) without the data of ``users``
    and publish them together under ``root``.

    After a stop nothing has changed, and a rerun does all of it.  The old
    folders still hold the erased rows; delete them once no job reads them.
    """
    folder = f"{root}/data-{uuid.uuid4().hex}"
    left = erase_users({name: spark.read.parquet(tables[name]) for name in OWNERS}, users)
    for name, rows in left.items():
        rows.write.parquet(f"{folder}/{name}")
    return publish(spark, root, {name: f"{folder}/{name}" for name in OWNERS}, "erasure")


def erasure_counts(spark: SparkSession, tables: dict[str, str], after: Release) -> DataFrame:
    """``(table_name, n_before, n_removed, n_left)`` of an erasure."""
    rows = []
    for name in OWNERS:
        before, left = spark.read.parquet(tables[name]).count(), after.read(spark, name).count()
        rows.append((name, before, before - left, left))
    return spark.createDataFrame(rows, "table_name string, n_before long, n_removed long, n_left long").orderBy(F.col("table_name"))
