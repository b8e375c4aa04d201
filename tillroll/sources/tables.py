"""Typed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps the scan columnar: Catalyst prunes unread columns and pushes
    filters on dates and keys into the reader.
    """
    return spark.read.parquet(table_path(tables_dir, name))
