"""Folders that Spark has finished writing."""

from __future__ import annotations

from pyspark.sql import SparkSession


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` (``*`` stands for any name) that hold
    Spark's completion marker, in order of name.

    Spark moves the files of a write into place one by one and writes the
    marker last, so a folder without it may lack files.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(status.getPath().getParent().toString() for status in found)
