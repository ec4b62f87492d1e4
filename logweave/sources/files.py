"""Rolled log files: read as a batch or followed as a stream.

A line ends at a newline; a carriage return before it belongs to the line
terminator. Files are expected under ``root`` with the folder layout they had
on the hosts, so ``file_path`` is the path relative to ``root`` with a leading
slash (for example ``/srv/logs/<host>/app.log.<hour>``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _relative(path_col: Column, root: str) -> Column:
    marker = root.rstrip("/")
    if "://" in marker:
        marker = marker.split("://", 1)[1]
    marker = marker.rstrip("/")
    return F.concat(F.lit("/"), F.ltrim(F.substring_index(path_col, marker, -1), F.lit("/")))


def _lines(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative(F.col("_metadata.file_path"), root).alias("file_path"),
        F.regexp_replace("value", "\r$", "").alias("value"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: file_path, value, modified."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return _lines(df, root)


def read_log_stream(spark: SparkSession, root: str, pattern: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Follow new files matching ``root/pattern``, each file read once, oldest first."""
    df = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{root.rstrip('/')}/{pattern}")
    )
    return _lines(df, root)
