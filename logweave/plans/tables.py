"""Named input tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.config import checkpoint_settings, prepare_session, session_settings
from logweave.operators.routing import load_routes
from logweave.specs import Route


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "log_records")


def sized_settings(spark: SparkSession, folder: str):
    """State partitions that follow the number of records; each costs a fixed time in every micro-batch."""
    n = records(spark, folder).count()
    partitions = {"spark.sql.shuffle.partitions": str(min(48, 2 + n // 100_000))}
    return session_settings(spark, partitions | checkpoint_settings(spark))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "log_lines")


def routes(spark: SparkSession, folder: str) -> tuple[Route, ...]:
    return load_routes(table(spark, folder, "log_routes"))
