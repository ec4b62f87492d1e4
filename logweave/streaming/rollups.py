"""Streaming rollups of the country and login lines.

The event-time rollups keep one state row per open window and group, never
the raw lines, and emit a window once the watermark passes its end. The
watermark of a micro-batch is the latest line time of the earlier batches
minus the allowed delay; lines whose window already closed are dropped from
the rollup (the country job still keeps them in its detail output).

Of landed records, one micro-batch may read many landed batches. Lines are then judged by
the watermark of their own landed batch, which follows from the records in the folder when the job
starts. Batches that land later are judged by the micro-batches before them.

Per-batch rollups (``write_aggregates``) append each batch's groups to their
own batch partition, and :func:`merge_partials` folds them into one total.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.config import checkpointed, session_settings
from logweave.functions.text import decode_utf8
from logweave.operators.delimited import (
    LOGIN_COLUMNS, checked_login_lines, good_country_rows, good_login_rows, parse_country_lines,
)
from logweave.operators.records import KEY, one_per_record
from logweave.operators.reports import batch_watermarks
from logweave.operators.rollups import COUNTRY_GROUP, country_count, windowed_country_count, windowed_login_count
from logweave.sinks.outputs import write_aggregates, write_batch_partition
from logweave.sources.records import KafkaSource, StoredRecords, landed_records, read_topics
from logweave.specs import COUNTRY_FILTER, LOGIN_FILTER, TRIGGER_INTERVAL, WATERMARK_DELAY
from logweave.streaming.replay import once


# A line is late when its window ended at or before the watermark of its own
# micro-batch: the latest line time of all earlier batches minus the delay.
# With several stateful operators in one query, Spark otherwise judges late
# lines against the previous batch's watermark, one batch behind.
SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _selected_lines(spark: SparkSession, source: KafkaSource | StoredRecords, text: str,
                    keep_batch: bool = False) -> DataFrame:
    """New records whose line contains ``text``, each once."""
    records = read_topics(spark, source)
    extra = ["batch_id"] if keep_batch and "batch_id" in records.columns else []
    lines = records.select(*KEY, "timestamp", *extra, decode_utf8("value").alias("line")).where(
        F.col("line").contains(F.lit(text))
    )
    return once(lines, source)


def _in_time(rows: DataFrame, source: KafkaSource | StoredRecords, good_rows: Callable[..., DataFrame], size: str,
             delay: str) -> DataFrame:
    """The ``rows`` whose window was still open when their landed batch was read; ``good_rows`` picks such lines.

    Spark's own watermark, which moves only between micro-batches, never drops more than that.
    """
    if isinstance(source, KafkaSource):
        return rows
    good = good_rows(landed_records(rows.sparkSession, source), first=["batch_id"])
    marks = checkpointed(batch_watermarks(good, delay=delay))
    judged = rows.join(marks, "batch_id", "left").withColumn("_end", F.window("time", size).end)
    return judged.where(F.col("watermark").isNull() | (F.col("_end") > F.col("watermark"))).select(rows.columns)


@dataclass(frozen=True)
class JobPaths:
    """Output folder and checkpoint folder of one streaming query."""

    output: str
    checkpoint: str


def run_country_job(
    spark: SparkSession,
    source: KafkaSource | StoredRecords,
    detail: JobPaths,
    rollup: JobPaths,
    size: str = "600 seconds",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The country job: every selected line to a detail output, good lines rolled up.

    Two streaming queries, each with its own checkpoint: the detail output
    keeps each line with its parse error (null when it parsed), and the rollup
    appends the totals per window, server, country and city once the window
    closes.
    """
    trig = trigger or {"processingTime": TRIGGER_INTERVAL}
    parsed = parse_country_lines(_selected_lines(spark, source, COUNTRY_FILTER))
    detail_q = (
        parsed.writeStream.format("parquet").option("path", detail.output)
        .option("checkpointLocation", detail.checkpoint).outputMode("append").trigger(**trig).start()
    )
    parsed2 = parse_country_lines(_selected_lines(spark, source, COUNTRY_FILTER, keep_batch=True))
    good = _in_time(parsed2.where(F.col("error").isNull()), source, good_country_rows, size, delay)
    rolled = windowed_country_count(good, size, delay=delay)
    writer = (
        rolled.writeStream.format("parquet").option("path", rollup.output)
        .option("checkpointLocation", rollup.checkpoint).outputMode("append").trigger(**trig)
    )
    with session_settings(spark, SINGLE_WATERMARK):
        rollup_q = writer.start()
    return detail_q, rollup_q


def run_login_window_stream(
    spark: SparkSession,
    source: KafkaSource | StoredRecords,
    paths: JobPaths,
    size: str = "60 seconds",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Login counts per event-time window, server and level, each window emitted once it closes."""
    checked = checked_login_lines(_selected_lines(spark, source, LOGIN_FILTER, keep_batch=True))
    good = _in_time(checked.where(F.col("_ok")), source, good_login_rows, size, delay)
    rolled = windowed_login_count(good, size, delay=delay)
    writer = (
        rolled.writeStream.format("parquet").option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint).outputMode("append")
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    )
    with session_settings(spark, SINGLE_WATERMARK):
        return writer.start()


def run_login_rollup_job(
    spark: SparkSession,
    source: KafkaSource | StoredRecords,
    rollup_output: str,
    quarantine_output: str,
    checkpoint: str,
    size: str = "60 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Type login lines strictly; set failing lines aside and append window partials.

    Each batch appends the per-window rollup of its own good lines to the
    login_count output; :func:`merge_partials` gives the totals. No line is
    dropped for being late.
    """
    lines = _selected_lines(spark, source, LOGIN_FILTER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_login_lines(batch).persist()
        try:
            bad = checked.where(~F.col("_ok")).select(*KEY, F.col("line").alias("raw"))
            write_batch_partition(bad, quarantine_output, batch_id)
            good = checked.where(F.col("_ok")).select(*LOGIN_COLUMNS)
            write_aggregates(windowed_login_count(good, size), rollup_output, batch_id)
        finally:
            checked.unpersist()

    return (
        lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )


def run_country_aggregates(
    spark: SparkSession,
    source: KafkaSource | StoredRecords,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each batch's country rollup to ``output``; earlier rows are never merged.

    Within a batch a record counts once; a record read again by a later batch
    counts again there, as a replaying consumer counts it. Landed batches keep rows of their own, also
    if one micro-batch reads several.
    """
    records = read_topics(spark, source)
    landed = ["batch_id"] if "batch_id" in records.columns else []
    lines = records.select(*landed, *KEY, decode_utf8("value").alias("line")).where(
        F.col("line").contains(F.lit(COUNTRY_FILTER))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = parse_country_lines(one_per_record(batch, [*landed, *KEY])).where(F.col("error").isNull())
        write_aggregates(country_count(good, [*landed, *COUNTRY_GROUP]), output, batch_id)

    return (
        lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )


def merge_partials(partials: DataFrame, group=("server", "country", "city")) -> DataFrame:
    """Fold appended per-batch rollup rows into one total per group."""
    return partials.groupBy(*group).agg(
        F.sum("num").alias("num"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.count(F.lit(1)).alias("n_partials"),
    )
