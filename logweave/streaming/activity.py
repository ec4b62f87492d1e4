"""Active players and arrival delay over any span of hours, from small summaries.

Counting distinct players over a rolling day would read a day's documents every hour. Here every
micro-batch stores one summary per server and hour of its documents: their number, a HyperLogLog
sketch of the players and a KLL sketch of the arrival delays. Summaries of any batches and hours
merge into one, so a report reads only them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.json import int32_field
from logweave.functions.text import decode_utf8
from logweave.operators.documents import parse_json_lines
from logweave.operators.records import KEY
from logweave.operators.reports import good
from logweave.operators.routing import require_sound_routes
from logweave.sinks.outputs import write_batch_partition
from logweave.sources.records import KafkaSource, StoredRecords, read_topics
from logweave.specs import DEFAULT_ROUTES, TRIGGER_INTERVAL, Route
from logweave.streaming.ingest import read_output
from logweave.streaming.replay import once

# 2^14 registers: the number of players is within 0.8% two times out of three, and hardly ever 3% off.
PLAYER_BITS = 14
# Quantiles lie within 0.3% of the documents from the exact rank.
DELAY_SIZE = 1000

SUMMARY_SCHEMA = "server int, hour timestamp, n_docs bigint, players binary, delays binary, batch_id bigint"


def activity_summaries(docs: DataFrame) -> DataFrame:
    """One mergeable summary per server and hour of good documents that carry their record's ``timestamp``."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("log_date")) / F.lit(1e6)
    return good(docs).groupBy(int32_field(F.col("doc"), "server").alias("server"), F.date_trunc("hour", "log_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.hll_sketch_agg("player_id", PLAYER_BITS).alias("players"),
        F.kll_sketch_agg_double(delay, DELAY_SIZE).alias("delays"),
    )


def rolling_activity(summaries: DataFrame, hours: int = 24, quantiles: Sequence[float] = (0.5, 0.99)) -> DataFrame:
    """Documents, players and delay quantiles of the last ``hours``, for each server and hour with a document.

    Every summary counts for its own hour and the ones after it. Columns: ``server``, ``hour`` (the
    last of the span), ``n_docs``, ``players`` and a ``lag_p`` column in seconds for each quantile.
    """
    merged = [
        F.sum("n_docs").alias("n_docs"), F.hll_union_agg("players").alias("players"), F.kll_merge_agg_double("delays").alias("delays")
    ]
    hourly = summaries.groupBy("server", "hour").agg(*merged)
    last = F.col("hour") + F.make_dt_interval(hours=F.lit(hours - 1))
    spans = hourly.withColumn("end", F.explode(F.sequence("hour", last, F.make_dt_interval(hours=F.lit(1)))))
    rolled = spans.groupBy("server", F.col("end").alias("hour")).agg(*merged, F.bool_or(F.col("hour") == F.col("end")).alias("active"))
    return rolled.where("active").select(
        "server", "hour", "n_docs", F.hll_sketch_estimate("players").alias("players"),
        *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(f"lag_p{round(q * 100)}") for q in quantiles],
    )


def run_activity_summaries(
    spark: SparkSession,
    source: KafkaSource | StoredRecords,
    output: str,
    checkpoint: str,
    routes: Sequence[Route] = DEFAULT_ROUTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job that stores each micro-batch's summaries in ``output``.

    Replayed records are left out, and a batch that runs again replaces its own summaries.
    """
    require_sound_routes(spark, routes)
    records = once(read_topics(spark, source).select(*KEY, "timestamp", "value"), source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("value").isNotNull()).select(*KEY, "timestamp", decode_utf8("value").alias("line"))
        docs = parse_json_lines(lines, routes, keep=[*KEY, "timestamp"])
        write_batch_partition(activity_summaries(docs), output, batch_id)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()


def read_rolling_activity(spark: SparkSession, output: str, hours: int = 24) -> DataFrame:
    """The rolling report over all stored summaries."""
    return rolling_activity(read_output(spark, output, SUMMARY_SCHEMA), hours)
