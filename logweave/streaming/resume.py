"""Reading topics as a stream, and starting a new checkpoint at saved positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.text import decode_utf8
from logweave.operators.documents import parse_json_lines
from logweave.operators.records import KEY
from logweave.operators.reports import parsed_once
from logweave.sinks.outputs import ParquetSink, write_documents
from logweave.sources.records import KafkaSource, StoredRecords, assign_options, read_topics
from logweave.specs import DEFAULT_ROUTES, TRIGGER_INTERVAL
from logweave.streaming.replay import once

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def run_topic_copy(spark: SparkSession, source: KafkaSource | StoredRecords, output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Copy each record of the listed topics once to a Parquet table."""
    records = once(read_topics(spark, source).select(*RECORD_COLUMNS), source)
    return (
        records.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )


def seeded_records(spark: SparkSession, source: KafkaSource | StoredRecords, starts: DataFrame) -> DataFrame:
    """A stream that reads each partition of ``starts`` from its ``start_offset`` on.

    For Kafka, the start table (one row per partition) becomes the source's
    ``assign`` and ``startingOffsets`` options. For landed records, the stream
    is joined with the start table and cut at each partition's start.
    Partitions without a start row are not read.
    """
    if isinstance(source, KafkaSource):
        rows = starts.select("topic", "partition", "start_offset").collect()
        opts = assign_options([(r.topic, r.partition, r.start_offset) for r in rows], source)
        stream = spark.readStream.format("kafka").options(**opts).load()
        return stream.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"])
    stream = read_topics(spark, source)
    # One small row per partition: without a shuffle of the stream.
    joined = stream.join(F.broadcast(starts.select("topic", "partition", "start_offset")), ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("start_offset"))


def run_seeded_copy(spark: SparkSession, source: KafkaSource | StoredRecords, starts: DataFrame, output: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a new checkpoint whose first batch begins at the resolved offsets."""
    records = once(
        seeded_records(spark, source, starts).select("topic", "partition", "offset", "start_offset", "value"), source
    )
    return (
        records.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )


def run_document_writes(spark: SparkSession, source: KafkaSource | StoredRecords, sink: ParquetSink,
                        checkpoint: str, routes=DEFAULT_ROUTES, writes_per_batch: int = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's good documents to their collections.

    ``writes_per_batch`` above one writes every batch again, as a retried task
    would; the output stays one copy per record.
    """
    records = once(read_topics(spark, source), source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("value").isNotNull()).select(*KEY, decode_utf8("value").alias("line"))
        docs = parsed_once(parse_json_lines(lines, routes, keep=KEY)).where(F.col("error").isNull())
        docs = docs.select("collection", *KEY, "log_date", "doc").persist()
        try:
            for _ in range(writes_per_batch):
                write_documents(docs, sink, batch_id)
        finally:
            docs.unpersist()

    return (
        records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )
