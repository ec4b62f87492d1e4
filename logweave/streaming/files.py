"""Rolled log files into the login and online collections, as a backfill or a stream.

Both paths run the same batch function over file lines: drop the junk tokens,
route each line to the collections whose marker it holds, build the
documents, store good ones by collection and the failures in a quarantine.
A stream over a folder therefore ends with exactly the rows of a backfill of
the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.documents import parse_json_lines
from logweave.operators.records import drop_sentinels
from logweave.sinks.outputs import write_batch_partition
from logweave.sources.files import read_log_files, read_log_stream
from logweave.specs import DEFAULT_ROUTES, SENTINELS, TRIGGER_INTERVAL, Route
from logweave.streaming.ingest import IngestOutputs, read_output, split_outputs

FILE_SCHEMA = (
    "file_path string, log_date timestamp, doc variant, error string, raw string, collection string, batch_id bigint"
)
FILE_RESULT_COLUMNS = ["collection", "file_path", "log_date", "doc", "error", "raw"]


def file_documents(lines: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Documents of file lines: one row per line and matching route, junk tokens dropped."""
    kept = drop_sentinels(lines.withColumnRenamed("value", "line"), SENTINELS, col="line")
    docs = parse_json_lines(kept, routes, keep=["file_path"])
    return docs.withColumnRenamed("line", "raw").select(*FILE_RESULT_COLUMNS)


def store_file_documents(docs: DataFrame, outputs: IngestOutputs, batch_id: int) -> None:
    """Good documents to their collections and failed lines to the quarantine, in one write."""
    write_batch_partition(split_outputs(docs), outputs.stored, batch_id, ["output", "collection"])


def backfill_log_files(spark: SparkSession, root: str, outputs: IngestOutputs,
                       routes: Sequence[Route] = DEFAULT_ROUTES) -> DataFrame:
    """Parse every file under ``root`` once; returns the rows it stored."""
    store_file_documents(file_documents(read_log_files(spark, root), routes), outputs, 0)
    return read_file_output(spark, outputs)


def run_file_stream(
    spark: SparkSession,
    root: str,
    pattern: str,
    outputs: IngestOutputs,
    checkpoint: str,
    routes: Sequence[Route] = DEFAULT_ROUTES,
    max_files_per_trigger: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow new files under ``root`` matching ``pattern``, each read once, oldest first.

    The checkpoint records which files were read, so a restart neither skips
    nor rereads a file.
    """
    lines = read_log_stream(spark, root, pattern, max_files_per_trigger).drop("modified")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_file_documents(file_documents(batch, routes), outputs, batch_id)

    return (
        lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start()
    )


def read_file_output(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    docs = read_output(spark, outputs.collections, FILE_SCHEMA)
    bad = read_output(spark, outputs.quarantine, FILE_SCHEMA)
    return docs.select(*FILE_RESULT_COLUMNS).unionByName(bad.select(*FILE_RESULT_COLUMNS))
