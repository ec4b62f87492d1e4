"""Parse quarantined lines again after a route or parser was corrected.

A replay writes the outcome of every quarantined line to one new table and then switches readers
to it in one step: lines that now parse count as documents of their collection, the others stay in
quarantine with their new error. A replay that stops midway has changed nothing. The
table grows with the lines that ever failed, not with the documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.documents import parse_routed_lines
from logweave.operators.records import KEY
from logweave.sinks.outputs import replace_table
from logweave.specs import Route
from logweave.streaming.compaction import read_collections
from logweave.streaming.ingest import RESULT_COLUMNS, STORED_SCHEMA, IngestOutputs, read_output, read_version

ROW = ["collection", *KEY]


def _replayed(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The outcome of the last replay; ``known`` marks documents that the collection had already."""
    return read_version(spark, outputs.replayed, f"{STORED_SCHEMA}, known boolean")


def read_quarantine(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The lines that still fail to parse."""
    replayed = _replayed(spark, outputs)
    new = read_output(spark, outputs.quarantine, STORED_SCHEMA).join(replayed.select(*ROW), ROW, "left_anti")
    return new.unionByName(replayed.where(F.col("error").isNotNull()).drop("known"))


def read_documents(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The stored documents, with those that came out of the quarantine."""
    moved = _replayed(spark, outputs).where(F.col("error").isNull() & ~F.col("known")).drop("known")
    return read_collections(spark, outputs).drop("file").unionByName(moved)


def replay_quarantine(spark: SparkSession, outputs: IngestOutputs, routes: Sequence[Route]) -> None:
    """Parse every quarantined line again and move those that now parse into their collection."""
    waiting = read_quarantine(spark, outputs).select(*ROW, "day", "batch_id", F.col("raw").alias("line"))
    route = F.coalesce(*[
        F.when((F.col("collection") == r.collection) & F.contains("line", F.lit(r.filter_text)), F.lit(r.route))
        for r in routes
    ])
    parsed = parse_routed_lines(waiting.withColumn("route", route), routes, [*KEY, "day", "batch_id"])
    stored = read_collections(spark, outputs).select(*ROW, F.lit(True).alias("known"))
    outcome = parsed.withColumnRenamed("line", "raw").join(stored, ROW, "left")
    # A document that the collection has already is not in quarantine, whatever the parser says now.
    outcome = outcome.withColumn("known", F.coalesce("known", F.lit(False))).withColumn(
        "error", F.when(~F.col("known"), F.col("error"))
    )
    moved = _replayed(spark, outputs).where(F.col("error").isNull())
    replace_table(outcome.unionByName(moved), outputs.replayed, uuid.uuid4().hex)


def read_all(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """Documents and quarantined lines, one row each."""
    return read_documents(spark, outputs).select(*RESULT_COLUMNS).unionByName(
        read_quarantine(spark, outputs).select(*RESULT_COLUMNS)
    )
