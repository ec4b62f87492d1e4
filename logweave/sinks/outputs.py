"""Outputs: collections, rollups, quarantine, plain text and topics.

Writes that run once per micro-batch are idempotent: each batch owns its own
partition (``batch_id=<n>``) and replaces only that partition, so a batch
that runs again after a failure leaves one copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParquetSink:
    """A folder of Parquet datasets, one per output name."""

    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"


@dataclass(frozen=True)
class MongoSink:
    """A MongoDB database reached through the MongoDB Spark connector.

    Documents are upserted on ``_id`` with acknowledged writes (``w=1``).
    """

    connection_uri: str
    database: str
    write_concern: str = "1"
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self, collection: str) -> dict[str, str]:
        opts = {
            "connection.uri": self.connection_uri,
            "database": self.database,
            "collection": collection,
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": "_id",
            "writeConcern.w": self.write_concern,
        }
        opts.update(self.options)
        return opts


@dataclass(frozen=True)
class KafkaSink:
    """Topics on a Kafka cluster, written with Spark's Kafka sink."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows, replacing whatever that batch wrote before."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def write_documents(docs: DataFrame, sink: ParquetSink | MongoSink, batch_id: int,
                    name: str = "collections") -> None:
    """Good documents to their collections, idempotently.

    Parquet: partitioned by collection and batch. MongoDB: one collection per
    ``collection`` value, upserted on an ``_id`` made of topic, partition and
    offset, so a replayed record replaces itself.
    """
    if isinstance(sink, ParquetSink):
        write_batch_partition(docs, sink.location(name), batch_id, ["collection"])
        return
    with_id = docs.withColumn("_id", F.concat_ws(":", "topic", "partition", "offset"))
    for row in with_id.select("collection").distinct().collect():
        part = with_id.where(F.col("collection") == F.lit(row.collection)).drop("collection")
        part.write.format("mongodb").mode("append").options(**sink.write_options(row.collection)).save()


def write_aggregates(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch's rollup rows; earlier batches' rows are never touched."""
    write_batch_partition(rows, path, batch_id)


def write_text(lines: DataFrame, path: str, col: str = "line") -> None:
    """Append lines to plain-text files, one line per row, each ended by a newline."""
    lines.select(F.col(col).alias("value")).write.mode("append").option("lineSep", "\n").text(path)


def publish_records(records: DataFrame, sink: KafkaSink | ParquetSink, topic: str) -> None:
    """Send (key, value) records to ``topic``; the broker assigns partitions and offsets."""
    out = records.select("key", "value", F.lit(topic).alias("topic"))
    if isinstance(sink, KafkaSink):
        out.write.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers).options(
            **sink.options
        ).save()
    else:
        out.write.mode("append").parquet(sink.location(topic))


def replace_table(df: DataFrame, path: str, version: str) -> str:
    """Write a new version of a table, then switch readers to it in one step.

    Versions live side by side under ``path``. Each switch adds a small marker that names the live
    one, and is written only after the version is complete. No marker is ever replaced: a
    switch that fails leaves the old table readable.
    """
    target = f"{path.rstrip('/')}/version={version}"
    df.write.parquet(target)
    marker = df.sparkSession.range(1).select(F.unix_micros(F.current_timestamp()).alias("at"), F.lit(version).alias("version"))
    marker.coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/_current")
    return target


def read_current(spark, path: str) -> DataFrame:
    """The live version of a table written with :func:`replace_table`."""
    markers = spark.read.schema("at long, version string").json(f"{path.rstrip('/')}/_current")
    version = markers.agg(F.max_by("version", "at")).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")
