"""Exact duplicates, with frequent texts settled before the shuffle.

A text that makes up a large share of the rows would send all its copies to one task. A
Misra-Gries style frequent-items sketch (``approx_top_k``) finds such digests in one pass. Their
true counts and surviving rows are then computed exactly, which is a table of at most
``FREQUENT`` rows, and joined to the rows by broadcast. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import documents, stored

# The sketch tracks TRACKED digests, so a text it misses has fewer than 3.5 / TRACKED of the rows.
FREQUENT = 1000
TRACKED = 8192


def _digest(text: str = "text"):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find rows whose texts are equal, without any change to the text.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest doc_id with that
    text), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty. Of rows that
    repeat both doc_id and text one is kept. A row without a doc_id is kept only if no other row
    has its text.
    """
    digests = docs.select(F.col("doc_id").cast("long"), _digest().alias("text_sha256"))
    rows = stored(digests.withColumn("row", F.monotonically_increasing_id()), "digests")
    top = F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})")
    frequent = rows.agg(top.alias("top")).select(F.explode("top").alias("top")).where("top.count > 1")
    frequent = stored(frequent.select(F.col("top.item").alias("text_sha256")), "frequent")

    best = F.max(F.struct("doc_id", "row")).alias("best")
    size = F.count("*").alias("group_size")
    winners = rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(best, size)
    heavy = rows.join(F.broadcast(winners), "text_sha256")
    copies = Window.partitionBy("text_sha256")
    light = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumns({"best": F.max(F.struct("doc_id", "row")).over(copies), "group_size": F.count("*").over(copies)})
    )
    return heavy.unionByName(light).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, the one with the largest doc_id, with all its columns."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("keep"), "text_sha256")
    row = F.struct(*[F.col(c) for c in docs.columns])
    rows = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("id"), _digest().alias("digest"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("keep")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    first = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id", "digest"))
    return found.withColumn("nth", first).where("nth = 1").select("row.*")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicates(documents(spark, folder))
