"""Labelled samples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept for testing, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, marks: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled documents, or all if there are fewer: ``text`` and ``label``.

    ``marks`` has ``doc_id`` and ``label``. Ids are chosen by hash, so the sample does not depend
    on order or partitions, and its size bounds the broadcast of the chosen ids. Equal texts with
    one label count once.
    """
    marks = marks.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    share = min(1.0, rows / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < round(share * (1 << 20)))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return stored(sample.select("text", F.col("label").cast("int")).distinct(), "labelled")
