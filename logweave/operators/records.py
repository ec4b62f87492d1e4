"""Record-level operators: decoding, de-duplication, filtering and validation.

A record is one (topic, partition, offset). The landed record table may hold
several rows of one record: exact repeats, and replays read again by a later
micro-batch. Key, value and timestamp are equal on all of them, so any filter
on those columns can run before the de-duplicating shuffle, which then moves
only the rows and columns that matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8, is_valid_utf8
from logweave.specs import RECORD_KEY, SENTINELS, TOPICS

KEY = list(RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as text (invalid UTF-8 as U+FFFD), one row per input row."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "batch_id",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def distinct_lines(
    records: DataFrame,
    where: Callable[[Column], Column] | None = None,
    keep: Sequence[str] = (),
    first: Sequence[str] = (),
) -> DataFrame:
    """One row per record with its decoded ``line`` and the ``keep`` columns.

    ``where`` receives the line column and filters before the de-duplication;
    records without a value are left out. ``keep`` columns must be equal on
    all copies of a record (like ``timestamp``); columns in ``first`` take
    their least value over the copies (for example ``batch_id``: the batch
    that first read the record).

    Copies of a record share its line, so the line is part of the grouping
    key: the aggregate keeps only fixed-width buffers and runs as a hash
    aggregate with map-side combine.
    """
    df = records.select(*KEY, *keep, *first, decode_utf8("value").alias("line"))
    cond = F.col("line").isNotNull()
    if where is not None:
        cond = cond & where(F.col("line"))
    df = df.where(cond)
    if not first:
        return df.distinct()
    return df.groupBy(*KEY, *keep, "line").agg(*[F.min(c).alias(c) for c in first]).select(
        *KEY, *keep, *first, "line"
    )


def one_per_record(df: DataFrame, key: Sequence[str] = KEY, first: Sequence[str] = ()) -> DataFrame:
    """One row per key; where copies disagree, a non-null value wins over null.

    Columns in ``first`` take their least value. A hash aggregate, so copies
    are folded inside each task before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    aggs = [F.min(c).alias(c) if c in first else F.any_value(c, True).alias(c) for c in others]
    return df.groupBy(*key).agg(*aggs).select(*df.columns)


def filter_contains(records: DataFrame, text: str) -> DataFrame:
    """Records whose line contains ``text`` literally, case-sensitive."""
    return distinct_lines(records, lambda line: line.contains(F.lit(text))).select(*KEY, "line")


def drop_sentinels(lines: DataFrame, values: Sequence[str] = SENTINELS, col: str = "value") -> DataFrame:
    """Drop lines exactly equal to one of the junk tokens; other lines are kept."""
    return lines.where(~F.col(col).isin(*values))


def dedupe_records(records: DataFrame) -> DataFrame:
    """Exactly-once view: one row per record, with its first batch and delivery count."""
    return records.groupBy(*KEY).agg(
        F.any_value("key", True).alias("key"),
        F.any_value("value", True).alias("value"),
        F.any_value("timestamp", True).alias("timestamp"),
        F.min("batch_id").alias("first_batch_id"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def first_rows(records: DataFrame, order: Sequence[str] = ("batch_id", *RECORD_KEY), n: int = 1) -> DataFrame:
    """The first ``n`` records in a fixed order, value decoded.

    Planned as a per-partition top-n followed by a merge; nothing is sorted in full.
    """
    # Copies of a record tie on the order; a copy with a value sorts first.
    return (
        records.select(*order, decode_utf8("value").alias("value"))
        .orderBy(*[F.col(c).asc() for c in order], F.col("value").asc_nulls_last())
        .limit(n)
    )


def record_status(records: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Validate each record before parsing, with deliveries and first batch.

    status is the first of null_value, bad_utf8, unknown_topic, blank (only
    spaces, tabs and carriage returns), else ok. The record's key, value and
    timestamp come along, so one aggregate feeds both the clean table and the
    quarantine.
    """
    # Status of each copy that has a value; a record is null_value only when
    # every copy lacks one.
    flagged = records.select(
        *KEY,
        "batch_id",
        "key",
        "value",
        "timestamp",
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~is_valid_utf8("value"), F.lit("bad_utf8"))
        .when(~F.col("topic").isin(*topics), F.lit("unknown_topic"))
        .when(decode_utf8("value").rlike(r"^[ \t\r]*\z"), F.lit("blank"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
    return flagged.groupBy(*KEY).agg(
        F.coalesce(F.any_value("status", True), F.lit("null_value")).alias("status"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("batch_id").alias("first_batch_id"),
        F.any_value("key", True).alias("key"),
        F.any_value("value", True).alias("value"),
        F.any_value("timestamp", True).alias("timestamp"),
    )


def duplicate_lines(records: DataFrame) -> DataFrame:
    """Line texts held by two or more distinct records, a sign of double shipping."""
    lines = distinct_lines(records, lambda line: line.isNotNull())
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("topic", "partition").alias("n_partitions"),
        )
        .where(F.col("n_records") >= 2)
    )
