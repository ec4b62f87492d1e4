"""JSON log lines to schemaless documents, or to the reason they fail.

A JSON log line is ``<yyyy-MM-dd HH:mm:ss,SSS> <level> [<thread>] <marker><json>``.
The marker picks the collection, the stamp before it gives ``log_date``, and
the JSON after it becomes the document: its top-level keys, with epoch
milliseconds under keys ending in 'time' turned into timestamps, ``playerId``
stored as text, and ``logDate`` set from the stamp.

Everything is a column expression on variants, so parsing plans as one
narrow stage after the scan: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as J
from logweave.functions.times import leading_stamp
from logweave.operators.records import KEY, distinct_lines
from logweave.operators.routing import any_marker, route_lines, split_envelope
from logweave.specs import Route


def route_logs(records: DataFrame, routes: Sequence[Route], keep: Sequence[str] = ()) -> DataFrame:
    """Distinct records routed: one row per record and route whose marker the line holds."""
    lines = distinct_lines(records, lambda line: any_marker(line, routes), keep=keep)
    return route_lines(lines, routes)


def envelopes(records: DataFrame, routes: Sequence[Route], keep: Sequence[str] = ()) -> DataFrame:
    return split_envelope(route_logs(records, routes, keep), routes)


def with_log_date(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``log_date``: the stamp that starts the text before the marker, local time in ``tz``."""
    return df.withColumn("log_date", leading_stamp(F.col("prefix"), tz))


def with_payload_json(df: DataFrame) -> DataFrame:
    # Two columns, so that each payload is parsed once and not again for the check of its type.
    parsed = df.withColumn("_parsed", J.parse_json_value(F.col("payload")))
    return parsed.withColumn("payload_json", J.if_object(F.col("_parsed"))).drop("_parsed")


def time_field_outcomes(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document and top-level key ending in 'time'.

    outcome is 'kept' (short text: durations, epoch seconds), 'converted' (ts is
    the instant of the epoch milliseconds) or 'bad'.
    """
    entries = parsed.where(F.col("payload_json").isNotNull()).select(
        *keep, F.explode(J.as_entries(F.col("payload_json"))).alias("field", "v")
    )
    timed = entries.where(J.is_time_key(F.col("field"))).withColumn("outcome", J.time_outcome(F.col("v")))
    return timed.select(
        *keep,
        "field",
        "outcome",
        F.when(F.col("outcome") == F.lit("converted"), J.millis_timestamp(F.col("v"))).alias("ts"),
    )


def player_ids(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Documents holding a top-level playerId, with the id as exact text."""
    entries = J.as_entries(F.col("payload_json"))
    return parsed.where(F.map_contains_key(entries, F.lit(J.PLAYER_ID_KEY))).select(
        *keep, J.player_id_text(entries, F.col("payload")).alias("player_id")
    )


def build_documents(parsed: DataFrame) -> DataFrame:
    """Add ``doc`` and ``error`` to rows with ``log_date``, ``payload`` and ``payload_json``.

    error is the first of bad_json, bad_time_field, bad_id, bad_log_date; on
    error, log_date and doc are null.
    """
    entries = J.as_entries(F.col("payload_json"))
    staged = parsed.withColumn("_entries", entries)
    e = F.col("_entries")
    error = (
        F.when(e.isNull(), F.lit("bad_json"))
        .when(J.has_bad_time_field(e), F.lit("bad_time_field"))
        .when(J.player_id_is_null(e), F.lit("bad_id"))
        .when(F.col("log_date").isNull(), F.lit("bad_log_date"))
    )
    staged = staged.withColumn("error", error)
    good = F.col("error").isNull()
    doc = F.to_variant_object(J.with_log_date(J.normalize_entries(e, F.col("payload")), F.col("log_date")))
    return staged.withColumn("doc", F.when(good, doc)).withColumn(
        "log_date", F.when(good, F.col("log_date"))
    ).drop("_entries")


def parse_json_logs(records: DataFrame, routes: Sequence[Route], keep: Sequence[str] = (),
                    tz: str = "UTC") -> DataFrame:
    """The login or online document of every routed record, or why it fails.

    Columns: collection, topic, partition, offset, log_date, doc, error, line
    and the ``keep`` columns of the records. Stamps are local time in ``tz``.
    """
    env = envelopes(records, routes, keep)
    parsed = with_payload_json(with_log_date(env, tz))
    return build_documents(parsed).select("collection", *KEY, *keep, "log_date", "doc", "error", "line")


def parse_routed_lines(routed: DataFrame, routes: Sequence[Route], keep: Sequence[str] = (),
                       tz: str = "UTC") -> DataFrame:
    """The document of every ``line`` by its ``route``, or why it fails; a null route gives ``bad_json``."""
    parsed = with_payload_json(with_log_date(split_envelope(routed, routes), tz))
    return build_documents(parsed).select("collection", *keep, "log_date", "doc", "error", "line")


def parse_json_lines(lines: DataFrame, routes: Sequence[Route], keep: Sequence[str] = (),
                     tz: str = "UTC") -> DataFrame:
    """Like :func:`parse_json_logs` for lines that are already text and need no de-duplication."""
    return parse_routed_lines(route_lines(lines, routes), routes, keep, tz)
