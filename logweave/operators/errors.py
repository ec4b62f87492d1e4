"""Errors in log files, each with its whole stack trace.

A stack trace is only readable with the line that heads it, which can be any number of lines
earlier. Files are therefore cut into chunks of lines. Windows order the lines of a chunk, and one
small row per chunk carries the last heading and the last time over to the next chunks. So a
file of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import leading_stamp

CHUNK_LINES = 1 << 16

TRACE_STARTS = ("\tat ", "\t... ", "Caused by: ")
ERROR_MARK = " ERROR "
# A whole run of the characters of a class name.
ERROR_CLASS = r"(?<![A-Za-z0-9._$])[A-Za-z0-9._$]*+(?<=Exception|Error)"


def _is_trace(line: Column) -> Column:
    starts = [F.startswith(line, F.lit(start)) for start in TRACE_STARTS]
    return starts[0] | starts[1] | starts[2]


def error_reports(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per error in the log ``lines`` (``file_path``, ``line_no``, ``value``).

    An error is headed by a line that holds ' ERROR ' or stands right before a stack trace. Returns
    ``file_path``, ``line_no`` (of the heading), ``error_time`` (the time at the start of the heading,
    or else of the nearest line above that has one), ``error_class``, ``heading`` and ``trace``, the
    lines of the stack trace in order. A trace at the top of a file has no heading; its row has the
    number of its first line.
    """
    line = F.regexp_replace("value", r"\r\z", "")
    read = lines.select("file_path", "line_no", F.floor(F.col("line_no") / chunk_lines).alias("chunk"), line.alias("line"))
    read = read.withColumns({"is_trace": _is_trace(F.col("line")), "time": leading_stamp(F.col("line"))})

    plain = F.when(~F.col("is_trace"), F.col("line_no"))
    timed = F.when(F.col("time").isNotNull(), F.col("line_no"))
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = read.groupBy("file_path", "chunk").agg(F.max(plain).alias("plain"), F.max_by("time", timed).alias("time"))
    carried = chunks.select(
        "file_path", "chunk", F.max("plain").over(earlier).alias("carried_head"),
        F.last("time", ignorenulls=True).over(earlier).alias("carried_time"),
    )
    within = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    # The last line of a chunk may head a trace in the next one.
    before_trace = F.coalesce(F.lead("is_trace").over(within), F.lit(True))
    ordered = read.withColumns(
        {"head": F.max(plain).over(so_far), "time": F.last("time", ignorenulls=True).over(so_far), "before_trace": before_trace}
    ).where(F.col("is_trace") | F.col("before_trace") | F.contains("line", F.lit(ERROR_MARK)))

    placed = ordered.join(carried, ["file_path", "chunk"]).withColumns(
        {"head": F.coalesce("head", "carried_head"), "time": F.coalesce("time", "carried_time")}
    )
    heading = F.max(F.when(~F.col("is_trace"), F.col("line")))
    trace = F.array_sort(F.collect_list(F.when(F.col("is_trace"), F.struct("line_no", "line"))))
    errors = placed.groupBy("file_path", "head").agg(
        F.min("line_no").alias("line_no"), F.min_by("time", "line_no").alias("error_time"), heading.alias("heading"),
        F.transform(trace, lambda t: t["line"]).alias("trace"),
    )
    return errors.where((F.size("trace") > 0) | F.contains("heading", F.lit(ERROR_MARK))).select(
        "file_path", "line_no", "error_time", F.nullif(F.regexp_extract("heading", ERROR_CLASS, 0), F.lit("")).alias("error_class"),
        "heading", "trace",
    )
