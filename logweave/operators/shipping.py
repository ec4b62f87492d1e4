"""Log lines that the hosts wrote but that never arrived as records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.records import distinct_lines


def _text_id(text: str) -> Column:
    """A digest of the line; one carriage return at its end does not count."""
    return F.sha2(F.regexp_replace(text, r"\r\z", ""), 256)


def shipped_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``shipped`` to ``lines`` (``file_path``, ``line_no``, ``value``).

    Each distinct record accounts for one line with its text, in the order of file and line. No
    task puts all lines of a frequent text in order: the records are first dealt to files by the
    number of such lines in each, and only the lines of one file are numbered together.
    """
    in_file = Window.partitionBy("file_path", "text_id").orderBy("line_no")
    numbered = lines.select("file_path", "line_no", "value", _text_id("value").alias("text_id")).withColumn(
        "nth", F.row_number().over(in_file)
    )
    written = lines.groupBy("file_path", _text_id("value").alias("text_id")).agg(F.count("*").alias("n"))
    received = distinct_lines(records).groupBy(_text_id("line").alias("text_id")).agg(F.count("*").alias("received"))
    earlier = Window.partitionBy("text_id").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        written.join(received, "text_id").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .select("file_path", "text_id", (F.col("received") - F.col("before")).alias("left"))
    )
    return numbered.join(dealt, ["file_path", "text_id"], "left").select(
        "file_path", "line_no", "value", (F.col("nth") <= F.coalesce("left", F.lit(0))).alias("shipped")
    )


def shipping_by_file(checked: DataFrame) -> DataFrame:
    """Lines, shipped and missing lines per rolled file, and the first missing one."""
    return checked.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.count_if("shipped").alias("n_shipped"),
        F.count_if(~F.col("shipped")).alias("n_missing"),
        F.min(F.when(~F.col("shipped"), F.col("line_no"))).alias("first_missing"),
    )
