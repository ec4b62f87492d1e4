"""Reports over the parsed documents, the parse errors and the log files."""

from __future__ import annotations

import sys

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import checkpointed
from logweave.functions import json as J
from logweave.operators.delimited import parse_country_lines
from logweave.operators.documents import parse_routed_lines
from logweave.operators.records import KEY, distinct_lines
from logweave.operators.routing import any_marker, route_lines
from logweave.specs import COUNTRY_ROUTE, WATERMARK_DELAY, Route

# Functions here run inside Python tasks; ship them with the job so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the distinct-player sketch; five standard
# deviations stay inside a 5% error.
DISTINCT_RSD = 0.01

# Rank accuracy of the lag quantiles: the returned value lies within
# 1 / LAG_ACCURACY of the requested rank.
LAG_ACCURACY = 10_000


def with_player(docs: DataFrame) -> DataFrame:
    """Add ``player_id``: the document's playerId text, null when absent."""
    return docs.withColumn("player_id", F.try_variant_get(F.col("doc"), "$.playerId", "string"))


def parsed_once(docs: DataFrame) -> DataFrame:
    """The same rows; Spark can't copy the parse behind them into every later filter and column."""
    return docs.select(F.inline(F.array(F.struct(*docs.columns))))


def good(docs: DataFrame, collection: str | None = None) -> DataFrame:
    g = parsed_once(docs).where(F.col("error").isNull())
    if collection is not None:
        g = g.where(F.col("collection") == F.lit(collection))
    return with_player(g)


def approx_distinct_players(docs: DataFrame) -> DataFrame:
    """Approximate distinct players per top-level server and UTC day."""
    g = good(docs)
    return g.groupBy(J.int32_field(F.col("doc"), "server").alias("server"), F.to_date("log_date").alias("day")).agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).alias("players")
    )


def arrival_lag_quantiles(docs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of arrival time minus log date, in seconds, per collection.

    ``docs`` must carry the record ``timestamp``.
    """
    g = good(docs)
    lag = ((F.unix_micros("timestamp") - F.unix_micros("log_date")) / F.lit(1_000_000.0)).alias("lag")
    q = F.percentile_approx(lag, list(quantiles), LAG_ACCURACY)
    names = [f"p{round(x * 100)}" for x in quantiles]
    agg = g.groupBy("collection").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("collection", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_players_by_docs(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k players with most good documents, ranked 1..k (ties by player id)."""
    counts = good(docs).where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    top = counts.orderBy(F.col("n_docs").desc(), F.col("player_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_docs").desc(), F.col("player_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "player_id", "n_docs")


def _misra_gries(counters: int):
    """Per-partition heavy-hitter summary with at most ``counters`` entries.

    Every estimate undercounts a value by at most the partition's rows divided
    by ``counters + 1``. The null key carries the partition's row count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch["value"]
            total += len(values)
            summary = summary.add(values.dropna().value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"value": summary.index.astype("object"), "n": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"value": [None], "n": [total]})], ignore_index=True)

    return run


def heavy_hitters(values: DataFrame, col: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values behind at least ``support`` of the rows, with approximate counts.

    One pass: each task folds its rows into a bounded summary; the summaries
    are added up per value. An estimate is low by at most ``error`` of all
    rows, so every value at or above ``support`` is returned, and none below
    ``support - error``.
    """
    counters = int(1 / error)
    sketch = values.select(F.col(col).cast("string").alias("value")).mapInPandas(
        _misra_gries(counters), "value string, n long"
    )
    merged = checkpointed(sketch.groupBy("value").agg(F.sum("n").alias("n")))
    total = merged.where(F.col("value").isNull()).select(F.max("n")).scalar()
    return merged.where(
        F.col("value").isNotNull() & (F.col("n") >= (F.lit(support - error) * total))
    ).select(F.col("value").alias(col), F.col("n"), (F.col("n") / total).alias("share"))


def approx_heavy_players(docs: DataFrame, support: float = 0.01) -> DataFrame:
    """Players behind at least ``support`` of the good documents, bounded memory.

    Documents without a player count towards the total.
    """
    g = good(docs).select("player_id")
    hh = heavy_hitters(g, "player_id", support)
    return hh.select("player_id", F.col("n").alias("n_docs"), "share")


def distinct_players_per_window(docs: DataFrame, size: str = "600 seconds") -> DataFrame:
    """Logins and distinct players per log-date window and top-level server."""
    g = good(docs, "login")
    w = F.window("log_date", size)
    agg = g.groupBy(w.alias("w"), J.int32_field(F.col("doc"), "server").alias("server")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("player_id").alias("players")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "server",
                      "logins", "players")


def json_login_daily_counts(docs: DataFrame) -> DataFrame:
    """Daily logins and distinct players per top-level server and level."""
    g = good(docs, "login")
    return g.groupBy(
        F.to_date("log_date").alias("day"),
        J.int32_field(F.col("doc"), "server").alias("server"),
        J.int32_field(F.col("doc"), "level").alias("level"),
    ).agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("player_id").alias("players"))


def online_time_per_player_day(docs: DataFrame) -> DataFrame:
    """Online seconds and heartbeat documents per player and UTC day."""
    g = good(docs, "online").where(F.col("player_id").isNotNull())
    v = F.try_variant_get(F.col("doc"), "$.onlineTime", "variant")
    secs = F.when(F.schema_of_variant(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.try_variant_get(v, "$", "bigint"))
    return g.groupBy("player_id", F.to_date("log_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(secs), F.lit(0)).cast("bigint").alias("online_seconds"),
        F.count(secs).alias("n_with_time"),
    )


def route_volume_by_hour(docs: DataFrame) -> DataFrame:
    """Good documents and distinct players per collection and log-date hour."""
    g = good(docs)
    return g.groupBy("collection", F.date_trunc("hour", "log_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_distinct("player_id").alias("n_players")
    )


def document_key_profile(docs: DataFrame) -> DataFrame:
    """Per collection and top-level key: documents carrying it, nulls, value types."""
    g = parsed_once(docs).where(F.col("error").isNull())
    entries = g.select("collection", F.explode(J.as_entries(F.col("doc"))).alias("key_name", "v"))
    typed = entries.select("collection", "key_name", F.is_variant_null("v").alias("_null"),
                           J.type_name(F.col("v")).alias("_type"))
    return typed.groupBy("collection", "key_name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if("_null").alias("n_null"),
        F.array_sort(F.collect_set("_type")).alias("types"),
    )


def parse_errors(records: DataFrame, routes: Sequence[Route], keep: Sequence[str] = ()) -> DataFrame:
    """Lines that fail as a document (source = collection) or as a country line (source = 'country').

    Country lines are one more route, so the records are read and de-duplicated once for all sources.
    """
    sources = [*routes, COUNTRY_ROUTE]
    lines = distinct_lines(records, lambda line: any_marker(line, sources), keep=keep)
    routed = route_lines(lines, sources)
    is_country = F.col("route") == F.lit(COUNTRY_ROUTE.route)
    # Lines of the other routes are null to the country parser, which then has nothing to do.
    country = parse_country_lines(routed.withColumn("_line", F.when(is_country, F.col("line"))), "_line")
    country_error = F.when(is_country, F.col("error")).alias("_country_error")
    columns = [*KEY, *keep]
    docs = parse_routed_lines(country.select(*routed.columns, is_country.alias("_country"), country_error), routes,
                              [*columns, "_country", "_country_error"])
    checked = docs.select(
        F.col("collection").alias("source"), *columns,
        F.when(F.col("_country"), F.col("_country_error")).otherwise(F.col("error")).alias("error"),
        F.col("line").alias("raw"),
    )
    return parsed_once(checked).where(F.col("error").isNotNull())


def parse_error_summary(errors: DataFrame) -> DataFrame:
    """Failures per source, reason and arrival hour."""
    return errors.groupBy("source", "error", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Lines, error lines, stack-trace lines, blank lines and bytes per rolled file."""
    v = F.col("value")
    agg = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(v.contains(" ERROR ")).alias("n_error"),
        F.count_if(v.startswith("\tat ")).alias("n_trace"),
        F.count_if(v.rlike(r"^[ \t\r]*\z")).alias("n_blank"),
        F.sum(F.octet_length(v)).cast("bigint").alias("bytes"),
        F.max("modified").alias("modified"),
    )
    host = F.element_at(F.split("file_path", "/"), -2)
    return agg.select("file_path", host.alias("host"), "n_lines", "n_error", "n_trace", "n_blank", "bytes",
                      "modified")


def batch_watermarks(rows: DataFrame, time_col: str = "time", delay: str = WATERMARK_DELAY,
                     chunk: int = 1024) -> DataFrame:
    """Watermark each micro-batch runs with: the latest time of earlier batches minus the delay.

    ``rows`` carries ``batch_id``; the first batch has no watermark. The
    running maximum is taken within chunks of ``chunk`` consecutive batches,
    and a running maximum over the chunk summaries carries it across chunks,
    so no single task orders every batch.
    """
    per_batch = rows.groupBy("batch_id").agg(F.max(time_col).alias("_max")).withColumn(
        "_chunk", F.floor(F.col("batch_id") / F.lit(chunk)).cast("bigint")
    )
    earlier = Window.partitionBy("_chunk").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    within = per_batch.withColumn("_within", F.max("_max").over(earlier))
    chunks = per_batch.groupBy("_chunk").agg(F.max("_max").alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("_chunk", F.max("_chunk_max").over(before).alias("_carried"))
    return within.join(carried, "_chunk").select(
        "batch_id",
        (F.greatest("_within", "_carried") - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )


def late_rows(rows: DataFrame, size: str = "600 seconds", time_col: str = "time",
              delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows a streaming window rollup drops: window end at or before the batch's watermark."""
    marks = batch_watermarks(rows, time_col, delay)
    w_end = F.window(time_col, size).end
    return rows.join(marks, "batch_id").where(F.col("watermark").isNotNull()).withColumn(
        "window_end", w_end
    ).where(F.col("window_end") <= F.col("watermark"))


def quarantine_rate_by_hour(docs: DataFrame) -> DataFrame:
    """Share of routed lines that failed to parse, per collection and arrival hour.

    ``docs`` is the output of the document parser with the record ``timestamp``.
    """
    return docs.groupBy("collection", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_routed"),
        F.count("error").alias("n_failed"),
        (F.count("error") / F.count(F.lit(1))).alias("failed_share"),
    )


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records, bytes and the largest single-batch read per Kafka partition and arrival hour.

    Each record counts once, in the hour of its broker timestamp; the
    per-batch figure counts what each micro-batch read of that hour, replays included, and
    is what a per-partition rate cap must allow for.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    per_batch = records.groupBy("topic", "partition", "batch_id", hour).agg(
        F.count_distinct("offset").alias("_read")
    )
    peaks = per_batch.groupBy("topic", "partition", "hour").agg(F.max("_read").alias("max_batch_records"))
    once = records.groupBy("topic", "partition", "offset").agg(
        F.any_value("timestamp", True).alias("timestamp"),
        F.max(F.octet_length("value")).alias("_bytes"),
    )
    hourly = once.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return hourly.join(peaks, ["topic", "partition", "hour"], "left").select(
        "topic", "partition", "hour", "n_records", "bytes",
        F.coalesce("max_batch_records", F.lit(0)).alias("max_batch_records"),
    )
