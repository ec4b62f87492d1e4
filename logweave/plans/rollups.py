"""Rollups of the country and login lines of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.config import checkpointed
from logweave.operators import delimited, reports, rollups
from logweave.plans.sql_fragments import DREC, REC, country_parsed, login_parsed, window_start
from logweave.plans.tables import lines, records, routes

KEY = ["topic", "partition", "offset"]


def country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals per server, country and city over all good country lines."""
    return rollups.country_count(delimited.good_country_rows(records(spark, folder)))


def login_count(spark: SparkSession, folder: str) -> DataFrame:
    """Logins per server and level over the login lines that pass the strict parse."""
    return rollups.login_count(delimited.good_login_rows(records(spark, folder)))


def windowed_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals per 10-minute tumbling window."""
    return rollups.windowed_country_count(delimited.good_country_rows(records(spark, folder)), "600 seconds")


def daily_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals per UTC day."""
    return rollups.windowed_country_count(delimited.good_country_rows(records(spark, folder)), "86400 seconds")


def windowed_login_count(spark: SparkSession, folder: str) -> DataFrame:
    """Login counts per 60-second tumbling window."""
    return rollups.windowed_login_count(delimited.good_login_rows(records(spark, folder)), "60 seconds")


def sliding_login_count(spark: SparkSession, folder: str) -> DataFrame:
    """Login counts per 120-second window sliding by 60 seconds."""
    return rollups.windowed_login_count(
        delimited.good_login_rows(records(spark, folder)), "120 seconds", "60 seconds"
    )


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per micro-batch and per route and country filter."""
    return rollups.batch_counts(records(spark, folder), routes(spark, folder))


def count_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Log file lines containing 'cf' and 'd'."""
    return rollups.count_matching(lines(spark, folder), ["cf", "d"])


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Good country lines that the streaming country rollup's watermark drops as late.

    Each record counts at the first batch that read it.
    """
    # The good lines feed both the per-batch watermarks and the late check;
    # checkpointing them once avoids reading and de-duplicating the records twice.
    good = checkpointed(delimited.good_country_rows(records(spark, folder), first=["batch_id"]))
    late = reports.late_rows(good, "600 seconds", "time")
    return late.select(*KEY, "batch_id", "time", "window_end", "watermark")


# The same reports restated in DuckDB SQL over the same tables, used by the tests.
_GOOD_COUNTRY = f"""WITH {REC}, {DREC}, {country_parsed('drec')}, good AS (SELECT * FROM country WHERE error IS NULL)"""
_GOOD_LOGIN = f"""WITH {REC}, {DREC}, {login_parsed('drec')}"""

COUNTRY_TOTALS_SQL = f"""{_GOOD_COUNTRY}
SELECT server, country, city, sum(number)::BIGINT AS num, min(time) AS min_time, max(time) AS max_time
FROM good GROUP BY server, country, city"""


def _country_windows_sql(seconds: int) -> str:
    start = window_start("time", seconds)
    return f"""{_GOOD_COUNTRY}
SELECT {start} AS window_start, {start} + INTERVAL {seconds} SECOND AS window_end, server, country, city,
       sum(number)::BIGINT AS num, min(time) AS min_time, max(time) AS max_time
FROM good GROUP BY ALL"""


COUNTRY_TOTALS_PER_10_MINUTES_SQL = _country_windows_sql(600)
COUNTRY_TOTALS_PER_DAY_SQL = _country_windows_sql(86400)

LOGIN_TOTALS_SQL = f"""{_GOOD_LOGIN}
SELECT server, level, count(user_id) AS num, min(time) AS min_time, max(time) AS max_time
FROM good_login GROUP BY server, level"""

LOGINS_PER_MINUTE_SQL = f"""{_GOOD_LOGIN}
SELECT {window_start('time', 60)} AS window_start, {window_start('time', 60)} + INTERVAL 60 SECOND AS window_end,
       server, level, count(user_id) AS num, min(time) AS min_time, max(time) AS max_time
FROM good_login GROUP BY ALL"""

LOGINS_PER_SLIDING_2_MINUTES_SQL = f"""{_GOOD_LOGIN},
w AS (SELECT {window_start('time', 60)} AS s, * FROM good_login
      UNION ALL SELECT {window_start('time', 60)} - INTERVAL 60 SECOND AS s, * FROM good_login)
SELECT s AS window_start, s + INTERVAL 120 SECOND AS window_end, server, level,
       count(user_id) AS num, min(time) AS min_time, max(time) AS max_time
FROM w GROUP BY s, server, level"""

BATCH_COUNTS_SQL = f"""WITH {REC},
b AS (SELECT batch_id, topic, "partition", "offset", any_value(line) AS line FROM rec GROUP BY ALL)
SELECT batch_id, count(*) AS n_records,
       count(*) FILTER (WHERE contains(line, '-1-{{')) AS n_login,
       count(*) FILTER (WHERE contains(line, '-2-{{')) AS n_online,
       count(*) FILTER (WHERE contains(line, 'country')) AS n_country,
       (SELECT count(DISTINCT batch_id) FROM log_records) AS n_batches
FROM b GROUP BY batch_id"""

LINES_MATCHING_SQL = """SELECT 'cf' AS needle, count(*) FILTER (WHERE contains(value, 'cf')) AS n_lines FROM log_lines
UNION ALL SELECT 'd', count(*) FILTER (WHERE contains(value, 'd')) FROM log_lines"""

LATE_COUNTRY_LINES_SQL = f"""WITH {REC},
first AS (SELECT topic, "partition", "offset", min(batch_id) AS batch_id, any_value(line) AS line
          FROM rec GROUP BY topic, "partition", "offset"),
{country_parsed('first', ', batch_id')},
good AS (SELECT * FROM country WHERE error IS NULL),
bm AS (SELECT batch_id, max(time) AS mx FROM good GROUP BY batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 10 MINUTE AS watermark FROM bm)
SELECT g.topic, g."partition", g."offset", g.batch_id, g.time,
       {window_start('g.time', 600)} + INTERVAL 600 SECOND AS window_end, wm.watermark
FROM good g JOIN wm USING (batch_id)
WHERE wm.watermark IS NOT NULL AND {window_start('g.time', 600)} + INTERVAL 600 SECOND <= wm.watermark"""
