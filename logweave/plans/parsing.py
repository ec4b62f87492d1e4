"""Routing and parsing reports over the landed records of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import delimited, documents, errors, records as rec, reports
from logweave.plans.sql_fragments import DREC, REC, country_parsed, decoded, fields, lead_ts
from logweave.plans.tables import lines, records, routes
from logweave.specs import COUNTRY_FILTER, SENTINELS

KEY = ["topic", "partition", "offset"]


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record with key and value as text."""
    return rec.decode_records(records(spark, folder))


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose line mentions 'country', the selection of the country job."""
    return rec.filter_contains(records(spark, folder), COUNTRY_FILTER)


def route_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each record once per route whose marker its line contains."""
    routed = documents.route_logs(records(spark, folder), routes(spark, folder))
    return routed.select("collection", *KEY, "line")


def split_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Routed lines cut into the text before the marker and the JSON payload."""
    env = documents.envelopes(records(spark, folder), routes(spark, folder))
    return env.select("collection", *KEY, "prefix", "payload")


def parse_log_date(spark: SparkSession, folder: str) -> DataFrame:
    """Log date of each routed line, from the stamp that starts its prefix."""
    env = documents.with_log_date(documents.envelopes(records(spark, folder), routes(spark, folder)))
    return env.select("collection", *KEY, "log_date")


def _parsed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    env = documents.envelopes(records(spark, folder), routes(spark, folder))
    return documents.with_payload_json(env)


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed payload as a variant object, or null when it is not valid JSON."""
    return _parsed_payloads(spark, folder).select("collection", *KEY, "payload_json")


def coerce_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    """What happens to every top-level key ending in 'time' of each payload."""
    return documents.time_field_outcomes(_parsed_payloads(spark, folder), keep=["collection", *KEY])


def stringify_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The playerId of each payload as exact text."""
    return documents.player_ids(_parsed_payloads(spark, folder), keep=["collection", *KEY])


def json_documents(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return documents.parse_json_logs(records(spark, folder), routes(spark, folder), keep=keep)


def parse_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The login or online document of every routed record, or why it fails."""
    return json_documents(spark, folder).select("collection", *KEY, "log_date", "doc", "error")


def parse_country_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient country parse: fields up to the first bad one, and its code."""
    return delimited.parse_country_logs(records(spark, folder)).select(
        *KEY, *delimited.COUNTRY_COLUMNS, "error"
    )


def parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that failed to parse, with its source, raw text and reason."""
    return reports.parse_errors(records(spark, folder), routes(spark, folder))


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Parse failures per source, reason and arrival hour."""
    return reports.parse_error_summary(
        reports.parse_errors(records(spark, folder), routes(spark, folder), keep=["timestamp"])
    )


def country_table(spark: SparkSession, folder: str) -> DataFrame:
    """Strict country table; fails when any country line breaks the format."""
    return delimited.country_table(records(spark, folder))


def login_table(spark: SparkSession, folder: str) -> DataFrame:
    """Strict login table; fails when any login line breaks the format."""
    return delimited.login_table(records(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One (token, '1') row per comma-separated field of every log file line."""
    return delimited.tokenize(lines(spark, folder))


def drop_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Log file lines without the junk tokens."""
    return rec.drop_sentinels(lines(spark, folder), SENTINELS).select("file_path", "line_no", "value")


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first record in (batch_id, topic, partition, offset) order."""
    return rec.first_rows(records(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts that arrived in more than one record."""
    return rec.duplicate_lines(records(spark, folder))


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, errors, stack traces, blanks and bytes per rolled log file."""
    return reports.file_line_stats(lines(spark, folder))


def error_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each error in the hosts' log files with its time, class and whole stack trace."""
    return errors.error_reports(lines(spark, folder))


def _good_docs(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return json_documents(spark, folder, keep=keep)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players per server and day."""
    return reports.approx_distinct_players(_good_docs(spark, folder))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of arrival lag per collection."""
    return reports.arrival_lag_quantiles(_good_docs(spark, folder, keep=["timestamp"]))


def top_players_by_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players with the most good documents."""
    return reports.top_players_by_docs(_good_docs(spark, folder))


def approx_heavy_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players behind at least 1% of good documents, from a bounded-memory sketch."""
    return reports.approx_heavy_players(_good_docs(spark, folder))


def distinct_players_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Logins and distinct players per 10-minute log-date window and server."""
    return reports.distinct_players_per_window(_good_docs(spark, folder))


def document_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level keys the documents carry, how often, and with which types."""
    return reports.document_key_profile(_good_docs(spark, folder))


def route_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Good documents and distinct players per collection and hour."""
    return reports.route_volume_by_hour(_good_docs(spark, folder))


def json_login_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily logins and distinct players per server and level."""
    return reports.json_login_daily_counts(_good_docs(spark, folder))


def online_time_per_player_day(spark: SparkSession, folder: str) -> DataFrame:
    """Online seconds and heartbeats per player and day."""
    return reports.online_time_per_player_day(_good_docs(spark, folder))


# The same reports restated in DuckDB SQL over the same tables, used by the tests.

DECODED_RECORDS_SQL = f"""WITH {REC}
SELECT topic, "partition", "offset", ts AS "timestamp", batch_id, {decoded('key')} AS key,
       line AS value
FROM rec"""

COUNTRY_LINES_SQL = f"""WITH {REC}, {DREC}
SELECT topic, "partition", "offset", line FROM drec WHERE contains(line, 'country')"""

ROUTED_LINES_SQL = f"""WITH {REC}, {DREC}
SELECT r.collection, d.topic, d."partition", d."offset", d.line
FROM drec d JOIN log_routes r ON contains(d.line, r.filter_text)"""

ENVELOPES_SQL = f"""WITH {REC}, {DREC}
SELECT r.collection, d.topic, d."partition", d."offset",
       split_part(d.line, r.filter_text, 1) AS prefix,
       '{{' || split_part(d.line, r.filter_text, 2) AS payload
FROM drec d JOIN log_routes r ON contains(d.line, r.filter_text)"""

LOG_DATES_SQL = f"""WITH {REC}, {DREC}
SELECT r.collection, d.topic, d."partition", d."offset",
       {lead_ts("split_part(d.line, r.filter_text, 1)")} AS log_date
FROM drec d JOIN log_routes r ON contains(d.line, r.filter_text)"""

COUNTRY_PARSE_SQL = f"""WITH {REC}, {DREC}, {country_parsed('drec')}
SELECT topic, "partition", "offset", time, user_id, country, city, number, server, error FROM country"""

TOKENS_SQL = f"""SELECT unnest({fields('value')}) AS token, '1' AS one FROM log_lines"""

NON_SENTINEL_LINES_SQL = """SELECT file_path, line_no, value FROM log_lines WHERE value NOT IN ('(null', ')')"""

FIRST_RECORD_SQL = f"""WITH {REC}
SELECT batch_id, topic, "partition", "offset", line AS value FROM rec
ORDER BY batch_id, topic, "partition", "offset" LIMIT 1"""

DUPLICATE_LINES_SQL = f"""WITH {REC}, {DREC}
SELECT line, count(*) AS n_records, count(DISTINCT (topic, "partition")) AS n_partitions
FROM drec WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2"""

FILE_LINE_STATS_SQL = """SELECT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS host,
       count(*) AS n_lines,
       count(*) FILTER (WHERE contains(value, ' ERROR ')) AS n_error,
       count(*) FILTER (WHERE starts_with(value, chr(9) || 'at ')) AS n_trace,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\r]*')) AS n_blank,
       sum(strlen(value))::BIGINT AS bytes,
       max(timezone('UTC', modified)) AS modified
FROM log_lines GROUP BY file_path"""

COUNTRY_ERRORS_SQL = f"""WITH {REC}, {DREC}, {country_parsed('drec')}
SELECT 'country' AS source, topic, "partition", "offset", error, line AS raw FROM country WHERE error IS NOT NULL"""


def quarantine_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of routed lines that failed to parse, per collection and arrival hour."""
    return reports.quarantine_rate_by_hour(json_documents(spark, folder, keep=["timestamp"]))
