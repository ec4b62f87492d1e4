"""Comma-separated log lines to typed rows.

Two line shapes exist:

* country: ``time,country,u<player>,<country>,<city>,<number>,<server>``
* login:   ``time,login,<server>,<user_id>,<channel>,<level>,<vip>,<mcc>,<ip>``

Fields are cut at every comma with no quoting, and empty fields at the end of
a line are dropped, so an empty last field counts as missing. Field 1 (the
tag) and any extra fields are ignored. Numbers are trimmed, strings are not.

The lenient parser fills fields in order and names the first one that fails;
the strict parsers accept a line only if every field passes and otherwise stop
the query, or set the line aside when quarantining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import comma_fields, java_trim, parse_integer
from logweave.functions.times import exact_stamp, leading_stamp
from logweave.operators.records import KEY, distinct_lines
from logweave.specs import COUNTRY_FILTER, LOGIN_FILTER


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def parse_country_lines(lines: DataFrame, line_col: str = "line", tz: str = "UTC") -> DataFrame:
    """Lenient country parse of a ``line`` column; adds the six fields and ``error``.

    The time field is local time in ``tz``.
    """
    df = lines.withColumn("_fields", comma_fields(F.col(line_col)))
    time = leading_stamp(F.coalesce(_field(0), F.lit("")), tz)
    number = parse_integer(java_trim(_field(5)), "bigint")
    server = parse_integer(java_trim(_field(6)), "int")
    df = df.select(
        *lines.columns,
        time.alias("_time"),
        _field(2).alias("_user_id"),
        _field(3).alias("_country"),
        _field(4).alias("_city"),
        number.alias("_number"),
        server.alias("_server"),
    )
    steps = ["_time", "_user_id", "_country", "_city", "_number", "_server"]
    codes = ["bad_time", "bad_user_id", "bad_country", "bad_city", "bad_number", "bad_server"]
    error = None
    for step, code in zip(steps, codes):
        error = F.when(F.col(step).isNull(), F.lit(code)) if error is None else error.when(F.col(step).isNull(), F.lit(code))
    df = df.withColumn("error", error)
    out = []
    ok = F.lit(True)
    for step in steps:
        ok = ok & F.col(step).isNotNull()
        out.append(F.when(ok, F.col(step)).alias(step[1:]))
    return df.select(*lines.columns, *out, "error")


def parse_country_logs(records: DataFrame, keep: Sequence[str] = (), first: Sequence[str] = (),
                       tz: str = "UTC") -> DataFrame:
    """Lenient parse of the distinct records whose line contains 'country'."""
    lines = distinct_lines(records, lambda line: line.contains(F.lit(COUNTRY_FILTER)), keep=keep, first=first)
    return parse_country_lines(lines, tz=tz)


def good_country_rows(records: DataFrame, keep: Sequence[str] = (), first: Sequence[str] = ()) -> DataFrame:
    return parse_country_logs(records, keep, first).where(F.col("error").isNull())


def _strict(lines: DataFrame, columns: list[tuple[str, Column]], fail: bool, line_col: str) -> DataFrame:
    df = lines.withColumn("_fields", comma_fields(F.col(line_col)))
    df = df.select(*lines.columns, *[c.alias(name) for name, c in columns])
    ok = F.lit(True)
    for name, _ in columns:
        ok = ok & F.col(name).isNotNull()
    df = df.withColumn("_ok", ok)
    if fail:
        # The check sits in a filter so that it runs for every selected line
        # even when no parsed column is used downstream.
        df = df.where(
            F.when(
                ~F.col("_ok"),
                F.raise_error(F.concat(F.lit("line breaks the strict format: "), F.col(line_col))),
            ).otherwise(F.lit(True))
        )
    return df


def _country_columns(tz: str = "UTC") -> list[tuple[str, Column]]:
    return [
        ("time", exact_stamp(_field(0), tz)),
        ("user_id", _field(2)),
        ("country", _field(3)),
        ("city", _field(4)),
        ("number", parse_integer(java_trim(_field(5)), "bigint")),
        ("server", parse_integer(java_trim(_field(6)), "int")),
    ]


def _login_columns(tz: str = "UTC") -> list[tuple[str, Column]]:
    return [
        ("time", exact_stamp(_field(0), tz)),
        ("server", parse_integer(java_trim(_field(2)), "int")),
        ("user_id", parse_integer(java_trim(_field(3)), "int")),
        ("channel", parse_integer(java_trim(_field(4)), "int")),
        ("level", parse_integer(java_trim(_field(5)), "int")),
        ("vip", parse_integer(java_trim(_field(6)), "int")),
        ("mcc", _field(7)),
        ("ip", _field(8)),
    ]


COUNTRY_COLUMNS = ["time", "user_id", "country", "city", "number", "server"]
LOGIN_COLUMNS = ["time", "server", "user_id", "channel", "level", "vip", "mcc", "ip"]


def country_table(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Strict typed country table; the query fails on the first line that breaks a rule."""
    lines = distinct_lines(records, lambda line: line.contains(F.lit(COUNTRY_FILTER)))
    return _strict(lines, _country_columns(tz), True, "line").select(*COUNTRY_COLUMNS)


def login_lines(records: DataFrame, keep: Sequence[str] = (), first: Sequence[str] = ()) -> DataFrame:
    return distinct_lines(records, lambda line: line.contains(F.lit(LOGIN_FILTER)), keep=keep, first=first)


def login_table(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Strict typed login table; the query fails on the first line that breaks a rule."""
    return _strict(login_lines(records), _login_columns(tz), True, "line").select(*LOGIN_COLUMNS)


def checked_login_lines(lines: DataFrame, line_col: str = "line", tz: str = "UTC") -> DataFrame:
    """Strict login parse that keeps every line and flags it with ``_ok``."""
    return _strict(lines, _login_columns(tz), False, line_col)


def good_login_rows(records: DataFrame, keep: Sequence[str] = (), first: Sequence[str] = ()) -> DataFrame:
    """Login lines that pass every strict rule; the others are left out."""
    lines = login_lines(records, keep, first)
    return checked_login_lines(lines).where(F.col("_ok")).select(*KEY, *keep, *first, *LOGIN_COLUMNS)


def tokenize(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """One (token, '1') row per comma-separated field of every line."""
    if sep != ",":
        raise ValueError("only the comma separator is supported")
    return lines.select(F.explode(comma_fields(F.col(col))).alias("token"), F.lit("1").alias("one"))
