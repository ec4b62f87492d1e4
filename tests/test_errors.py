"""Errors with their stack traces equal those of a plain pass over each file."""

import re
from datetime import datetime

import pytest

from logweave.operators.errors import error_reports

SCHEMA = "file_path string, line_no long, value string"


def plain_pass(rows):
    out, path = [], None
    for file_path, line_no, value in sorted(rows):
        if file_path != path:
            path, time, last = file_path, None, None
        line = value.removesuffix("\r")
        if line.startswith(("\tat ", "\t... ", "Caused by: ")):
            if last is None:
                last = [path, line_no, time, None, None, []]
                out.append(last)
            last[5].append(line)
            continue
        try:
            time = datetime.strptime(re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", line)[0], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            pass
        runs = [r for r in re.findall(r"[A-Za-z0-9._$]+", line) if r.endswith(("Exception", "Error"))]
        last = [path, line_no, time, runs[0] if runs else None, line, []]
        out.append(last)
    return {
        (p, n, t, c, h, tuple(trace)) for p, n, t, c, h, trace in out if trace or " ERROR " in h
    }


def found(df):
    return {(r.file_path, r.line_no, r.error_time, r.error_class, r.heading, tuple(r.trace)) for r in df.collect()}


# Made-up lines of every kind that matters here.
LINES = [
    "\tat a.b.C(C.java:1)", "2026-03-02 10:00:00,1 INFO fine", "2026-03-02 10:00:01,1 ERROR [x] a.b.IOException: gone\r", "\tat a.b.C(C.java:2)",
    "\tat a.b.D\r", "Caused by: java.lang.Error: x", "\t... 3 more", "", "java.lang.OutOfMemoryError", "\tat x", "no time ERROR here",
    "2026-02-30 10:00:00 ERROR no such day", "FooExceptions ERROR  BarError. a$Error", "\tplain tab", "an ERROR", "2026-03-02 10:00:09 last", "\tat end",
]


@pytest.mark.parametrize("chunk_lines", [1, 3, 1 << 16])
def test_errors_of_files_in_chunks(spark, chunk_lines):
    rows = [("a", i + 1, v) for i, v in enumerate(LINES)] + [("b", 2 * i, v) for i, v in enumerate(reversed(LINES))]
    rows += [("c", i, "\tat only traces") for i in range(5)] + [("d", 7, "nothing")]
    want = plain_pass(rows)
    assert found(error_reports(spark.createDataFrame(rows, SCHEMA).repartition(4), chunk_lines)) == want and len(want) == 15


def test_errors_of_the_log_files(spark, tables):
    folder, _ = tables
    lines = spark.read.parquet(f"{folder}/log_lines.parquet").select("file_path", "line_no", "value")
    want = plain_pass([tuple(r) for r in lines.collect()])
    got = error_reports(lines, 100)
    assert found(got) == want and got.count() == len(want) > 0
