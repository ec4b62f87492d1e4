"""Streaming jobs on small made-up streams: late lines, restarts, replays."""

import io
import os
import tempfile
import time
from contextlib import redirect_stdout

import pytest

from logweave.operators.documents import parse_json_logs
from logweave.specs import DEFAULT_ROUTES, RECORD_SCHEMA


def _write_batches(spark, root, batches):
    """One Parquet file per micro-batch, modification times in batch order."""
    base = time.time() - 3600
    for b, rows in enumerate(batches):
        path = os.path.join(root, f"batch_id={b}")
        spark.createDataFrame(rows, RECORD_SCHEMA.simpleString().replace(",batch_id:bigint", "")).coalesce(1) \
            .write.mode("overwrite").parquet(path)
        for name in os.listdir(path):
            if not name.startswith((".", "_")):
                os.utime(os.path.join(path, name), (base + b, base + b))


def _country(offset, hh_mm_ss, number=1):
    # Made-up country line for the test.
    line = f"2018-03-16 {hh_mm_ss},country,u1,C1,T1,{number},1"
    return (None, line.encode(), "part", 0, offset, None)


def _write_together(spark, path, batches):
    """All batches in one file, so that one micro-batch reads them; rows of later batches come first."""
    rows = [(*r, b) for b, batch in reversed(list(enumerate(batches))) for r in batch]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path)


def _json(offset, player):
    # Made-up login line for the test.
    line = f'2018-03-16 18:35:00,123 INFO [main] -1-{{"playerId":{player},"loginTime":1521225300123}}'
    return (None, line.encode(), "part", 0, offset, None)


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_parsing_plans_stay_in_the_jvm(spark):
    recs = spark.createDataFrame([(None, b"x -1-{}", "part", 0, 1, None, 0)], RECORD_SCHEMA)
    plan = _plan(parse_json_logs(recs, DEFAULT_ROUTES))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    # One shuffle: the de-duplication of records; routing and parsing are narrow.
    assert plan.count("Exchange (") == 1


def test_each_payload_is_parsed_once(spark):
    recs = spark.createDataFrame([(None, b"x -1-{}", "part", 0, 1, None, 0)], RECORD_SCHEMA)
    assert _plan(parse_json_logs(recs, DEFAULT_ROUTES)).count("from_json(") == 1
