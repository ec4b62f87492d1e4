"""Sources and sinks: option maps, log files, text output and table replacement."""

import json
import os
import tempfile

from logweave.sinks.outputs import MongoSink, read_current, replace_table, write_text
from logweave.sources.files import read_log_files


def test_mongo_options_upsert_with_acknowledged_writes():
    opts = MongoSink("mongodb://db:27017", "spark").write_options("login")
    assert opts["collection"] == "login"
    assert opts["operationType"] == "replace" and opts["upsertDocument"] == "true"
    assert opts["idFieldList"] == "_id" and opts["writeConcern.w"] == "1"


def test_replace_table_switches_versions(spark):
    root = tempfile.mkdtemp(prefix="replace-")
    replace_table(spark.range(3), f"{root}/t", "1")
    assert read_current(spark, f"{root}/t").count() == 3
    replace_table(spark.range(5), f"{root}/t", "2")
    assert read_current(spark, f"{root}/t").count() == 5


def _write_files(root, files):
    for path, lines in files.items():
        full = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            for line in lines:
                f.write(line.encode() + b"\n")


def test_text_output_round_trip(spark):
    out = tempfile.mkdtemp(prefix="text-") + "/lines"
    lines = ["one", "", "two\r", "three"]
    write_text(spark.createDataFrame([(v,) for v in lines], "line string"), out)
    got = [r.value for r in spark.read.option("lineSep", "\n").text(out).collect()]
    assert sorted(got) == sorted(lines)
