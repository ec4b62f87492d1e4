"""JSON documents against a brute-force Python statement of the same rules."""

import datetime as dt
from decimal import Decimal

import pytest

from logweave.operators.documents import parse_json_logs
from logweave.operators.routing import routes_frame, load_routes
from logweave.plans import parsing
from tests import json_rules as ref
from tests.conftest import data_dir


def _plain(v):
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, scale):
    folder = data_dir(scale)
    want = ref.expected_documents(folder)
    rows = parsing.parse_json_logs(spark, folder).collect()
    got = {}
    for r in rows:
        doc = None if r.doc is None else _plain(r.doc.toPython())
        date = None if r.log_date is None else r.log_date.replace(tzinfo=dt.timezone.utc)
        got[(r.collection, r.topic, r.partition, r.offset)] = (date, doc, r.error)
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != (want[k][0], _plain(want[k][1]), want[k][2])]
    assert not diffs, diffs[:3]


# Made-up lines for the test, one per rule: stamps, markers, time keys, ids.
TS = "2018-03-16 18:35:00"
EDGE_LINES = [
    f'{TS},123 -1-{{"playerId":42}}',
    f'{TS} INFO -1-{{"a":1}}',
    f'{TS},1 -1-{{"LOGINTIME":1521225300123}}',
    f'{TS},1 -1-{{"time":99999999999}}',
    f'{TS},1 -1-{{"time":100000000000}}',
    f'{TS},1 -1-{{"timestamp":1521225300123,"PlayerId":1}}',
    f'{TS},1 -1-{{"o":{{"time":1521225300123}},"n":null}}',
    f'{TS},1 -1-{{"logDate":"x"}}',
    f'{TS},1 -1-{{"a":1,"a":2}}',
    f'{TS},1 -1-{{"loginTime":"{TS}"}}',
    f'{TS},1 -1-{{"loginTime":null}}',
    f'{TS},1 -1-{{"time":1521225300123456789}}',
    f'{TS},1 -1-{{"playerId":null}}',
    f'{TS},1 -1-{{"playerId":',
    f'{TS},1 -1-{{"m":"x-1-{{y"}}',
    f'{TS},1 -1-{{a:1}}',
    f"{TS},1 -1-{{'a':1}}",
    f'{TS},1 -1-{{"a":1}} tail',
    'garbage -2-{"playerId":1}',
    f'{TS},1 -1-{{"m":"-2-{{"}}',
    f'{TS},1 -1-{{"playerId":9007199254740993,"flag":true,"bag":[1,2,3]}}',
    f'{TS},1 -1-{{"playerId":"007"}}',
    "2018-02-30 10:00:00,1 -1-{}",
    "2018-03-16T18:35:00Z -1-{}",
    f"{TS},1 -1-",
    "",
    "no marker here",
]


def test_edge_lines(spark):
    routes = load_routes(routes_frame(spark))
    records = spark.createDataFrame(
        [("part", 0, i, line.encode()) for i, line in enumerate(EDGE_LINES)] + [("part", 0, 999, None)],
        "topic string, partition int, offset bigint, value binary",
    )
    got = {(r.collection, r.offset): r for r in parse_json_logs(records, routes).collect()}
    for i, line in enumerate(EDGE_LINES):
        for marker, collection in (("-1-{", "login"), ("-2-{", "online")):
            key = (collection, i)
            if marker not in line:
                assert key not in got
                continue
            date, doc, error = ref.document(line, marker)
            r = got[key]
            assert r.error == error, (line, r.error, error)
            if error is None:
                assert _plain(r.doc.toPython()) == _plain(doc), line
    assert not any(k[1] == 999 for k in got)
    codes = {i: got[("login", i)].error for i in range(len(EDGE_LINES)) if ("login", i) in got}
    assert codes[9] == "bad_time_field" and codes[12] == "bad_id" and codes[13] == "bad_json"
    assert codes[15] == "bad_json" and codes[16] == "bad_json" and codes[17] is None
    assert got[("online", 18)].error == "bad_log_date"
    assert got[("online", 19)].error == "bad_json" and codes[19] is None
    assert _plain(got[("login", 20)].doc.toPython())["playerId"] == "9007199254740993"


def test_player_ids_keep_their_digits(spark):
    from logweave.operators.documents import player_ids, with_payload_json

    long_id = "123456789012345678901234567890123456789012"
    rows = [(i, f'{{"playerId":{text}}}') for i, text in enumerate(("1", "1.0", "1.25", long_id, '"1.0"'))]
    parsed = with_payload_json(spark.createDataFrame(rows, "n int, payload string"))
    assert {r.n: r.player_id for r in player_ids(parsed, ["n"]).collect()} == {0: "1", 1: "1.0", 2: "1.25", 3: long_id, 4: "1.0"}


def test_player_ids_that_are_no_text_stay_as_written(spark):
    from logweave.operators.documents import player_ids, with_payload_json

    ids = ["1e2", "1.50", "-0.0", '{"a": 1.0}', '[1.0 , {"b":"]}\\"", "c":[2E3]}]', "true", "[]", "{ }"]
    # Other values of that name lie deeper, before and after, and a repeated key keeps its last value.
    rows = [(i, f'{{"x":{{"playerId":7.0}},"playerId":3.5,"playerId": {text},"y":[{{"playerId":8.0}}]}} tail') for i, text in enumerate(ids)]
    parsed = with_payload_json(spark.createDataFrame(rows, "n int, payload string"))
    assert [r.player_id for r in player_ids(parsed, ["n"]).orderBy("n").collect()] == ids
