"""Comma-separated country and login lines: lenient and strict rules."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from logweave.operators import delimited

TS = "2018-03-16 18:35:00"


def _records(spark, lines):
    return spark.createDataFrame(
        [("part", 0, i, None if line is None else line.encode()) for i, line in enumerate(lines)],
        "topic string, partition int, offset bigint, value binary",
    )


def _lenient(spark, lines):
    rows = delimited.parse_country_logs(_records(spark, lines)).collect()
    return {r.offset: r for r in rows}


# Made-up country lines for the test, one per rule.
COUNTRY = [
    f"{TS},country,u1,C1,T2, 5 , 3,extra",
    f"{TS},country,u1, C1,,5,3",
    f"{TS}.250,country,u1,C1,T2,5,3",
    f"{TS},country,u1,C1,T2,NaN,3",
    f"{TS},country,u1,C1,T2,5,3000000000",
    f"{TS},country,u1",
    "2018-03-16,country,u1,C1,T2,5,3",
    f"{TS},country,u1,C1,T2,5,",
    f"{TS},country,u1,C1,T2,\t7\r,+4",
    '2018-03-16 18:35:00,123 INFO -1-{"country":"CN"}',
    "2018-02-30 10:00:00,country,u1,C1,T2,5,3",
    "Country only, no match",
]


def test_lenient_country_parse(spark):
    got = _lenient(spark, COUNTRY)
    t = dt.datetime(2018, 3, 16, 18, 35)
    assert (got[0].time, got[0].user_id, got[0].country, got[0].city, got[0].number, got[0].server, got[0].error) == (
        t, "u1", "C1", "T2", 5, 3, None)
    assert (got[1].country, got[1].city, got[1].error) == (" C1", "", None)
    assert got[2].time == t and got[2].error is None
    assert (got[3].city, got[3].number, got[3].server, got[3].error) == ("T2", None, None, "bad_number")
    assert (got[4].number, got[4].server, got[4].error) == (5, None, "bad_server")
    assert (got[5].user_id, got[5].country, got[5].error) == ("u1", None, "bad_country")
    assert (got[6].time, got[6].user_id, got[6].error) == (None, None, "bad_time")
    assert got[7].error == "bad_server"
    assert (got[8].number, got[8].server, got[8].error) == (7, 4, None)
    assert (got[9].time is not None, got[9].error) == (True, "bad_user_id")
    assert got[10].error == "bad_time"
    assert 11 not in got


def test_strict_country_table_fails_on_a_bad_line(spark):
    good = delimited.country_table(_records(spark, COUNTRY[:3])).collect()
    assert [r.time for r in good if r.time.microsecond] == [dt.datetime(2018, 3, 16, 18, 35, 0, 250000)]
    with pytest.raises(PySparkException):
        delimited.country_table(_records(spark, COUNTRY)).collect()


# Made-up login lines for the test.
LOGIN_GOOD = [f"{TS},login,3,46,4,10,1,460,10.0.0.46", f"{TS},login,3,46,4,10,1,460,10.0.0.46", f"{TS}.5,login, 3 ,47,4,10,1,460,x"]
LOGIN_BAD = [f"{TS},login,3,46,4,10,1,460,", f"{TS},login,3,46,4,lv10,1,460,10.0.0.46"]


def test_tokenize_rules(spark):
    lines = spark.createDataFrame([("a,b,,c,,",), ("",), (",,,",), (" x ,\r",)], "value string")
    tokens = [r.token for r in delimited.tokenize(lines).collect()]
    assert sorted(tokens) == sorted(["a", "b", "", "c", "", " x ", "\r"])
    assert all(r.one == "1" for r in delimited.tokenize(lines).collect())


def test_stamps_in_another_zone(spark):
    recs = _records(spark, [f"{TS},country,u1,C1,T2,5,3"])
    row = delimited.parse_country_logs(recs, tz="Asia/Shanghai").first()
    assert row.time == dt.datetime(2018, 3, 16, 10, 35)
    assert delimited.country_table(recs, tz="Asia/Shanghai").first().time == dt.datetime(2018, 3, 16, 10, 35)
