"""Captures are judged by the entries active at their fetch time."""

import datetime as dt

from logweave.llm.url_filters import entry_intervals, filter_captures

CHANGES = "entry string, listed boolean, changed_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp, entry int"


def day(n):
    return dt.datetime(2026, 1, n)


def test_entries_active_at_fetch_time(spark):
    changes = [
        ("bad.example", True, day(5)), ("bad.example", False, day(10)), ("bad.example", True, day(20)), ("bad.example", True, day(20)),
        ("ok.example/ads/", True, day(1)), ("x.bad.example", True, day(8)), ("same.example", False, day(3)), ("same.example", True, day(3)),
        (None, True, day(1)), ("null.example", None, day(1)),
    ]
    rows = [
        (1, "http://bad.example/a", day(4), None), (2, "http://bad.example/a", day(5), None), (3, "HTTP://u@Www.BAD.example:80?x", day(9), "bad.example"),
        (4, "bad.example", day(10), None), (5, "http://bad.example", day(25), "bad.example"), (6, "http://ok.example/ads/1", day(2), "ok.example/ads/"),
        (7, "http://ok.example/adsense", day(2), None), (8, "http://notbad.example/", day(6), None), (9, "http://a.x.bad.example/", day(9), "x.bad.example"),
        (10, "http://same.example/", day(4), "same.example"), (11, None, day(4), None), (12, "http://bad.example/", None, None), (13, "", day(6), None),
        (None, "http://null.example/", day(6), None),
    ]
    want = {i: entry for i, _, _, entry in rows} | {2: "bad.example"}
    captures = spark.createDataFrame([(i, url, at, 0) for i, url, at, _ in rows], CAPTURES)
    got = filter_captures(captures, spark.createDataFrame(changes, CHANGES)).collect()
    assert {r.page_id: r.entry for r in got} == want
    assert all(r.blocked == (r.entry is not None) for r in got)


def test_paths_are_covered_by_whole_parts(spark):
    entries = ["g.example/a/b", "h.example/ad", "i.example/a/b/"]
    covered = {"g.example/a/b": 1, "g.example/a/b/c": 1, "g.example/a/bcd": 0, "g.example/a": 0, "h.example/ad": 1, "h.example/ad/x": 1, "h.example/ads": 0,
               "i.example/a/b/c": 1, "i.example/a/b": 0, "i.example/a/bc": 0}
    captures = spark.createDataFrame([(i, f"http://{url}", day(2), 0) for i, url in enumerate(covered)], CAPTURES)
    got = filter_captures(captures, spark.createDataFrame([(e, True, day(1)) for e in entries], CHANGES)).collect()
    assert {r.url.removeprefix("http://"): int(r.blocked) for r in got} == covered


def test_intervals_end_at_the_next_change(spark):
    changes = [("a.example", True, day(1)), ("a.example", True, day(2)), ("a.example", False, day(3))]
    got = entry_intervals(spark.createDataFrame(changes, CHANGES)).collect()
    assert sorted((r.valid_from, r.valid_to) for r in got) == [(day(1), day(2)), (day(2), day(3))]


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example", day(1), 0)], CAPTURES)
    none = spark.createDataFrame([], CHANGES)
    assert [r.blocked for r in filter_captures(captures, none).collect()] == [False]
    assert filter_captures(captures.limit(0), none).count() == 0
