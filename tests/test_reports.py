"""Approximate reports within their stated bounds; exact ones against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.operators.reports import heavy_hitters
from logweave.plans import parsing
from logweave.specs import RECORD_SCHEMA
from tests import json_rules as ref
from tests.conftest import data_dir


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    values = ["hot"] * 3000 + ["warm"] * 120 + ["edge"] * 95 + [f"p{rng.randrange(5000)}" for _ in range(7000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "player_id string").repartition(5)
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    got = {r.player_id: r.n for r in heavy_hitters(df, "player_id", 0.01, 0.0005).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
    for v, est in got.items():
        assert exact[v] >= 0.009 * n
        assert abs(est - exact[v]) <= 0.001 * n


def _good_docs(folder):
    return {k: v for k, v in ref.expected_documents(folder).items() if v[2] is None}


def test_distinct_players_and_lag_quantiles(spark):
    folder = data_dir("sf0.01")
    docs = _good_docs(folder)
    exact = {}
    for (collection, t, p, o), (date, doc, _) in docs.items():
        server = doc.get("server")
        server = server if isinstance(server, int) and not isinstance(server, bool) and -2**31 <= server < 2**31 else None
        if "playerId" in doc:
            exact.setdefault((server, date.date()), set()).add(doc["playerId"])
        else:
            exact.setdefault((server, date.date()), set())
    got = {(r.server, r.day): r.players for r in parsing.approx_distinct_players(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, players in exact.items():
        assert abs(got[k] - len(players)) <= 0.05 * len(players)

    lags = {}
    ts = spark.read.parquet(f"{folder}/log_records.parquet").select("topic", "partition", "offset", "timestamp")
    stamp = {(r.topic, r.partition, r.offset): r.timestamp for r in ts.collect()}
    for (collection, t, p, o), (date, _, _) in docs.items():
        lags.setdefault(collection, []).append((stamp[(t, p, o)] - date.replace(tzinfo=None)).total_seconds())
    for r in parsing.arrival_lag_quantiles(spark, folder).collect():
        s = sorted(lags[r.collection])
        n = len(s)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, int((q - 0.01) * n)) - 1
            hi = min(n, -int(-(q + 0.01) * n)) - 1
            assert s[lo] - 1e-6 <= v <= s[hi] + 1e-6


def test_top_players_ranked(spark):
    folder = data_dir("sf0.01")
    counts = {}
    for (collection, t, p, o), (date, doc, _) in _good_docs(folder).items():
        if "playerId" in doc:
            counts[doc["playerId"]] = counts.get(doc["playerId"], 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.player_id, r.n_docs) for r in parsing.top_players_by_docs(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, pid, n) for i, (pid, n) in enumerate(want)]


def test_key_profile_counts(spark):
    folder = data_dir("sf0.01")
    counts = {}
    for (collection, t, p, o), (date, doc, _) in _good_docs(folder).items():
        for k in doc:
            counts[(collection, k)] = counts.get((collection, k), 0) + 1
    got = {(r.collection, r.key_name): r.n_docs for r in parsing.document_key_profile(spark, folder).collect()}
    assert got == counts
    types = {(r.collection, r.key_name): r.types for r in parsing.document_key_profile(spark, folder).collect()}
    assert types[("login", "playerId")] == ["string"]
    assert types[("login", "logDate")] == ["timestamp"]


def test_utf8_decoding_matches_python(spark):
    from logweave.functions.text import decode_utf8

    rng = random.Random(5)
    samples = [b"10\xc3(\xff00", b"a\xffb\xe2\x82", b"\xed\xa0\x80x", b"\xf4\x90\x80\x80", b"ok"]
    samples += [bytes(rng.choice([rng.randrange(256), 0xC3, 0xE2, 0x82, 0xF0, 0x9F]) for _ in range(rng.randrange(1, 10)))
                for _ in range(500)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, v binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8("v").alias("s")).collect()}
    assert all(got[i] == s.decode("utf-8", "replace") for i, s in enumerate(samples))


def test_batch_watermarks_across_chunks(spark):
    import datetime as dt

    from logweave.operators.reports import batch_watermarks

    t0 = dt.datetime(2026, 3, 2)
    rows = [(b, t0 + dt.timedelta(minutes=(b * 7) % 50)) for b in range(40)]
    df = spark.createDataFrame(rows, "batch_id bigint, time timestamp")
    want, top = {}, None
    for b, t in rows:
        want[b] = None if top is None else top - dt.timedelta(minutes=10)
        top = t if top is None else max(top, t)
    for chunk in (1, 3, 1024):
        got = {r.batch_id: r.watermark for r in batch_watermarks(df, chunk=chunk).collect()}
        assert got == want


def test_peak_counts_a_batch_in_each_hour(spark):
    from logweave.operators.reports import partition_throughput

    rows = [(b"x", "part", 0, o, dt.datetime(2026, 3, 2, o // 10), 0) for o in range(30)]
    got = partition_throughput(spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, batch_id long"))
    assert [r.max_batch_records for r in got.collect()] == [10, 10, 10]


def test_stamps_and_blanks_are_exact(spark):
    from logweave.functions.times import exact_stamp
    from logweave.operators.records import record_status

    stamps = spark.createDataFrame([("2026-03-02 10:00:00",), ("2026-03-02 10:00:00\r",), ("2026-03-02 10:00:00\n",)], "t string")
    assert [r[0] is not None for r in stamps.select(exact_stamp(F.col("t"))).collect()] == [True, False, False]
    rows = [(None, line, "part", 0, i, None, 0) for i, line in enumerate((b" \t\r", b"\n"))]
    got = {r.offset: r.status for r in record_status(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert got == {0: "blank", 1: "ok"}
