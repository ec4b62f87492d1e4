"""Document reports against the brute-force statement of the JSON rules."""

import datetime as dt

import pytest

from logweave.plans import parsing
from tests import json_rules as ref
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _int32(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def good(folder):
    return {k: v for k, v in ref.expected_documents(folder).items() if v[2] is None}


def _payloads(folder):
    out = {}
    for key, line in ref.distinct_lines(folder).items():
        if line is None:
            continue
        for marker, collection in ref.routes(folder):
            if marker in line:
                rest = line.partition(marker)[2]
                out[(collection, *key)] = ref.parse_object("{" + rest.split(marker, 1)[0])
    return out


def test_time_fields_and_ids(spark, folder):
    payloads = _payloads(folder)
    want_t, want_id = {}, {}
    for k, obj in payloads.items():
        if obj is None:
            continue
        for field, v in obj.items():
            if field.lower().endswith("time"):
                outcome = ref.time_outcome(v)
                ts = ref.EPOCH + dt.timedelta(milliseconds=v) if outcome == "converted" else None
                want_t[(*k, field)] = (outcome, ts and _naive(ts))
        if "playerId" in obj:
            want_id[k] = ref.value_text(obj["playerId"])
    got_t = {(r.collection, r.topic, r.partition, r.offset, r.field): (r.outcome, r.ts)
             for r in parsing.coerce_time_fields(spark, folder).collect()}
    assert got_t == want_t
    got_id = {(r.collection, r.topic, r.partition, r.offset): r.player_id
              for r in parsing.stringify_ids(spark, folder).collect()}
    assert got_id == want_id
    nulls = {(r.collection, r.topic, r.partition, r.offset) for r in parsing.parse_payload(spark, folder).collect()
             if r.payload_json is None}
    assert nulls == {k for k, obj in payloads.items() if obj is None}


def test_player_counts(spark, folder, good):
    per_window, per_day, volume, online = {}, {}, {}, {}
    for (collection, t, p, o), (date, doc, _) in good.items():
        pid = doc.get("playerId")
        hour = _naive(date).replace(minute=0, second=0)
        v = volume.setdefault((collection, hour), [0, set()])
        v[0] += 1
        if pid is not None:
            v[1].add(pid)
        if collection == "login":
            start = _naive(date).replace(minute=date.minute // 10 * 10, second=0)
            w = per_window.setdefault((start, _int32(doc.get("server"))), [0, set()])
            w[0] += 1
            d = per_day.setdefault((date.date(), _int32(doc.get("server")), _int32(doc.get("level"))), [0, set()])
            d[0] += 1
            if pid is not None:
                w[1].add(pid)
                d[1].add(pid)
        elif pid is not None:
            x = online.setdefault((pid, date.date()), [0, 0, 0])
            x[0] += 1
            secs = doc.get("onlineTime")
            if isinstance(secs, int) and not isinstance(secs, bool):
                x[1] += secs
                x[2] += 1
    got = {(r.window_start, r.server): (r.logins, r.players)
           for r in parsing.distinct_players_per_window(spark, folder).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in per_window.items()}
    got = {(r.day, r.server, r.level): (r.logins, r.players)
           for r in parsing.json_login_daily_counts(spark, folder).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in per_day.items()}
    got = {(r.collection, r.hour): (r.n_docs, r.n_players) for r in parsing.route_volume_by_hour(spark, folder).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in volume.items()}
    got = {(r.player_id, r.day): (r.n_docs, r.online_seconds, r.n_with_time)
           for r in parsing.online_time_per_player_day(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in online.items()}


def test_parse_errors_cover_both_sources(spark, folder):
    docs = ref.expected_documents(folder)
    want = {(c, t, p, o): err for (c, t, p, o), (_, _, err) in docs.items() if err is not None}
    got = parsing.parse_errors(spark, folder).collect()
    json_rows = {(r.source, r.topic, r.partition, r.offset): r.error for r in got if r.source != "country"}
    assert json_rows == want
    country = {(r.topic, r.partition, r.offset): r.error for r in got if r.source == "country"}
    lenient = {(r.topic, r.partition, r.offset): r.error
               for r in parsing.parse_country_logs(spark, folder).collect() if r.error is not None}
    assert country == lenient
    summary = sum(r.n for r in parsing.parse_error_summary(spark, folder).collect())
    assert summary == len(got)


def test_reports_parse_each_line_once(spark, folder):
    def plan(query):
        return query(spark, folder)._jdf.queryExecution().executedPlan().toString()

    documents = plan(parsing.parse_json_logs).count("from_json")
    for report in (parsing.parse_errors, parsing.distinct_players_per_window, parsing.document_key_profile,
                   parsing.route_volume_by_hour, parsing.top_players_by_docs):
        assert plan(report).count("from_json") <= documents, report.__name__
    assert plan(parsing.parse_errors).count("FileScan") == 1


def test_quarantine_rate(spark, folder):
    docs = ref.expected_documents(folder)
    ts = spark.read.parquet(f"{folder}/log_records.parquet").select("topic", "partition", "offset", "timestamp")
    stamp = {(r.topic, r.partition, r.offset): r.timestamp for r in ts.collect()}
    want = {}
    for (collection, t, p, o), (_, _, err) in docs.items():
        hour = stamp[(t, p, o)].replace(minute=0, second=0, microsecond=0)
        w = want.setdefault((collection, hour), [0, 0])
        w[0] += 1
        w[1] += err is not None
    got = {(r.collection, r.hour): (r.n_routed, r.n_failed, r.failed_share)
           for r in parsing.quarantine_rate_by_hour(spark, folder).collect()}
    assert got == {k: (n, f, f / n) for k, (n, f) in want.items()}
