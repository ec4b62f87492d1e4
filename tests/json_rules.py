"""A brute-force, row-at-a-time statement of the JSON document rules, for tests."""

from __future__ import annotations

import datetime as dt
import functools
import json
import re

import pyarrow.parquet as pq

STAMP = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})")
MIN_MS, MAX_MS = -62135596800000, 253402300799999
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def _last_wins(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def parse_object(payload: str):
    decoder = json.JSONDecoder(object_pairs_hook=_last_wins, parse_constant=_reject_constant)
    try:
        obj, _ = decoder.raw_decode(payload)
    except (ValueError, _Bad):
        return None
    return obj if isinstance(obj, dict) else None


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def time_outcome(v):
    if v is None:
        return "bad"
    if len(value_text(v)) <= 11:
        return "kept"
    if isinstance(v, int) and not isinstance(v, bool) and MIN_MS <= v <= MAX_MS:
        return "converted"
    return "bad"


def log_date(prefix: str):
    m = STAMP.match(prefix)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def document(line: str, marker: str):
    """(log_date, doc, error) of a line routed by ``marker``."""
    prefix, _, rest = line.partition(marker)
    payload = "{" + rest.split(marker, 1)[0]
    obj = parse_object(payload)
    date = log_date(prefix)
    if obj is None:
        return None, None, "bad_json"
    if any(k.lower().endswith("time") and time_outcome(v) == "bad" for k, v in obj.items()):
        return None, None, "bad_time_field"
    if "playerId" in obj and obj["playerId"] is None:
        return None, None, "bad_id"
    if date is None:
        return None, None, "bad_log_date"
    doc = {}
    for k, v in obj.items():
        if k.lower().endswith("time") and time_outcome(v) == "converted":
            v = EPOCH + dt.timedelta(milliseconds=v)
        elif k == "playerId":
            v = value_text(v)
        doc[k] = v
    doc["logDate"] = date
    return date, doc, None


def distinct_lines(folder: str):
    """{(topic, partition, offset): line} of the landed records, non-null copies preferred."""
    t = pq.read_table(f"{folder}/log_records.parquet", columns=["topic", "partition", "offset", "value"])
    out = {}
    for topic, part, off, value in zip(*(t.column(c).to_pylist() for c in ("topic", "partition", "offset", "value"))):
        key = (topic, part, off)
        if value is not None or key not in out:
            out[key] = None if value is None else value.decode("utf-8", "replace")
    return out


def routes(folder: str):
    t = pq.read_table(f"{folder}/log_routes.parquet").to_pylist()
    return [(r["filter_text"], r["collection"]) for r in t]


@functools.lru_cache(maxsize=4)
def expected_documents(folder: str):
    """{(collection, topic, partition, offset): (log_date, doc, error)}."""
    out = {}
    for key, line in distinct_lines(folder).items():
        if line is None:
            continue
        for marker, collection in routes(folder):
            if marker in line:
                out[(collection, *key)] = document(line, marker)
    return out
