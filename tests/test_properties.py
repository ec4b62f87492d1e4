"""Properties over generated lines: comma cutting, lenient parsing, rendering and parsing back."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.functions.text import comma_fields
from logweave.operators.delimited import parse_country_lines

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(line: str) -> list[str]:
    """Java's String.split(",") with its default limit: trailing empty fields dropped."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts or line == "" else []


lines = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\r0-9:")), max_size=30), min_size=1, max_size=40)


@SETTINGS
@given(lines)
def test_comma_fields_follow_java_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", comma_fields(df.line).alias("f")).collect()}
    for i, v in enumerate(values):
        want = java_split(v) if v != "" else [""]
        assert got[i] == want, (v, got[i], want)


# Made-up country lines built from generated fields, some well formed and some not.
fields = st.tuples(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.text(alphabet="uxyz0123 ", max_size=6),
    st.text(alphabet="ABCN ", max_size=4),
    st.text(alphabet="Tcityé ", max_size=6),
    st.one_of(st.integers(-2**63, 2**63 - 1).map(str), st.sampled_from(["NaN", "", " 5 ", "1e3"])),
    st.one_of(st.integers(-2**31, 2**31 - 1).map(str), st.sampled_from(["3000000000", "x", ""])),
)


def lenient(line: str):
    """The lenient country rules, one field at a time, for comparison."""
    f = java_split(line) if line != "" else [""]
    get = lambda k: f[k] if k < len(f) else None
    out = {"time": None, "user_id": None, "country": None, "city": None, "number": None, "server": None}
    m = re.match(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", get(0) or "")
    try:
        out["time"] = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S") if m else None
    except ValueError:
        out["time"] = None
    if out["time"] is None:
        return out, "bad_time"
    for name, k, code in (("user_id", 2, "bad_user_id"), ("country", 3, "bad_country"), ("city", 4, "bad_city")):
        if get(k) is None:
            return out, code
        out[name] = get(k)
    for name, k, code, bits in (("number", 5, "bad_number", 63), ("server", 6, "bad_server", 31)):
        text = (get(k) or "").strip("".join(chr(c) for c in range(33)))
        if get(k) is None or not re.fullmatch(r"[+-]?[0-9]+", text) or not -2**bits <= int(text) < 2**bits:
            return out, code
        out[name] = int(text)
    return out, None


@SETTINGS
@given(st.lists(fields, min_size=1, max_size=30))
def test_rendered_country_lines_parse_back(spark, rows):
    rendered = [f"{t:%Y-%m-%d %H:%M:%S},country,{u},{c},{ci},{n},{s}" for t, u, c, ci, n, s in rows]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rendered)], "i int, line string")
    got = {r.i: r for r in parse_country_lines(df).collect()}
    for i, line in enumerate(rendered):
        want, error = lenient(line)
        r = got[i]
        assert r.error == error, line
        assert {k: r[k] for k in want} == want, line


@SETTINGS
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_lenient_parse_never_raises(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    rows = parse_country_lines(df).collect()
    assert len(rows) == len(values)
    assert all(r.error is None or r.error.startswith("bad_") for r in rows)
