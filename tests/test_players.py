"""Player, shipping and route-table reports against brute-force versions."""

import datetime as dt

import pytest

from logweave.operators.routing import check_route_tables, require_sound_routes
from logweave.specs import DEFAULT_ROUTES, Route
from tests import json_rules as ref
from tests.conftest import data_dir

UTC = dt.timezone.utc
SECOND = dt.timedelta(seconds=1)


def _int32(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(folder):
    """{collection: [(record key, log date, document)]} of the good documents with a player."""
    out = {"login": [], "online": []}
    for (collection, *key), (date, doc, error) in ref.expected_documents(folder).items():
        if error is None and doc.get("playerId") is not None:
            out[collection].append((tuple(key), _naive(date), doc))
    return out


def _spells(regex, text):
    """Whether ``regex`` is ``text`` with only its special characters escaped."""
    out, i = "", 0
    while i < len(regex):
        c = regex[i]
        if c == "\\":
            i += 1
            if i == len(regex) or not regex[i].isascii() or regex[i].isalnum():
                return False
        elif c in "^$.|?*+()[{":
            return False
        out += regex[i]
        i += 1
    return out == text


def test_splitters_that_are_no_plain_text(spark):
    cases = [("a{", "a\\{"), ("a{", "a{"), ("a\\", "a\\"), ("é", "\\é"), ("\n]", "\\\n]"), ("ad", "a\\d"), ("", ""),
             ("$1", "\\$1"), ("a b", "a\\ b"), ("(?:a", "\\(\\?:a")]
    frame = spark.createDataFrame([(i, 1, "r", t, x) for i, (t, x) in enumerate(cases)],
                                  "draft_id long, position long, route string, filter_text string, split_regex string")
    got = {r.draft_id: not r.splitter_differs for r in check_route_tables(frame).collect()}
    assert got == {i: _spells(x, t) for i, (t, x) in enumerate(cases)}


def test_a_faulty_route_table_is_refused(spark):
    require_sound_routes(spark, DEFAULT_ROUTES)
    with pytest.raises(ValueError, match="'trade' .row 3.: splitter_differs"):
        require_sound_routes(spark, [*DEFAULT_ROUTES, Route("trade", "-3-{", "-3-{", "trade")])
