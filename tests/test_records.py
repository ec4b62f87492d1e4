"""Record validation, exactly-once records and duplicate lines on made-up rows."""

from logweave.operators.records import dedupe_records, duplicate_lines, record_status

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, batch_id bigint"


def _rows(spark, rows):
    return spark.createDataFrame([(None, v, t, p, o, None, b) for v, t, p, o, b in rows], SCHEMA)


def test_record_status_and_deliveries(spark):
    # Made-up records for the test, one per status, with repeats and a null copy.
    recs = _rows(spark, [
        (b"ok line", "part", 0, 1, 3), (b"ok line", "part", 0, 1, 4), (b"ok line", "part", 0, 1, 4),
        (None, "part", 0, 2, 3),
        (b"bad \xff bytes", "part", 0, 3, 3),
        (b"fine", "other", 0, 4, 3),
        (b" \t\r", "city", 0, 5, 3),
        (None, "city", 0, 6, 5), (b"kept", "city", 0, 6, 6),
    ])
    got = {r.offset: (r.status, r.deliveries, r.first_batch_id) for r in record_status(recs).collect()}
    assert got == {1: ("ok", 3, 3), 2: ("null_value", 1, 3), 3: ("bad_utf8", 1, 3), 4: ("unknown_topic", 1, 3),
                   5: ("blank", 1, 3), 6: ("ok", 2, 5)}
    once = {r.offset: (r.value, r.deliveries) for r in dedupe_records(recs).collect()}
    assert once[6] == (bytearray(b"kept"), 2) and once[1][1] == 3


def test_duplicate_lines_need_two_records(spark):
    recs = _rows(spark, [
        (b"same", "part", 0, 1, 0), (b"same", "part", 0, 1, 1),
        (b"twice", "part", 0, 2, 0), (b"twice", "city", 0, 9, 0), (b"twice", "city", 0, 10, 0),
        (b"", "part", 1, 3, 0), (b"", "part", 1, 4, 0),
        (None, "part", 1, 5, 0), (None, "part", 1, 6, 0),
    ])
    got = {r.line: (r.n_records, r.n_partitions) for r in duplicate_lines(recs).collect()}
    assert got == {"twice": (3, 2), "": (2, 1)}
