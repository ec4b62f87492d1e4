"""Routes, field lists, schemas and fixed values of the log formats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Route:
    """A JSON log route: lines containing ``filter_text`` go to ``collection``.

    ``filter_text`` is matched literally and case-sensitively anywhere in the
    line; ``split_regex`` is the regular expression that cuts the line into the
    text before the marker and the payload after it.
    """

    route: str
    filter_text: str
    split_regex: str
    collection: str


# The two shipped routes: login documents and online (heartbeat) documents.
DEFAULT_ROUTES = (
    Route("login", "-1-{", "-1-\\{", "login"),
    Route("online", "-2-{", "-2-\\{", "online"),
)

# Topics the ingest jobs read.
TOPICS = ("part", "city")

# Consumer group of the live ingest job.
LIVE_GROUP = "gamelog-etl"

# Text that selects country lines, and the text that selects login lines.
COUNTRY_FILTER = "country"
LOGIN_FILTER = ",login,"

# Country lines as a route of their own, for reports over all parsers.
COUNTRY_ROUTE = Route("country", COUNTRY_FILTER, COUNTRY_FILTER, "country")

# Junk lines the shippers emit on their own: exactly these values are dropped.
SENTINELS = ("(null", ")")

# Error codes of the JSON document parser, in the order they are reported.
JSON_ERRORS = ("bad_json", "bad_time_field", "bad_id", "bad_log_date")

# Error codes of the lenient country parser, one per field in parse order.
COUNTRY_ERRORS = ("bad_time", "bad_user_id", "bad_country", "bad_city", "bad_number", "bad_server")

# A time field holds epoch milliseconds only when its text is longer than this.
TIME_TEXT_MIN_LEN = 11

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Records per partition that one micro-batch may read: 5,000 records/s for 5 s.
MAX_RECORDS_PER_PARTITION = 25_000

# Micro-batch interval of the live jobs.
TRIGGER_INTERVAL = "5 seconds"

# How late a line may be before the streaming rollups drop it.
WATERMARK_DELAY = "10 minutes"

# Stored form of a topic record, as Spark's Kafka source gives it, plus the
# micro-batch that read it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

RECORD_KEY = ("topic", "partition", "offset")

ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("filter_text", T.StringType()),
        T.StructField("split_regex", T.StringType()),
        T.StructField("collection", T.StringType()),
    ]
)
