"""Column expressions for schemaless JSON payloads held as variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.specs import MAX_EPOCH_MS, MIN_EPOCH_MS, TIME_TEXT_MIN_LEN

# Standard JSON only: keys and strings in double quotes, no NaN, no leading
# zeros, no raw control characters. Text after the first complete object is
# ignored by the parser.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

PLAYER_ID_KEY = "playerId"
LOG_DATE_KEY = "logDate"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_json_value(payload: Column) -> Column:
    """Parse text as one JSON value into a variant, or null when it is not one.

    Value types, nesting and integers beyond 2^53 are kept exactly; a repeated
    key keeps its last value (the session must allow duplicate keys).
    """
    return F.from_json(payload, "variant", STRICT_JSON_OPTIONS)


def if_object(v: Column) -> Column:
    """A variant that is an object, else null."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def as_entries(obj: Column) -> Column:
    """A variant object as ``map<string, variant>`` of its top-level keys."""
    return obj.try_cast("map<string,variant>")


def value_text(v: Column) -> Column:
    """The text of a JSON value: a string's content, else its JSON text.

    A number gives its exact digits; JSON null gives null.
    """
    return (
        F.when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def _written_value(depth: int = 6) -> str:
    """A pattern for a JSON number, array or object as it is written, up to some depth of nesting."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    nested = r"(?!)"
    for _ in range(depth):
        nested = rf'[\[{{](?:[^\[\]{{}}"]++|{string}|{nested})*+[\]}}]'
    return rf"-?[0-9][0-9.eE+-]*+|{nested}"


_WRITTEN_ID = rf'"{PLAYER_ID_KEY}"\s*+:\s*+({_written_value()})'


def id_text(v: Column, payload: Column) -> Column:
    """The text of a playerId value ``v`` of ``payload``: a string's content, or the value as it is written.

    A variant writes ``1e2`` or ``{"a": 1.0}`` in its own way and drops the last digits of a very long
    integer. Such values are therefore looked up in the payload: the last one there that parses to ``v``.
    """
    kind = F.schema_of_variant(v)
    written = F.regexp_extract_all(payload, F.lit(_WRITTEN_ID), F.lit(1))
    same = F.filter(written, lambda text: F.to_json(F.try_parse_json(text)) == F.to_json(v))
    plain = kind.isin("STRING", "VOID", "BOOLEAN", *_INTEGER_TYPES)
    return F.when(plain, value_text(v)).otherwise(F.coalesce(F.try_element_at(same, F.lit(-1)), value_text(v)))


def is_time_key(key: Column) -> Column:
    """Keys ending in 'time' in any case: loginTime, LOGOUTTIME, time."""
    return F.lower(key).endswith(F.lit("time"))


def time_outcome(v: Column) -> Column:
    """What happens to the value of a time key: 'kept', 'converted' or 'bad'.

    Text of at most eleven characters (durations, epoch seconds) is kept. A
    longer value must be a JSON integer of epoch milliseconds within years 1
    to 9999 and is converted; anything else, and JSON null, is bad.
    """
    millis = F.try_variant_get(v, "$", "bigint")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("bad"))
        .when(F.length(value_text(v)) <= F.lit(TIME_TEXT_MIN_LEN), F.lit("kept"))
        .when(
            F.schema_of_variant(v).isin(*_INTEGER_TYPES)
            & millis.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)),
            F.lit("converted"),
        )
        .otherwise(F.lit("bad"))
    )


def millis_timestamp(v: Column) -> Column:
    return F.timestamp_millis(F.try_variant_get(v, "$", "bigint"))


def normalize_entries(entries: Column, payload: Column) -> Column:
    """Convert epoch-millisecond time keys of ``payload`` to timestamps and its playerId to text."""

    def fix(k: Column, v: Column) -> Column:
        return (
            F.when(is_time_key(k) & (time_outcome(v) == F.lit("converted")), millis_timestamp(v).cast("variant"))
            .when(k == F.lit(PLAYER_ID_KEY), id_text(v, payload).cast("variant"))
            .otherwise(v)
        )

    return F.transform_values(entries, fix)


def has_bad_time_field(entries: Column) -> Column:
    return F.exists(
        F.map_entries(entries),
        lambda e: is_time_key(e["key"]) & (time_outcome(e["value"]) == F.lit("bad")),
    )


def player_id_is_null(entries: Column) -> Column:
    pid = F.try_element_at(entries, F.lit(PLAYER_ID_KEY))
    return F.coalesce(F.is_variant_null(pid), F.lit(False))


def player_id_text(entries: Column, payload: Column) -> Column:
    """playerId as text: a string's content or an integer's exact digits."""
    return id_text(F.try_element_at(entries, F.lit(PLAYER_ID_KEY)), payload)


def with_log_date(entries: Column, log_date: Column) -> Column:
    """Set the logDate key to ``log_date``, replacing any payload key of that name."""
    kept = F.map_filter(entries, lambda k, v: k != F.lit(LOG_DATE_KEY))
    return F.map_concat(kept, F.create_map(F.lit(LOG_DATE_KEY), log_date.cast("variant")))


def int32_field(doc: Column, key: str) -> Column:
    """A top-level value as INT when it is a JSON integer within 32 bits, else null."""
    v = F.try_variant_get(doc, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def type_name(v: Column) -> Column:
    """JSON type of a variant value: array, boolean, decimal, integer, null,
    object, string or timestamp."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(s == F.lit("STRING"), F.lit("string"))
        .when(s.isin(*_INTEGER_TYPES), F.lit("integer"))
        # A whole number that fits 64 bits is a decimal only if it was written with a fraction or exponent.
        .when(
            s.startswith("DECIMAL") & s.endswith(",0)") & F.try_variant_get(v, "$", "bigint").isNull(), F.lit("integer")
        )
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(s.startswith("TIMESTAMP") | (s == F.lit("DATE")), F.lit("timestamp"))
        .otherwise(F.lower(s))
    )
