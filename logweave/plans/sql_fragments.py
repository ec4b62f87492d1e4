"""DuckDB SQL pieces shared by the SQL restatements that test the reports.

Each restatement computes a report straight from the tables with DuckDB's own
functions, so a report and its restatement share no code.
"""

# A valid UTF-8 sequence, written over the hexadecimal text of the bytes.
UTF8_VALID_HEX = (
    "[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
# The longest start of a valid sequence that is cut short: one U+FFFD each.
UTF8_CUT_HEX = (
    "E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?"
)


def decoded(col: str) -> str:
    """Bytes to text with each invalid sequence as U+FFFD."""
    token = f"{UTF8_VALID_HEX}|{UTF8_CUT_HEX}|[0-9A-F]{{2}}"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN try(decode({col})) IS NOT NULL THEN decode({col}) "
        f"ELSE array_to_string(list_transform(regexp_extract_all(hex({col}), '{token}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '(?:{UTF8_VALID_HEX})') THEN decode(unhex(t)) "
        f"ELSE '�' END), '') END)"
    )


def utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def fields(line: str) -> str:
    """Comma fields with the empty fields at the end dropped."""
    return (
        f"(CASE WHEN {line} <> '' AND rtrim({line}, ',') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({line}, ','), ',') END)"
    )


def jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int_of(x: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS {typ}) END)"


def lead_ts(x: str) -> str:
    return (
        f"try_strptime(regexp_extract({x}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})', 1), "
        f"'%Y-%m-%d %H:%M:%S')"
    )


def exact_ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
        f"THEN try_cast({x} AS TIMESTAMP) END)"
    )


def window_start(ts: str, seconds: int) -> str:
    return f"make_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


# Records with their decoded line.
REC = f"""rec AS (
  SELECT topic, "partition", "offset", {utc('"timestamp"')} AS ts, batch_id, key, value,
         {decoded('value')} AS line
  FROM log_records)"""

# One row per distinct record.
DREC = """drec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts, any_value(line) AS line, min(batch_id) AS first_batch_id,
         count(*) AS deliveries
  FROM rec GROUP BY topic, "partition", "offset")"""


def country_parsed(source: str, extra: str = "") -> str:
    """Lenient country parse of the lines of ``source`` holding 'country'."""
    f = fields("line")
    return f"""cf AS (SELECT *, {f} AS fl FROM {source} WHERE contains(line, 'country')),
cp AS (
  SELECT topic, "partition", "offset"{extra}, line,
         {lead_ts("coalesce(fl[1], '')")} AS t, fl[3] AS u, fl[4] AS co, fl[5] AS ci,
         {int_of(jtrim('fl[6]'), 'BIGINT')} AS n, {int_of(jtrim('fl[7]'), 'INTEGER')} AS s
  FROM cf),
country AS (
  SELECT topic, "partition", "offset"{extra}, line,
         t AS time,
         CASE WHEN t IS NOT NULL THEN u END AS user_id,
         CASE WHEN t IS NOT NULL AND u IS NOT NULL THEN co END AS country,
         CASE WHEN t IS NOT NULL AND u IS NOT NULL AND co IS NOT NULL THEN ci END AS city,
         CASE WHEN t IS NOT NULL AND u IS NOT NULL AND co IS NOT NULL AND ci IS NOT NULL THEN n END AS number,
         CASE WHEN t IS NOT NULL AND u IS NOT NULL AND co IS NOT NULL AND ci IS NOT NULL AND n IS NOT NULL
              THEN s END AS server,
         CASE WHEN t IS NULL THEN 'bad_time' WHEN u IS NULL THEN 'bad_user_id'
              WHEN co IS NULL THEN 'bad_country' WHEN ci IS NULL THEN 'bad_city'
              WHEN n IS NULL THEN 'bad_number' WHEN s IS NULL THEN 'bad_server' END AS error
  FROM cp)"""


def login_parsed(source: str, extra: str = "") -> str:
    """Strict login parse of the lines of ``source`` holding ',login,'; good_login keeps the good ones."""
    f = fields("line")
    return f"""lf AS (SELECT *, {f} AS fl FROM {source} WHERE contains(line, ',login,')),
login AS (
  SELECT topic, "partition", "offset"{extra}, line,
         {exact_ts('fl[1]')} AS time,
         {int_of(jtrim('fl[3]'), 'INTEGER')} AS server,
         {int_of(jtrim('fl[4]'), 'INTEGER')} AS user_id,
         {int_of(jtrim('fl[5]'), 'INTEGER')} AS channel,
         {int_of(jtrim('fl[6]'), 'INTEGER')} AS level,
         {int_of(jtrim('fl[7]'), 'INTEGER')} AS vip,
         fl[8] AS mcc, fl[9] AS ip
  FROM lf),
good_login AS (
  SELECT * FROM login
  WHERE time IS NOT NULL AND server IS NOT NULL AND user_id IS NOT NULL AND channel IS NOT NULL
    AND level IS NOT NULL AND vip IS NOT NULL AND mcc IS NOT NULL AND ip IS NOT NULL)"""
