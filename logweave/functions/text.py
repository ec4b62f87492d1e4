"""Column expressions for log text: decoding, trimming and field cutting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a Java-style trim removes: every code point up to and including
# the space (control characters, tab, carriage return, newline, space).
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0, 33))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(col).cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    return F.is_valid_utf8(_col(col).cast("string"))


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's trim does."""
    return F.trim(col, F.lit(JAVA_TRIM_CHARS))


def comma_fields(line: Column) -> Column:
    """Cut a line at every comma, dropping empty fields at the end.

    There is no quoting. A line made only of commas has no fields at all, while
    an empty line has one empty field; inner empty fields are kept.
    """
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def parse_integer(text: Column, type_name: str) -> Column:
    """Java-style integer parse of trimmed text: an optional sign and digits.

    Null when the text is not such a number or does not fit ``type_name``.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name))
