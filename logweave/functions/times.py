"""Column expressions for the date-time stamps in log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LEADING_STAMP = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"
_EXACT_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _in_zone(wall: Column, tz: str) -> Column:
    """A wall-clock time read in the UTC session, taken as local time in ``tz``."""
    return wall if tz == "UTC" else F.to_utc_timestamp(wall, tz)


def leading_stamp(text: Column, tz: str = "UTC") -> Column:
    """The 'yyyy-MM-dd HH:mm:ss' stamp that starts ``text``, to whole seconds.

    Anything after the stamp (milliseconds after a comma, a level, a thread) is
    ignored. Null when the text does not start with such a stamp or the stamp
    names an impossible date. The stamp is local time in ``tz``; the session
    runs in UTC (see :func:`logweave.config.prepare_session`).
    """
    stamp = F.regexp_extract(text, _LEADING_STAMP, 1)
    return F.when(stamp != F.lit(""), _in_zone(F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)), tz))


def exact_stamp(text: Column, tz: str = "UTC") -> Column:
    """Strict stamp: exactly 'yyyy-MM-dd HH:mm:ss', optionally '.fraction'.

    The fraction is kept (to microseconds). Null when the text has any other
    shape or names an impossible date. The stamp is local time in ``tz``.
    """
    return F.when(text.rlike(_EXACT_STAMP), _in_zone(text.try_cast("timestamp"), tz))
