"""Time expressions that do not depend on the session time zone.

Inputs name their zone (UTC or an explicit offset), so parsing appends or reads
that zone instead of trusting ``spark.sql.session.timeZone``. Buckets are
computed on microseconds since the Unix epoch, which is how ``window()``
aligns them as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# These end in \z, since $ also matches before a line end.
# 'yyyy-MM-dd HH:mm:ss' written in UTC.
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# 'yyyy-MM-ddTHH:mm:ss[.fraction]Z'.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
# 'yyyy-MM-dd HH:mm:ss.SSS +hhmm' with an explicit offset.
OFFSET_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)? [+-]\d{4}\z"

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def parse_plain_utc(s: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC; null when the text has another shape or no such instant."""
    return F.when(s.rlike(PLAIN_UTC), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def parse_utc(s: Column) -> Column:
    """UTC time written 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss[.fraction]Z'; else null."""
    return F.when(s.rlike(PLAIN_UTC), F.concat(s, F.lit("Z")).try_cast("timestamp")).when(
        s.rlike(ISO_UTC), s.try_cast("timestamp")
    )


def parse_with_offset(s: Column) -> Column:
    """'2024-03-21 23:00:00.000 -0500' read at its offset, as an instant."""
    iso = F.regexp_replace(s, r"^(\S+ \S+) ([+-]\d{2})(\d{2})$", "$1$2:$3")
    return F.when(s.rlike(OFFSET_TIME), iso.try_cast("timestamp"))


def floor_time(ts: Column, micros: int) -> Column:
    """Start of the ``micros``-long bucket holding ``ts``, counted from the Unix epoch."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    return floor_time(ts, _MICROS["hour"])


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS["day"])).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
