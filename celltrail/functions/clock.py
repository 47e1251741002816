"""Clock arithmetic on local wall-clock timestamps (TIMESTAMP_NTZ).

All time-of-day tests compare ``HHmmss`` as an integer and every bound is
exclusive at both ends, which is how the travel-mode rules are stated.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "+08:00"
STAMP_FORMAT = "yyyyMMddHHmmss"
# Largest epoch millisecond that still converts (9999-12-31 23:59:59.999 UTC).
_MAX_EPOCH_MS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(epoch_ms, tz: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds (UTC) to local wall-clock time truncated to the second.

    Pure NTZ arithmetic: the session time zone never enters.  Values that
    cannot be a timestamp give null instead of failing the job.
    """
    e = _col(epoch_ms)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    seconds = F.floor(e / 1000)
    zone = _zone(tz)
    if isinstance(zone, _dt.timezone):  # a fixed offset needs no look at the zone's rules
        local = F.timestamp_add("SECOND", seconds + int(zone.utcoffset(None).total_seconds()), epoch)
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", seconds, epoch))
    return F.when((e >= 0) & (e <= _MAX_EPOCH_MS), local)


def epoch_bounds_of_day(day: _dt.date, tz: str = DEFAULT_ZONE) -> tuple[int, int]:
    """Half-open epoch-millisecond range [start, end) of a local calendar day."""
    zone = _zone(tz)
    start = _dt.datetime.combine(day, _dt.time(0), tzinfo=zone)
    end = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(0), tzinfo=zone)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def _zone(tz: str) -> _dt.tzinfo:
    if tz and tz[0] in "+-" and ":" in tz:
        sign = 1 if tz[0] == "+" else -1
        hh, mm = tz[1:].split(":")
        return _dt.timezone(sign * _dt.timedelta(hours=int(hh), minutes=int(mm)))
    return ZoneInfo(tz)


def time_of_day(ts) -> Column:
    """``HHmmss`` of a timestamp as an integer, e.g. 07:05:09 -> 70509."""
    t = _col(ts)
    return F.hour(t) * 10000 + F.minute(t) * 100 + F.second(t)


def local_seconds(ts) -> Column:
    """Whole seconds between 1970-01-01 00:00:00 and ``ts``, both on the local clock."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), _col(ts))


def hour_slot(ts) -> Column:
    """Hour slot label ``hh-kk`` with kk = (hh + 1) mod 24: '00-01' ... '23-00'."""
    h = F.hour(_col(ts))
    return F.format_string("%02d-%02d", h, (h + 1) % 24)


def in_service_hours(ts) -> Column:
    """Transit runs strictly between 06:00:00 and 22:00:00."""
    t = _col(ts)
    h = F.hour(t)  # only the first hour needs the minute and second
    return (h >= 6) & (h < 22) & ((h > 6) | (F.minute(t) > 0) | (F.second(t) > 0))


def is_deep_night(ts) -> Column:
    """Deep night is strictly between 01:00:00 and 04:00:00."""
    tod = time_of_day(ts)
    return (tod > 10000) & (tod < 40000)


def place_type(ts) -> Column:
    """'workplace' strictly between 06:00:00 and 21:00:00, else 'residence'."""
    tod = time_of_day(ts)
    return F.when((tod > 60000) & (tod < 210000), F.lit("workplace")).otherwise(
        F.lit("residence")
    )


def parse_stamp(s) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` stamp; null when it is no valid time."""
    c = _col(s)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    # make_timestamp would roll a 60th second into the next minute; reject it.
    return F.when(c.rlike("^[0-9]{14}\\z") & (part(13, 2) < 60), made)


def format_stamp(ts) -> Column:
    """Timestamp to ``yyyyMMddHHmmss``."""
    return F.date_format(_col(ts), STAMP_FORMAT)
