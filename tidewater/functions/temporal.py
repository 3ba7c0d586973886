"""Time expressions that do not depend on the session time zone.

Spark formats instants in the session zone. These helpers go through epoch
microseconds instead, so a report says the same thing whatever the session
zone is.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_from_micros(micros: Column) -> Column:
    """Zone-less wall-clock timestamp that is ``micros`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def ntz_from_millis(millis: Column) -> Column:
    """Zone-less wall-clock timestamp that is ``millis`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def utc_wall_clock(ts: Column, offset_seconds: int = 0) -> Column:
    """The UTC (or fixed-offset) wall clock of an instant, as TIMESTAMP_NTZ."""
    micros = F.unix_micros(ts)
    if offset_seconds:
        micros = micros + F.lit(offset_seconds * 1_000_000)
    return ntz_from_micros(micros)


def wall_clock_in_zone(ts: Column, zone: str) -> Column:
    """The wall clock of the time zone ``zone`` at an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def instant_of_wall_clock(ntz: Column, zone: str) -> Column:
    """The instant at which a clock in ``zone`` showed ``ntz``, by the zone's historical rules.

    A time that occurred twice gives the earlier instant; one that a clock change
    skipped moves forward by the length of the gap.
    """
    seconds = F.date_part(F.lit("SECOND"), ntz)
    return F.make_timestamp_ltz(F.year(ntz), F.month(ntz), F.day(ntz), F.hour(ntz), F.minute(ntz), seconds, F.lit(zone))


def format_wall_clock(ntz: Column, pattern: str) -> Column:
    """Format a zone-less timestamp with ``pattern``.

    ``date_format`` places it in the session zone first, where an hour may be
    missing. So dates are formatted as such, and times on a day without a clock change.
    The usual pattern is that of Spark's own text form, which is several times cheaper.
    """
    if pattern == PLAIN_PATTERN:
        return F.substring_index(ntz.cast("string"), ".", 1)
    seconds = F.date_part(F.lit("SECOND"), ntz)
    clock = F.make_timestamp_ntz(F.lit(2000), F.lit(1), F.lit(1), F.hour(ntz), F.minute(ntz), seconds)
    fields = re.finditer(r"'(?:[^']|'')*'|([A-Za-z])\1*|[^A-Za-z']+", pattern)
    parts = groupby(fields, key=lambda field: (field[1] or "y") in "aBhHkKmsSnNA")
    return F.concat(*[F.date_format(clock if timed else ntz.cast("date"), "".join(f[0] for f in part)) for timed, part in parts])


def format_utc(ts: Column, pattern: str, offset_seconds: int = 0) -> Column:
    """Format an instant with ``pattern`` in UTC, or at a fixed offset from it."""
    return format_wall_clock(utc_wall_clock(ts, offset_seconds), pattern)


def instant_from_millis(millis: Column) -> Column:
    """Instant ``millis`` after the epoch; null when outside the timestamp range."""
    in_range = millis.between(F.lit(-62135596800000), F.lit(253402300799999))
    return F.when(in_range, F.timestamp_millis(millis))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_instant(ts: Column, unit_micros: int) -> Column:
    """Start of the epoch-aligned interval of ``unit_micros`` holding the instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))
