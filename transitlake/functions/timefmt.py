"""Time parsing and zone conversion that does not depend on the session zone.

Instants (``timestamp``) become wall times (``timestamp_ntz``) in an explicit zone by way of
their microseconds since 1970, so no clock change of the session zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"

#: A date, a time and a zone, as services write instants.
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.]\d{1,9})?)?(Z|[+-]\d\d:?\d\d)\z"
#: A minute stamp that is not part of a longer number.
STAMP = r"(?<!\d)(\d{8}_\d{4})(?!\d)"


def instant_to_wall(ts: Column, zone: str) -> Column:
    """Wall time in ``zone`` of an instant, as timestamp_ntz."""
    micros = F.unix_micros(ts)
    second = F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + second)


def wall_seconds(wall: Column) -> Column:
    """Seconds between 1970 and a wall time, as if it were UTC; no clock change of any zone counts."""
    since = wall - F.lit("1970-01-01").cast("timestamp_ntz")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    total = F.lit(0.0)
    for part, seconds in parts.items():
        total = total + F.extract(F.lit(part), since).cast("double") * seconds
    return total


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant such as ``2024-11-01T02:59:15Z``; null without date, time or zone."""
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))


def parse_stamp(stamp: Column) -> Column:
    """Wall time of a ``YYYYMMDD_HHMM`` stamp; null unless it names a real minute."""
    digits = F.regexp_replace(stamp, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:00")
    return F.when(stamp != "", digits.try_cast("timestamp_ntz"))


def hhmm_to_hhmmss(text: Column) -> Column:
    """``HH:mm`` as ``HH:mm:ss``; null unless a real time of day in that form."""
    return F.when(text.rlike(r"^([01]\d|2[0-3]):[0-5]\d\z"), F.concat(text, F.lit(":00")))


def stamp_in_name(name: Column) -> Column:
    """The ``YYYYMMDD_HHMM`` stamp inside a file name, as local wall time."""
    return parse_stamp(F.regexp_extract(name, STAMP, 1))
