"""The event-time rule and UTC calendar buckets.

A transaction's event time is its ``timestamp`` text when that text is a
valid date-time ``yyyy-MM-ddTHH:mm:ss``, optionally with a fraction of one
to six digits, followed by a zone ``Z``, ``+HH:MM`` or ``-HH:MM`` and
nothing else. Anything else (epoch numbers, other layouts, impossible
dates) has no event time. Buckets are computed from epoch microseconds so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an acceptable timestamp text: date, 'T', time, optional 1-6 digit
# fraction, then a Z or a +HH:MM / -HH:MM zone.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Spark datetime pattern that reads the same texts; the zone in the text
# fixes the instant, so the session time zone does not matter.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# The same rule as a DuckDB expression over a ``"timestamp"`` column, giving a
# naive UTC timestamp; the DuckDB statements beside the operators use it.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "THEN make_timestamp(epoch_us(try_cast(\"timestamp\" AS TIMESTAMPTZ))) END"
)

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 3600 * 1_000_000
_MICROS_PER_DAY = 86400 * 1_000_000


def event_time(text: Column | str) -> Column:
    """Event time as a TIMESTAMP, NULL when the text breaks the rule."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(
        col.rlike(EVENT_TIME_REGEX), F.try_to_timestamp(col, F.lit(EVENT_TIME_FORMAT))
    )


def _floor_micros(ts: Column, unit: int) -> Column:
    """Whole units since the epoch, in integer arithmetic so that far dates stay exact."""
    micros = F.unix_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_micros(col, _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(col, _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def utc_minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(col, _MICROS_PER_MINUTE) * F.lit(_MICROS_PER_MINUTE))
