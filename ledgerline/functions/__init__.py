"""Column expressions: payload parsing, event time, money and text tests.

Everything here returns a ``Column`` made of built-in Spark expressions,
so it stays inside whole-stage code generation and pushes down where
Catalyst allows.
"""

from ledgerline.functions.event_time import (
    EVENT_TIME_FORMAT,
    EVENT_TIME_REGEX,
    event_time,
    utc_date,
    utc_hour_start,
    utc_minute_start,
)
from ledgerline.functions.numeric import is_finite, round_money, seconds_between
from ledgerline.functions.offsets import named_partitions, offset_map
from ledgerline.functions.payload import (
    all_fields_null,
    decode_utf8,
    parse_payload,
    value_bytes,
)
from ledgerline.functions.text import has_digit, is_blank

__all__ = [
    "EVENT_TIME_FORMAT",
    "EVENT_TIME_REGEX",
    "all_fields_null",
    "decode_utf8",
    "event_time",
    "has_digit",
    "is_blank",
    "is_finite",
    "named_partitions",
    "offset_map",
    "parse_payload",
    "round_money",
    "seconds_between",
    "utc_date",
    "utc_hour_start",
    "utc_minute_start",
    "value_bytes",
]
