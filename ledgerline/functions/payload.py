"""Turning message bytes and JSON text into the seven transaction fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import TRANSACTION_FIELDS, TRANSACTION_SCHEMA


def decode_utf8(value: Column | str, strict: bool = True) -> Column:
    """Binary message value as text.

    With ``strict`` a value that is not valid UTF-8 becomes NULL, so that
    it parses to nothing instead of to replacement characters; without
    it the bytes are cast as they are, as the raw landing stream does.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    if not strict:
        return text
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into a struct of the seven fields.

    Uses ``from_json`` in its default permissive mode: keys match
    case-sensitively, extra keys are ignored, a mistyped field is NULL,
    NaN and Infinity stay, and unreadable text yields all-NULL fields.

    A payload cut just after a key inside a nested object would keep the
    fields read before the cut. Text that does not end in a brace is
    therefore first read as a plain map, which is NULL for any cut object.
    """
    col = F.col(text) if isinstance(text, str) else text
    cut = ~col.endswith("}") & F.from_json(col, "map<string,string>").isNull()
    return F.from_json(F.when(~cut, col), TRANSACTION_SCHEMA)


def all_fields_null(prefix: str | None = None) -> Column:
    """True when every one of the seven fields is NULL."""
    cols = [F.col(f"{prefix}.{n}" if prefix else n) for n in TRANSACTION_FIELDS]
    cond = cols[0].isNull()
    for c in cols[1:]:
        cond = cond & c.isNull()
    return cond


def value_bytes(value: Column | str) -> Column:
    """Length of a binary value in bytes, NULL counting as 0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")
