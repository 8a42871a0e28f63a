"""Parsing JSON text columns robustly.

Leaves are read as strings and cast afterwards, so a number sent as a JSON
string still counts and one bad field never blanks the whole record. A record
is valid only when the text parses as a JSON object (the corrupt-record column
stays empty).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"


def parse_object(text: Column, schema: str) -> Column:
    """Struct of the fields in ``schema`` plus ``_corrupt`` (non-null when malformed)."""
    return F.from_json(text, f"{schema}, {CORRUPT} string",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def as_double(text: Column) -> Column:
    """A JSON leaf read as text, as a double; NaN, non-numbers and null give null."""
    clean = F.regexp_replace(F.trim(text), '^"|"$', "")
    value = clean.try_cast("double")
    return F.when(~F.isnan(value), value)


def as_int(text: Column) -> Column:
    """A whole number (possibly sent as a string or with a zero fraction) as int."""
    d = as_double(text)
    return F.when(d == F.floor(d), d.try_cast("int"))


def as_bool(text: Column) -> Column:
    t = F.lower(F.regexp_replace(F.trim(text), '^"|"$', ""))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
