"""Strict readers that turn one delivered text field into a typed value.

Each reader is a plain Spark expression, so it runs inside whole-stage code
generation and never leaves the JVM. A field that cannot be read gives NULL,
the way a permissive CSV read does; an empty field is NULL before it gets here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow import schemas

# An optional sign followed by ASCII digits; anything else (spaces, '6.0', 'n/a') is unreadable.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# 'yyyy-MM-dd'
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss'
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Read with an explicit UTC offset so the result does not depend on the session time zone.
_UTC_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def read_long(text: Column) -> Column:
    """Digits with an optional sign inside the BIGINT range; leading zeros allowed."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def read_boolean(text: Column) -> Column:
    """'true' or 'false' in any letter case; anything else is unreadable."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def read_timestamp(text: Column) -> Column:
    """A date (midnight) or a date and time separated by a space or 'T', as UTC."""
    date_part = F.substring(text, 1, 10)
    time_part = F.substring(text, 12, 8)
    return (
        F.when(
            text.rlike(_DATE_TEXT),
            F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00+00:00")), F.lit(_UTC_FORMAT)),
        ).when(
            text.rlike(_DATETIME_TEXT),
            F.try_to_timestamp(
                F.concat(date_part, F.lit(" "), time_part, F.lit("+00:00")), F.lit(_UTC_FORMAT)
            ),
        )
    )


_READERS = {
    schemas.LONG: read_long,
    schemas.BOOLEAN: read_boolean,
    schemas.TIMESTAMP: read_timestamp,
    schemas.STRING: lambda text: text,
}


def read_field(text: Column, kind: str) -> Column:
    """Read one text field as the given layout kind."""
    return _READERS[kind](text)
