"""Date and timestamp expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    unix_seconds,
    when,
    year,
)

_ISO_DATE = r"^\d{4}-\d\d-\d\d"
_ISO_TIME = r"T\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 `text` as a timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    with_offset = (
        when(text.rlike(f"{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}$"), text)
        .when(text.rlike(f"{_ISO_DATE}{_ISO_TIME}$"), concat(text, lit("Z")))
        .when(text.rlike(f"{_ISO_DATE}$"), concat(text, lit("T00:00Z")))
    )
    with_seconds = regexp_replace(with_offset, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of `timestamp` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the year of `timestamp` in UTC."""
    return year(utc_date(timestamp))
