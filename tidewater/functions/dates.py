"""Date and timestamp helpers with NULL instead of errors on untrusted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with one- or two-digit month and day
_LOOSE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# ISO-8601 date-time: 'T' or space, optional seconds and fraction, optional 'Z' or +hh:mm / -hh:mm
_ISO_DATETIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def safe_parse_date(text: Column) -> Column:
    """Text 'yyyy-M-d' naming a real calendar date -> DATE; anything else -> NULL, never an error."""
    return F.when(text.rlike(_LOOSE_DATE), F.try_to_date(text, "yyyy-M-d"))


def year_month_label(day: Column) -> Column:
    """DATE -> 'yyyy-MM', e.g. 2024-03-05 -> '2024-03'."""
    return F.date_format(day, "yyyy-MM")


def months_between_calendar(start: Column, end: Column) -> Column:
    """Calendar months from ``start`` to ``end``, ignoring days: (y2 - y1) * 12 + m2 - m1."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def epoch_nanos_to_date(nanos: Column) -> Column:
    """Epoch nanoseconds -> UTC DATE of the nearest second, halves away from zero.

    Integer arithmetic only: a double cannot hold nanosecond epochs exactly.
    """
    n = nanos.cast("long")
    billion = F.lit(1_000_000_000)
    whole = F.call_function("div", n, billion)
    rest = n % billion
    seconds = (
        F.when(rest >= 500_000_000, whole + 1).when(rest <= -500_000_000, whole - 1).otherwise(whole)
    ).cast("long")
    return F.to_date(F.timestamp_seconds(seconds))


def wall_clock_minute(text: Column) -> Column:
    """ISO-8601 timestamp text -> 'yyyy-MM-ddTHH:mm' of the date and time as written.

    A zone or offset is dropped, never applied; text that is not such a timestamp gives NULL.
    """
    day = F.regexp_extract(text, _ISO_DATETIME, 1)
    minute = F.regexp_extract(text, _ISO_DATETIME, 2)
    seconds = F.regexp_extract(text, _ISO_DATETIME, 3)
    local = F.concat(day, F.lit(" "), minute, F.when(seconds == "", F.lit(":00")).otherwise(F.substring(seconds, 1, 3)))
    parsed = F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = text.rlike(_ISO_DATETIME) & parsed.isNotNull()
    return F.when(ok, F.concat(day, F.lit("T"), minute))
