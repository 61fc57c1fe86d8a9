"""Date and time expressions. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    regexp_extract,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

# 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Month names and date format used in Spanish bulletins, e.g. "4 de julio de 2025".
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
SPANISH_DATE_PATTERN = r"([0-9]{1,2}) de ([\p{L}\p{N}_]+) de ([0-9]{4})"

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return when(millis.between(0, MAX_EPOCH_MILLIS), timestamp_millis(millis))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def gap_exceeds(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Return true if ``end`` is strictly more than ``max_gap`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > max_gap // timedelta(microseconds=1)


def written_date(text: Column) -> Column:
    """Parse the yyyy-mm-dd prefix of an ISO timestamp, ignoring any offset; null if invalid."""
    return regexp_extract(text, ISO_DATE_PATTERN, 0).try_cast("date")


def spanish_date(text: Column) -> Column:
    """Parse the first "<day> de <month> de <year>" match as a date; null if missing or invalid."""
    day, month_name, year = (
        regexp_extract(text, SPANISH_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower(month_name), lit(",".join(SPANISH_MONTHS)))
    return written_date(format_string("%s-%02d-%s", year, month, lpad(day, 2, "0")))
