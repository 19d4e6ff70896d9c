"""Strict parsers for the text columns of a device export and of request parameters.

Devices export dates, hour slots and values as text. Each parser returns null for
text it cannot read instead of raising, so a bad row can be quarantined with a
reason rather than failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with hyphens: four-digit year, one- or two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# An hour slot starts with an hour from 0 to 23 of one or two digits, a colon and two
# minute digits; the minutes and the slot's end are ignored.
SLOT_SHAPE = r"^([01]?[0-9]|2[0-3]):[0-9]{2}"
# A plain decimal that the type below holds exactly: optional minus, at most 12 digits
# besides leading zeros, optional point followed by at most six besides trailing zeros.
VALUE_SHAPE = r"^-?0*[0-9]{1,12}(\.[0-9]{1,6}0*)?$"
# Value texts that stand for "no value" (compared in lower case, after trimming).
MISSING_VALUE_WORDS = ["", "nan", "na"]

KWH_TYPE = "decimal(18,6)"


def blank(text: Column) -> Column:
    """True when the text is null or empty after trimming spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_date(text: Column) -> Column:
    """Parse a trimmed ``yyyy-M-d`` text to a date; null unless it names a real date.

    The shape check admits only year-month-day digits with hyphens, which Spark's
    own string-to-date cast reads with one- or two-digit months and days; the cast
    is several times cheaper per row than a pattern-driven parser, and its
    ``try_`` form returns null for dates such as February 30.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DATE_SHAPE), trimmed.try_cast("date"))


def slot_hour(slot: Column) -> Column:
    """Start hour of an hour slot such as ``07:00-08:00``; null unless 0 to 23."""
    return F.regexp_extract(F.trim(slot), SLOT_SHAPE, 1).try_cast("int")


def value_is_missing(text: Column) -> Column:
    """True when a value text stands for an absent reading (null, blank, NaN, NA)."""
    return text.isNull() | F.lower(F.trim(text)).isin(MISSING_VALUE_WORDS)


def parse_kwh(text: Column) -> Column:
    """Exact kWh value of a plain decimal text, as ``decimal(18,6)``; null otherwise."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(VALUE_SHAPE), trimmed.try_cast(KWH_TYPE))


def reading_timestamp(reading_date: Column, hour: Column) -> Column:
    """The reading's start time: its date at ``hour:00``, without a time zone."""
    return F.timestamp_add("HOUR", hour, reading_date.cast("timestamp_ntz"))
