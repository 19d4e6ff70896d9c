"""Display labels and fixed-decimal texts of the dashboard and its reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PEAK = "N/A"
DEFAULT_REPORT_TITLE = "Electricity consumption report"


def hour_label(hour: Column) -> Column:
    """``07:00`` for hour 7; null for a null hour."""
    return F.when(hour.isNotNull(), F.format_string("%02d:00", hour))


def iso_date(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def day_month(date: Column) -> Column:
    """``dd/MM`` label of the report's daily chart."""
    return F.date_format(date, "dd/MM")


def day_label(index: Column) -> Column:
    """``Day 3`` for the third date with data of a period."""
    return F.format_string("Day %d", index)


def period_label(start: Column, end: Column) -> Column:
    """``<start> to <end>``."""
    return F.concat(start, F.lit(" to "), end)


def fixed(value: Column, places: int) -> Column:
    """A number with exactly ``places`` decimals, a point and no thousands separator.

    The value is rounded half to even as a decimal first, so the text never depends
    on the binary representation of a double.
    """
    return F.bround(value.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")


def shortest(value: Column) -> Column:
    """A number in its shortest decimal form: ``1.1``, ``-12.5``, ``0``, ``10``."""
    text = value.cast("decimal(38,6)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def minute_stamp(ts: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` generation stamp of a report, from the text of a time without zone."""
    return F.regexp_replace(ts.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*$", r"$3/$2/$1 $4")
