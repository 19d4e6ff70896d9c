"""Validation and normalisation of raw device rows into the typed readings table.

A raw row is one delivered message. Redelivered messages repeat the whole row,
``msg_id`` included, so the readings table keeps one row per distinct ``msg_id``;
distinct messages for the same meter and slot all stay. Rows that cannot be read
go to a quarantine table with the first check they fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.functions.parsing import (
    parse_date,
    parse_kwh,
    reading_timestamp,
    slot_hour,
    value_is_missing,
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("slot", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("kwh", T.DecimalType(18, 6)),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
READINGS_COLUMNS = [field.name for field in READINGS_SCHEMA]

REJECTED_COLUMNS = ["msg_id", "reason", "meter_id", "reading_day", "hour_slot", "consumption_kwh", "received_at"]

# Quarantine reasons, in the order the checks run; a row gets the first it fails.
REASONS = ["no_meter", "bad_date", "bad_slot", "bad_value"]


def parse_raw(raw: DataFrame) -> DataFrame:
    """Add the parsed columns and the rejection ``reason`` (null for a readable row)."""
    value = F.col("consumption_kwh")
    fields = F.struct(
        parse_date(F.col("reading_day")).alias("reading_date"),
        slot_hour(F.col("hour_slot")).alias("hour"),
        parse_kwh(value).alias("kwh"),
    )
    # Inlined, so that a filter on the reason reads the parsed fields and doesn't parse every text again.
    parsed = raw.select("*", F.inline(F.array(fields)))
    reason = (
        F.when(F.col("meter_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("reading_date").isNull(), F.lit(REASONS[1]))
        .when(F.col("hour").isNull(), F.lit(REASONS[2]))
        .when(F.col("kwh").isNull() & ~value_is_missing(value), F.lit(REASONS[3]))
    )
    return parsed.withColumn("reason", reason)


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "msg_id",
        "meter_id",
        "reading_date",
        F.trim(F.col("hour_slot")).alias("slot"),
        "hour",
        reading_timestamp(F.col("reading_date"), F.col("hour")).alias("reading_ts"),
        F.col("kwh").cast("decimal(18,6)").alias("kwh"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def checked_rows(raw: DataFrame) -> DataFrame:
    """Readable rows with redelivered copies still present.

    Copies of a message are identical, so questions about distinct values, first
    or last dates, or the presence of a meter on a date can skip the per-message
    deduplication shuffle and read these rows directly.
    """
    return _typed(parse_raw(raw).where(F.col("reason").isNull()))


def load_readings(raw: DataFrame) -> DataFrame:
    """The readings table: one typed row per distinct readable ``msg_id``.

    Deduplication is an aggregate on ``msg_id`` with a map-side partial step, so a
    message delivered many times is collapsed before the shuffle.
    """
    return checked_rows(raw).dropDuplicates(["msg_id"])


def distinct_readings(
    raw: DataFrame, columns: Sequence[str] = READINGS_COLUMNS, near: Sequence[str] = (), parts: Sequence[int] = ()
) -> DataFrame:
    """Like :func:`load_readings`, for readers of all the named columns, ``msg_id`` among them.

    Copies are equal in every column, so whole rows are compared, which Spark does by hashing even with text
    columns. With ``near``, rows of equal values there go to one task, where an aggregate over them can follow. ``parts`` may hold the number of these tasks.
    """
    rows = checked_rows(raw).select(*columns)
    return (rows.repartition(*parts, *near) if near else rows).distinct()


def weekly_readings(raw: DataFrame, columns: Sequence[str] = READINGS_COLUMNS) -> DataFrame:
    """Like :func:`distinct_readings`, with all readings of one meter and week in one task.

    Written like this, they are mostly added up before they are shuffled again, however many tasks there are. A
    whole meter may hold a large share of all readings, so it isn't kept together.
    """
    rows = checked_rows(raw).select(*columns).withColumn("_week", F.trunc("reading_date", "week"))
    return rows.repartition("meter_id", "_week").distinct().drop("_week")


def rejected_readings(raw: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct unreadable ``msg_id``, values as received."""
    rejected = parse_raw(raw).where(F.col("reason").isNotNull())
    return rejected.select(*REJECTED_COLUMNS).dropDuplicates(["msg_id"])


def loaded_and_rejected_by_message(raw: DataFrame) -> DataFrame:
    """One row per distinct ``msg_id`` with its parsed fields, reason and copy count.

    Used by data-quality reports, which need both outcomes and the raw row count.
    """
    parsed = parse_raw(raw)
    return parsed.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("meter_id").alias("meter_id"),
        F.first("reading_date").alias("reading_date"),
        F.first("hour").alias("hour"),
        F.first("kwh").alias("kwh"),
        F.first("reason").alias("reason"),
    )
