"""Readers for the raw tables: device exports, the meter registry and request logs.

Raw tables are read by column name and their device columns as text, exactly as
received. A missing source can read as an empty table of the right schema, so a
job scheduled before the first export lands produces empty, typed results.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw device rows as they land at the collector.
RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("reading_day", T.StringType()),
        T.StructField("hour_slot", T.StringType()),
        T.StructField("consumption_kwh", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

METERS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("meter_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]
)

VIEW_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("view", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

COMPARISON_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("start1", T.StringType()),
        T.StructField("end1", T.StringType()),
        T.StructField("start2", T.StringType()),
        T.StructField("end2", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

SCHEMAS = {
    "meter_readings": RAW_READINGS_SCHEMA,
    "meters": METERS_SCHEMA,
    "view_requests": VIEW_REQUESTS_SCHEMA,
    "comparison_requests": COMPARISON_REQUESTS_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}

# Header of the device's own CSV export and the raw column each header feeds.
DEVICE_CSV_HEADERS = {"data": "reading_day", "time": "hour_slot", "consumption/KWh": "consumption_kwh"}


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    Columns are matched by name, never by position, and extra columns are dropped.
    """
    return df.select([F.col(f"`{field.name}`").cast(field.dataType).alias(field.name) for field in schema])


def read_parquet_table(
    spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet table by column name; a missing path reads as empty when allowed."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if missing_ok and _is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
    return conform(df, schema)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one of the named raw tables from a folder holding ``<name>.parquet``."""
    return read_parquet_table(spark, table_path(tables_dir, name), SCHEMAS[name], missing_ok)


def read_raw_readings(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Raw device rows, device columns as text; a missing folder is an empty table."""
    return read_parquet_table(spark, path, RAW_READINGS_SCHEMA, missing_ok)


def read_device_csv(
    spark: SparkSession,
    paths: str | list[str],
    meter_id: int | None = None,
    missing_ok: bool = True,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read device CSV exports (``data,time,consumption/KWh``) as raw readings.

    Every column is read as text and found by its header, so reordered columns are
    read correctly; all files of one read must share one header order. The exports
    carry no meter or message id: ``meter_id`` names the meter, or files laid out in
    ``meter_id=<id>`` folders name it through the folder; each line gets a message
    id from its position in the read, so repeated lines all count, as they do in the
    export. Ids are unique within one read and differ between reads.

    To find the columns, Spark lists all files once more than to read them. With many
    files, give their ``header`` if it is known; a file with another one fails the read.
    """
    reader = spark.read
    if header is not None:
        reader = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in header]))
    try:
        df = (
            reader.option("header", True)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("mode", "PERMISSIVE")
            .csv(paths)
        )
    except AnalysisException as error:
        if missing_ok and _is_missing_path(error):
            return spark.createDataFrame([], RAW_READINGS_SCHEMA)
        raise
    missing = [header for header in DEVICE_CSV_HEADERS if header not in df.columns]
    if missing:
        raise ValueError(f"device export lacks the columns {missing}")
    if meter_id is not None:
        meter = F.lit(meter_id).cast("bigint")
    elif "meter_id" in df.columns:
        meter = F.col("meter_id").cast("bigint")
    else:
        meter = F.lit(None).cast("bigint")
    renamed = df.select(
        *[F.col(f"`{header}`").cast("string").alias(column) for header, column in DEVICE_CSV_HEADERS.items()],
        meter.alias("meter_id"),
    )
    return renamed.select(
        F.monotonically_increasing_id().alias("msg_id"),
        "meter_id",
        "reading_day",
        "hour_slot",
        "consumption_kwh",
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
