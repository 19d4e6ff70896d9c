"""Batch answers to the dashboard's logged requests: views, comparisons and reports.

Each request log holds raw, as-typed parameters. A validation step classifies
every request (keeping refused ones with their reason) and resolves its date
range; serving steps then answer all valid requests of a log in one Spark job.
Identical parameters under different request ids are answered separately.

Figures over a request's range come from per-meter running totals (see
:mod:`wattlens.operators.ranges`), so the cost of a request does not grow with
the length of its range. Series with a row per date meet the months of their range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.labels import (
    DEFAULT_REPORT_TITLE,
    day_month,
    hour_label,
    period_label,
)
from wattlens.functions.numeric import exact_ratio, round_even, with_intensity
from wattlens.functions.parsing import blank, parse_date
from wattlens.operators import comparison, consumption, ranges
from wattlens.operators.consumption import SUM_TYPE, headline_columns, peak_candidate
from wattlens.operators.periods import rows_in_periods

METER = ["meter_id"]
VIEWS = ["summary", "hours", "days", "range", "coverage"]
TOP_DAYS = 10


def _present(text: Column) -> Column:
    return ~blank(text)


def _bad_bound(text: Column) -> Column:
    """A bound that is present (not blank) but does not name a real date."""
    return _present(text) & parse_date(text).isNull()


# --- dashboard views ---------------------------------------------------------


def validate_view_requests(requests: DataFrame) -> DataFrame:
    """Classify each view request and resolve its range.

    ``status`` is the first failure of ``no_meter``, ``bad_view``, ``bad_date`` and
    ``missing_bound`` (a ``range`` view lacking a bound), else ``ok``. The range is
    set only for valid, non-coverage views with both bounds; a lone bound filters
    nothing, and reversed bounds stay valid and select nothing.
    """
    start, end = F.col("start_date"), F.col("end_date")
    status = (
        F.when(F.col("meter_id").isNull(), "no_meter")
        .when(~F.coalesce(F.col("view").isin(VIEWS), F.lit(False)), "bad_view")
        .when(_bad_bound(start) | _bad_bound(end), "bad_date")
        .when((F.col("view") == "range") & (blank(start) | blank(end)), "missing_bound")
        .otherwise("ok")
    )
    ranged = (status == "ok") & (F.col("view") != "coverage") & _present(start) & _present(end)
    return requests.select(
        "request_id",
        "meter_id",
        "view",
        status.alias("status"),
        F.when(ranged, parse_date(start)).alias("range_start"),
        F.when(ranged, parse_date(end)).alias("range_end"),
    )


def _valid(validated: DataFrame, views: list[str]) -> DataFrame:
    return validated.where((F.col("status") == "ok") & F.col("view").isin(views)).select(
        "request_id", "meter_id", F.col("range_start").alias("start_date"), F.col("range_end").alias("end_date")
    )


def _headline(request_ranges: DataFrame, rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Headline aggregates per request: total, days, readings and the best hour."""
    days = ranges.range_days(request_ranges, rollup, METER).select(
        *keys, F.col("days").alias("days"), F.col("readings").alias("readings"), F.col("sum").alias("total")
    )
    hours = ranges.range_hours(request_ranges.select(*keys, *METER, "start_date", "end_date"), rollup, METER)
    best = hours.groupBy(*keys).agg(F.max(peak_candidate(F.col("sum"), F.col("values"), F.col("hour"))).alias("best"))
    return days.join(best, keys, "left")


def serve_summary_requests(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """Headline figures of each valid summary request, over its meter's range."""
    request_ranges = _valid(validated, ["summary"])
    figures = _headline(request_ranges, rollup, ["request_id"])
    return request_ranges.join(figures, "request_id", "left").select(
        "request_id", "meter_id", *headline_columns(F.col("total"), F.col("days"), F.col("best"))
    )


def serve_hourly_requests(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """Mean reading per hour of day of each valid hourly request; hours with readings only."""
    hours = ranges.range_hours(_valid(validated, ["hours"]), rollup, METER).where(F.col("readings") > 0)
    return hours.select(
        "request_id",
        F.col("hour").cast("int").alias("hour"),
        hour_label(F.col("hour")).alias("hour_label"),
        exact_ratio(F.col("sum"), F.col("values")).cast("double").alias("avg_kwh"),
    )


def serve_daily_requests(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """Total energy per date of each valid daily-totals or range request."""
    dates = ranges.range_dates(_valid(validated, ["days", "range"]), rollup, METER)
    return dates.select("request_id", "reading_date", F.col("kwh_sum").cast("double").alias("kwh"))


def serve_coverage_requests(validated: DataFrame, readings: DataFrame) -> DataFrame:
    """First and last reading date of each valid coverage request's meter."""
    coverage = consumption.date_coverage(readings, METER)
    requests = validated.where((F.col("status") == "ok") & (F.col("view") == "coverage"))
    return requests.join(coverage, METER, "left").select("request_id", "meter_id", "min_date", "max_date")


# --- comparisons -------------------------------------------------------------


def validate_comparison_requests(requests: DataFrame) -> DataFrame:
    """Classify each comparison request, resolve both periods and the series mode.

    ``status`` is the first failure of ``no_meter``, ``missing_bound`` (any bound
    null) and ``bad_date``, else ``ok``. A period with a blank bound is unfiltered
    and has null bounds; ``mode_used`` is ``days`` only for exactly ``days``.
    """
    bounds = ["start1", "end1", "start2", "end2"]
    status = (
        F.when(F.col("meter_id").isNull(), "no_meter")
        .when(F.greatest(*[F.col(b).isNull() for b in bounds]), "missing_bound")
        .when(F.greatest(*[_bad_bound(F.col(b)) for b in bounds]), "bad_date")
        .otherwise("ok")
    )
    ok = status == "ok"

    def bound(start: str, end: str, which: str) -> Column:
        both = ok & _present(F.col(start)) & _present(F.col(end))
        return F.when(both, parse_date(F.col(which)))

    return requests.select(
        "request_id",
        "meter_id",
        status.alias("status"),
        bound("start1", "end1", "start1").alias("p1_start"),
        bound("start1", "end1", "end1").alias("p1_end"),
        bound("start2", "end2", "start2").alias("p2_start"),
        bound("start2", "end2", "end2").alias("p2_end"),
        F.when(F.col("mode") == "days", "days").otherwise("hours").alias("mode_used"),
    )


def comparison_periods(validated: DataFrame, raw: DataFrame) -> DataFrame:
    """Two period rows per valid request, labelled with the bounds as typed."""
    valid = validated.where(F.col("status") == "ok").join(
        raw.select("request_id", "start1", "end1", "start2", "end2"), "request_id"
    )
    halves = F.array(
        F.struct(
            F.lit(1).alias("period"),
            F.col("p1_start").alias("start_date"),
            F.col("p1_end").alias("end_date"),
            period_label(F.col("start1"), F.col("end1")).alias("label"),
        ),
        F.struct(
            F.lit(2).alias("period"),
            F.col("p2_start").alias("start_date"),
            F.col("p2_end").alias("end_date"),
            period_label(F.col("start2"), F.col("end2")).alias("label"),
        ),
    )
    return valid.select("request_id", "meter_id", "mode_used", F.inline(halves))


def serve_comparison_requests(validated: DataFrame, raw: DataFrame, rollup: DataFrame) -> DataFrame:
    """Both period summaries, the change and the trend of each valid comparison request."""
    periods = comparison_periods(validated, raw)
    days = ranges.range_days(periods.drop("mode_used"), rollup, METER)
    totals = days.select(
        "request_id", "meter_id", "period", "label", F.col("sum").alias("total"), F.col("days").alias("days")
    )
    return comparison.pair_periods(totals, ["request_id", "meter_id"])


def serve_comparison_series(validated: DataFrame, raw: DataFrame, rollup: DataFrame) -> DataFrame:
    """Chart series of each valid comparison request, by hour of day or by day position."""
    periods = comparison_periods(validated, raw)
    hourly = periods.where(F.col("mode_used") == "hours").drop("mode_used")
    hours = ranges.range_hours(hourly, rollup, METER)
    by_hour = hours.groupBy("request_id", "hour").agg(
        F.sum(F.when(F.col("period") == 1, F.col("sum"))).alias("s1"),
        F.sum(F.when(F.col("period") == 1, F.col("values"))).alias("v1"),
        F.sum(F.when(F.col("period") == 2, F.col("sum"))).alias("s2"),
        F.sum(F.when(F.col("period") == 2, F.col("values"))).alias("v2"),
    )
    hour_series = by_hour.select(
        "request_id",
        F.col("hour").cast("int").alias("position"),
        hour_label(F.col("hour")).alias("label"),
        F.coalesce(round_even(exact_ratio(F.col("s1"), F.col("v1")), 3), F.lit(0.0)).alias("p1_kwh"),
        F.coalesce(round_even(exact_ratio(F.col("s2"), F.col("v2")), 3), F.lit(0.0)).alias("p2_kwh"),
    )
    daily = periods.where(F.col("mode_used") == "days").drop("mode_used")
    day_series = comparison.compare_by_day(rollup, daily, ["request_id"], METER).select(
        "request_id", F.col("day_index").alias("position"), F.col("day_label").alias("label"), "p1_kwh", "p2_kwh"
    )
    return hour_series.unionByName(day_series)


# --- reports -----------------------------------------------------------------


def validate_report_requests(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Classify each report request, resolve its range and title.

    ``status`` is the first failure of ``no_meter``, ``missing_bound`` (a bound
    null), ``bad_date``, and ``no_data`` (no reading in the resolved range), else
    ``ok``. With a blank bound the report covers all the meter's readings.
    """
    start, end = F.col("start_date"), F.col("end_date")
    both = _present(start) & _present(end)
    checked = requests.select(
        "request_id",
        "meter_id",
        F.when(F.col("meter_id").isNull(), "no_meter")
        .when(start.isNull() | end.isNull(), "missing_bound")
        .when(_bad_bound(start) | _bad_bound(end), "bad_date")
        .alias("refusal"),
        F.when(both, parse_date(start)).alias("range_start"),
        F.when(both, parse_date(end)).alias("range_end"),
        F.when(_present(F.col("title")), F.col("title")).otherwise(F.lit(DEFAULT_REPORT_TITLE)).alias("title_used"),
    )
    candidates = checked.where(F.col("refusal").isNull()).select(
        "request_id", "meter_id", F.col("range_start").alias("start_date"), F.col("range_end").alias("end_date")
    )
    found = ranges.range_days(candidates, rollup, METER).select("request_id", (F.col("readings") > 0).alias("has_data"))
    status = F.coalesce(
        F.col("refusal"), F.when(F.coalesce(F.col("has_data"), F.lit(False)), "ok").otherwise("no_data")
    )
    result = checked.join(found, "request_id", "left")
    return result.select("request_id", "meter_id", status.alias("status"), "range_start", "range_end", "title_used")


def _reports(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") == "ok").select(
        "request_id", "meter_id", F.col("range_start").alias("start_date"), F.col("range_end").alias("end_date")
    )


def report_summary(validated: DataFrame, raw: DataFrame, rollup: DataFrame) -> DataFrame:
    """Summary block of each valid report: figures, days, reading count, title, stamp."""
    reports = _reports(validated)
    figures = _headline(reports, rollup, ["request_id"])
    info = validated.select("request_id", "title_used").join(
        raw.select("request_id", "start_date", "end_date", "requested_at"), "request_id"
    )
    joined = reports.select("request_id", "meter_id").join(figures, "request_id", "left").join(info, "request_id")
    return joined.select(
        F.col("request_id").alias("report_id"),
        "meter_id",
        F.col("title_used").alias("title"),
        period_label(F.col("start_date"), F.col("end_date")).alias("period_label"),
        *headline_columns(F.col("total"), F.col("days"), F.col("best")),
        F.coalesce(F.col("days"), F.lit(0).cast("bigint")).alias("days"),
        F.coalesce(F.col("readings"), F.lit(0).cast("bigint")).alias("readings"),
        F.left(F.col("requested_at").cast("string"), F.lit(16)).cast("timestamp_ntz").alias("generated_at"),
    )


def report_daily(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """Daily series of each valid report, with ``dd/MM`` labels."""
    dates = ranges.range_dates(_reports(validated), rollup, METER)
    return dates.select(
        F.col("request_id").alias("report_id"),
        "reading_date",
        day_month(F.col("reading_date")).alias("day_label"),
        F.col("kwh_sum").cast("double").alias("kwh"),
    )


def report_hourly(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """Hourly table of each valid report: mean per hour with bar length and colour."""
    hours = ranges.range_hours(_reports(validated), rollup, METER).where(F.col("readings") > 0)
    table = hours.select(
        F.col("request_id").alias("report_id"),
        F.col("hour").cast("int").alias("hour"),
        hour_label(F.col("hour")).alias("hour_label"),
        exact_ratio(F.col("sum"), F.col("values")).cast("double").alias("avg_kwh"),
    )
    peak = F.max("avg_kwh").over(Window.partitionBy("report_id"))
    return with_intensity(table, "avg_kwh", peak)


def top_days(daily: DataFrame, keys: list[str], k: int = TOP_DAYS) -> DataFrame:
    """The ``k`` largest daily totals per key, ranked, with bar length and colour.

    Equal totals rank the earlier date first. The ranking window sees one row per
    key and date, and Spark limits each key to ``k`` rows before the final sort.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("kwh").desc(), F.col("reading_date").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    peak = F.max("kwh").over(Window.partitionBy(*keys))
    ranked = ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "reading_date", "kwh")
    return with_intensity(ranked, "kwh", peak)


def report_top_days(validated: DataFrame, rollup: DataFrame) -> DataFrame:
    """The ten highest-consumption days of each valid report, with bar length and colour."""
    daily = report_daily(validated, rollup).select("report_id", "reading_date", "kwh")
    return top_days(daily, ["report_id"])


def outdated_reports(validated: DataFrame, raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Valid reports that cover readings received after they were asked for, with their figures then and now.

    Readings are summed per meter, date and day of arrival first. Only those that arrived on the very day of
    the request are compared with its time.
    """
    asked = raw.select("request_id", "requested_at", F.col("requested_at").cast("date").alias("asked_on"))
    reports = _reports(validated).join(asked, "request_id")
    arrived = F.col("received_at").cast("date").alias("arrived_on")
    n, kwh = F.count("*").alias("n"), F.sum("kwh").alias("kwh")
    arrivals = readings.groupBy("meter_id", "reading_date", arrived).agg(n, kwh, F.max("received_at").alias("last"))
    covered = rows_in_periods(reports, arrivals, METER)
    earlier = F.col("arrived_on") < F.col("asked_on")
    days = covered.groupBy("request_id", "meter_id").agg(
        F.sum("n").alias("n"), F.sum("kwh").alias("kwh"), F.max("last").alias("last"), F.sum(F.when(earlier, F.col("n"))).alias("n_before"), F.sum(F.when(earlier, F.col("kwh"))).alias("kwh_before")
    )
    in_range = F.col("start_date").isNull() | F.col("reading_date").between(F.col("start_date"), F.col("end_date"))
    same_day = reports.join(readings.withColumn("asked_on", arrived), ["meter_id", "asked_on"]).where(in_range & (F.col("received_at") <= F.col("requested_at")))
    counted = same_day.groupBy("request_id").agg(F.count("*").alias("n_same_day"), F.sum("kwh").alias("kwh_same_day"))
    zero = F.lit(0)
    n_then = F.coalesce("n_before", zero) + F.coalesce("n_same_day", zero)
    kwh_then = F.coalesce(F.col("kwh_before"), zero.cast(SUM_TYPE)) + F.coalesce(F.col("kwh_same_day"), zero.cast(SUM_TYPE))
    return days.join(counted, "request_id", "left").where(F.col("n") > n_then).select(
        F.col("request_id").alias("report_id"),
        "meter_id",
        n_then.alias("readings_then"),
        round_even(kwh_then, 2).alias("total_kwh_then"),
        F.col("n").alias("readings_now"),
        round_even(F.coalesce(F.col("kwh"), zero.cast(SUM_TYPE)), 2).alias("total_kwh_now"),
        F.col("last").alias("last_received_at"),
    )
