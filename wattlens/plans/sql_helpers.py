"""Building blocks of the DuckDB statements that restate the jobs in plain SQL.

The statements read the raw tables registered as views under their own names.
They state each result independently of the Spark code, so tests can compare the
two. Exact half-to-even rounding of a quotient is written in integer arithmetic,
because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

# Raw rows, one per distinct msg_id, with the first failed check as ``reason`` (null if readable).
PARSED_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN meter_id IS NULL THEN 'no_meter'
         WHEN NOT coalesce(regexp_matches(trim(reading_day), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                  AND try_strptime(trim(reading_day), '%Y-%m-%d') IS NOT NULL, FALSE) THEN 'bad_date'
         WHEN NOT coalesce(TRY_CAST(regexp_extract(trim(hour_slot), '^([0-9]{1,2}):[0-9]{2}', 1) AS INTEGER)
                  BETWEEN 0 AND 23, FALSE) THEN 'bad_slot'
         WHEN NOT (consumption_kwh IS NULL OR lower(trim(consumption_kwh)) IN ('', 'nan', 'na')
                   OR coalesce(regexp_matches(trim(consumption_kwh), '^-?[0-9]+(\.[0-9]+)?$'), FALSE)) THEN 'bad_value'
    END AS reason,
    row_number() OVER (PARTITION BY msg_id) AS copy,
    count(*) OVER (PARTITION BY msg_id) AS copies
  FROM meter_readings
)"""

# Readable raw rows, one per distinct msg_id, parsed as the readings load parses them.
READINGS_CTE = r"""
readings AS (
  SELECT msg_id, meter_id, reading_date, slot, hour, kwh, received_at
  FROM (
    SELECT msg_id, meter_id, received_at, trim(hour_slot) AS slot,
      CASE WHEN regexp_matches(trim(reading_day), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
           THEN try_strptime(trim(reading_day), '%Y-%m-%d')::DATE END AS reading_date,
      TRY_CAST(regexp_extract(trim(hour_slot), '^([0-9]{1,2}):[0-9]{2}', 1) AS INTEGER) AS hour,
      CASE WHEN regexp_matches(trim(consumption_kwh), '^-?[0-9]+(\.[0-9]+)?$')
           THEN TRY_CAST(trim(consumption_kwh) AS DECIMAL(18,6)) END AS kwh,
      (consumption_kwh IS NULL OR lower(trim(consumption_kwh)) IN ('', 'nan', 'na')
        OR regexp_matches(trim(consumption_kwh), '^-?[0-9]+(\.[0-9]+)?$')) AS value_ok,
      row_number() OVER (PARTITION BY msg_id) AS copy
    FROM meter_readings
  )
  WHERE copy = 1 AND meter_id IS NOT NULL AND reading_date IS NOT NULL
    AND hour BETWEEN 0 AND 23 AND value_ok
)"""


def exact_round(numerator: str, denominator: str, places: int, scale: int = 6) -> str:
    """SQL for round-half-even(numerator / denominator, places) as DOUBLE.

    ``numerator`` is a DECIMAL with ``scale`` fractional digits, ``denominator`` a
    positive integer; the quotient is rounded exactly, then converted to DOUBLE.
    """
    n = f"(({numerator}) * {10 ** scale}::HUGEINT)::HUGEINT * {10 ** places}::HUGEINT"
    d = f"(({denominator})::HUGEINT * {10 ** scale}::HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} - {q} * {d})"
    s = f"sign({n})"
    bump = f"CASE WHEN abs(2 * {r}) > {d} OR (abs(2 * {r}) = {d} AND {q} % 2 <> 0) THEN {s} ELSE 0 END"
    return f"(CASE WHEN ({denominator}) > 0 THEN ({q} + {bump})::DOUBLE / {10 ** places}.0 END)"


def exact_round_decimal(value: str, places: int) -> str:
    """SQL for round-half-even of a DECIMAL value to ``places`` digits, as DOUBLE."""
    return f"round_even(({value}), {places})::DOUBLE"


def hour_label(hour: str) -> str:
    return f"lpad(({hour})::VARCHAR, 2, '0') || ':00'"


def iso(date: str) -> str:
    return f"strftime({date}, '%Y-%m-%d')"


def paired_totals_select(keys: str, stats: str) -> str:
    """SELECT of a comparison row per key from ``stats(keys, period, label, total, days)``."""
    key_cols = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    t1 = "round_even(t1, 2)"
    t2 = "round_even(t2, 2)"
    change = f"round_even({t2} - {t1}, 2)"
    pct = f"CASE WHEN {t1} > 0 THEN {exact_round(f'({change}) * 10000', f'({t1}) * 100', 1, scale=0)} ELSE 0.0 END"
    return f"""
SELECT {key_cols}
  l1 AS p1_label, {t1}::DOUBLE AS p1_total_kwh, coalesce({exact_round("t1", "d1", 2)}, 0.0) AS p1_daily_avg_kwh, d1 AS p1_days,
  l2 AS p2_label, {t2}::DOUBLE AS p2_total_kwh, coalesce({exact_round("t2", "d2", 2)}, 0.0) AS p2_daily_avg_kwh, d2 AS p2_days,
  ({change})::DOUBLE AS delta_kwh, {pct} AS delta_pct,
  CASE WHEN {change} > 0 THEN 'up' WHEN {change} < 0 THEN 'down' ELSE 'flat' END AS trend
FROM (
  SELECT {key_cols}
    max(CASE WHEN period = 1 THEN label END) AS l1, max(CASE WHEN period = 1 THEN total END) AS t1,
    max(CASE WHEN period = 1 THEN days END) AS d1,
    max(CASE WHEN period = 2 THEN label END) AS l2, max(CASE WHEN period = 2 THEN total END) AS t2,
    max(CASE WHEN period = 2 THEN days END) AS d2
  FROM {stats} {group}
)"""


# Two periods per meter: first date to the midpoint, and the day after it to the last date.
DEFAULT_PERIODS_CTE = """
cov AS (SELECT meter_id, min(reading_date) AS lo, max(reading_date) AS hi FROM readings GROUP BY meter_id),
periods AS (
  SELECT meter_id, 1 AS period, lo AS start_date, (lo + CAST(floor((hi - lo) / 2) AS INTEGER)) AS end_date FROM cov WHERE hi > lo
  UNION ALL
  SELECT meter_id, 2 AS period, (lo + CAST(floor((hi - lo) / 2) AS INTEGER) + 1) AS start_date, hi AS end_date FROM cov WHERE hi > lo
)"""
