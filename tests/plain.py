"""The dashboard's figures in plain Python, with exact fractions, for tests on small tables.

A reading is a dict of reading_date, hour and kwh, in millionths of a kWh or None.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from fractions import Fraction


def total(readings) -> Fraction:
    return Fraction(sum(r["kwh"] for r in readings if r["kwh"] is not None), 10**6)


def grouped(readings, key) -> dict:
    groups = defaultdict(list)
    for reading in readings:
        groups[reading[key]].append(reading)
    return groups


def mean(readings) -> Fraction | None:
    values = [r for r in readings if r["kwh"] is not None]
    return total(values) / len(values) if values else None


def rounded(value: Fraction, places: int) -> float:
    return float(round(value, places))


def summary(readings) -> tuple:
    """Total, daily average, peak hour and its mean."""
    days = len({r["reading_date"] for r in readings})
    means = {hour: mean(rows) for hour, rows in grouped(readings, "hour").items()}
    peak = max(((m, -hour) for hour, m in means.items() if m is not None), default=None)
    figures = (rounded(total(readings), 2), rounded(total(readings) / days, 2) if days else 0.0)
    return (*figures, f"{-peak[1]:02}:00", rounded(peak[0], 3)) if peak else (*figures, "N/A", 0.0)


def compared(first, second) -> tuple:
    """Total, daily average and days of both periods, then change, percentage and trend."""
    totals, found = [], []
    for readings in (first, second):
        days = len({r["reading_date"] for r in readings})
        totals.append(round(total(readings), 2))
        found += [float(totals[-1]), summary(readings)[1], days]
    change = totals[1] - totals[0]
    percent = rounded(change / totals[0] * 100, 1) if totals[0] > 0 else 0.0
    return (*found, float(change), percent, "up" if change > 0 else "down" if change < 0 else "flat")


def intensity(value, largest) -> tuple:
    """Ratio, bar length and colour."""
    ratio = Fraction(value or 0) / Fraction(largest) if largest and largest > 0 else Fraction(0)
    if ratio <= Fraction(1, 2):
        colour = (34 + 400 * ratio, 197 - 36 * ratio, 94 - 172 * ratio)
    else:
        colour = (234 + 5 * (2 * ratio - 1), 179 - 111 * (2 * ratio - 1), 8 + 60 * (2 * ratio - 1))
    return (float(ratio), *(int(x) for x in (ratio * 120, *colour)))


def top_days(readings) -> list[tuple]:
    """Rank, date, total and intensity of the ten days with the largest totals."""
    days = sorted((-total(rows), date) for date, rows in grouped(readings, "reading_date").items())[:10]
    return [(i + 1, date, float(-kwh), *intensity(-kwh, -days[0][0])) for i, (kwh, date) in enumerate(days)]


def hours(readings) -> list[tuple]:
    """Hour, label, mean and intensity of every hour of day with readings."""
    means = {hour: mean(rows) for hour, rows in grouped(readings, "hour").items()}
    largest = max((m for m in means.values() if m is not None), default=None)
    return [(hour, f"{hour:02}:00", None if m is None else float(m), *intensity(m, largest)) for hour, m in means.items()]


def is_blank(text: str) -> bool:
    return not text.strip(" ")


def date_of(text: str) -> dt.date | None:
    match = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text.strip(" "))
    try:
        return dt.date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def is_bad(text: str) -> bool:
    return not is_blank(text) and date_of(text) is None


def covered(readings, start: str, end: str) -> list:
    """The readings within two bounds as typed; all of them if a bound is blank."""
    if is_blank(start) or is_blank(end):
        return list(readings)
    return [r for r in readings if date_of(start) <= r["reading_date"] <= date_of(end)]
