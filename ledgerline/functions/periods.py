"""Date parameters and the three ways reports bound a date range.

A report range is given as two calendar dates. Each date means midnight
UTC. Reports differ in what the end date covers:

* closed:         start <= ts <= end            (only end's first instant)
* whole days:     start <= ts <  end + 1 day    (all of the end day)
* month-extended: start <= ts <  end + 1 month  (as the monthly reports read;
                  adding a month keeps the day, clamped to the month's end)

Bounds are typed timestamp literals, so they reach the Parquet reader as
pushed filters rather than being applied after the scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A date parameter: a date, or strict ``yyyy-MM-dd`` text. Raises on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str):
        raise TypeError(f"not a date: {value!r}")
    text = value.strip()
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            pass
    raise ValueError(f"not a yyyy-MM-dd date: {value!r}")


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that keeps the day, clamped to the month's last day."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def ts_literal(day: dt.date) -> Column:
    return F.lit(midnight(day))


def closed_range(ts: str | Column, start, end) -> Column:
    """start <= ts <= end, both dates taken as their midnight."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_literal(as_date(start))) & (col <= ts_literal(as_date(end)))


def whole_days(ts: str | Column, start, end) -> Column:
    """start <= ts < end + 1 day."""
    col = F.col(ts) if isinstance(ts, str) else ts
    upper = as_date(end) + dt.timedelta(days=1)
    return (col >= ts_literal(as_date(start))) & (col < ts_literal(upper))


def month_extended(ts: str | Column, start, end) -> Column:
    """start <= ts < end + 1 calendar month (the monthly reports' reading of a range)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    upper = add_months(as_date(end), 1)
    return (col >= ts_literal(as_date(start))) & (col < ts_literal(upper))


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp in the session time zone (UTC for reports)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def day_label(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd")


def calendar_months(start, end) -> list[str]:
    """Every month label from start's month to end's month inclusive; empty if reversed."""
    first = as_date(start).replace(day=1)
    last = as_date(end).replace(day=1)
    labels = []
    while first <= last:
        labels.append(f"{first.year:04d}-{first.month:02d}")
        first = add_months(first, 1)
    return labels


def strict_date(text: Column) -> Column:
    """Text trimmed of spaces and parsed strictly as ``yyyy-MM-dd``; null if it is not one."""
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(
        trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd")).cast("date"),
    )
