"""Calendar periods that baselines are measured over.

All periods hang on ``as_of``, the day a report is made for; "yesterday" is
``as_of - 1``.  Bounds are inclusive.

* week: the last complete Sunday-to-Saturday week before as_of;
* month, quarter, half-year: the last one, three and six complete calendar
  months, all ending on the last day of the month before as_of;
* volume quarter: starts the day after ``as_of - 3 months`` (the volume
  history is cut at three rolling months) and ends with the months.

Each period exists twice: as Python dates for a single ``as_of`` (so Spark
folds them into literals and pushes them to the scan) and as column
expressions for plans that carry ``as_of`` as a column (date ranges).
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month offset, clamping to the target month's last day."""
    month0 = d.month - 1 + n
    year = d.year + month0 // 12
    month = month0 % 12 + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def week_start(d: dt.date) -> dt.date:
    """Sunday of the Sunday-to-Saturday week holding ``d``."""
    return d - dt.timedelta(days=d.isoweekday() % 7)


@dataclass(frozen=True)
class BaselinePeriods:
    as_of: dt.date
    yesterday: dt.date
    week_start: dt.date
    week_end: dt.date
    month_start: dt.date
    quarter_start: dt.date
    biannual_start: dt.date
    months_end: dt.date
    volume_quarter_start: dt.date


def baseline_periods(as_of) -> BaselinePeriods:
    a = to_date(as_of)
    sunday = week_start(a)
    first = a.replace(day=1)
    return BaselinePeriods(
        as_of=a,
        yesterday=a - DAY,
        week_start=sunday - 7 * DAY,
        week_end=sunday - DAY,
        month_start=add_months(first, -1),
        quarter_start=add_months(first, -3),
        biannual_start=add_months(first, -6),
        months_end=first - DAY,
        volume_quarter_start=add_months(a, -3) + DAY,
    )


def date_range(first, last) -> list[dt.date]:
    a, b = to_date(first), to_date(last)
    return [a + i * DAY for i in range((b - a).days + 1)]


# Column forms, for plans where as_of is a column.


def col_week_start(d: Column) -> Column:
    """Sunday of the week holding ``d`` (dayofweek is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def col_prev_week_start(as_of: Column) -> Column:
    return F.date_sub(col_week_start(as_of), 7)


def col_month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def col_months_end(as_of: Column) -> Column:
    return F.date_sub(col_month_start(as_of), 1)


def col_volume_quarter_start(as_of: Column) -> Column:
    return F.date_add(F.add_months(as_of, -3), 1)


def days_before(d: Column, n: int) -> Column:
    return F.date_sub(d, n)


def months_before(d: Column, n: int) -> Column:
    """Calendar months back; the day clamps to the target month's last day."""
    return F.add_months(d, -n)


def previous_week(as_of: Column) -> tuple[Column, Column]:
    """First and last day of the last complete Sunday-to-Saturday week before as_of."""
    return col_prev_week_start(as_of), F.date_sub(col_week_start(as_of), 1)


def previous_months(as_of: Column, n: int) -> tuple[Column, Column]:
    """First and last day of the last ``n`` complete calendar months before as_of."""
    return months_before(col_month_start(as_of), n), col_months_end(as_of)


def value_in_period(value: Column, day: Column, period: tuple[Column, Column]) -> Column:
    """The value when the day lies in the (inclusive) period, otherwise null."""
    lo, hi = period
    return F.when(day.between(lo, hi), value)
