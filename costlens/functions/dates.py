"""Calendar arithmetic for report dates.

A report is computed "as of" one instant.  Every bound the reports need
(month start, prior month, trailing windows) is derived here once, on the
driver, and handed to Spark as a literal.  Literal bounds let Catalyst push
the time filters into the Parquet scan and prune partitions, which a filter
such as ``month(start_time) = 3`` would not.

Timestamps are wall-clock UTC without a zone (``timestamp_ntz``); literals are
built from strings so that the session time zone never shifts them.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-03-10 12:00:00"


def parse_instant(value) -> dt.datetime:
    """Accept a datetime, a date (taken as 00:00) or an ISO-like string."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def end_of_day(day: dt.date) -> dt.datetime:
    """The last microsecond of a day, the instant a daily refresh reports as of."""
    return dt.datetime(day.year, day.month, day.day, 23, 59, 59, 999999)


def days_in_month(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def add_months(instant: dt.datetime, months: int) -> dt.datetime:
    """Shift by calendar months keeping the time of day; clamp the day to the month end."""
    index = instant.year * 12 + (instant.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(instant.day, days_in_month(year, month))
    return instant.replace(year=year, month=month, day=day)


def month_key_of(day: dt.date) -> int:
    return day.year * 100 + day.month


def ts_lit(instant: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(day: dt.date) -> Column:
    return F.lit(day)


@dataclass(frozen=True)
class Period:
    """The reporting calendar around one ``as_of`` instant.

    ``d`` is the day of month of ``as_of`` and ``n`` the number of days in its
    month; the run-rate forecast scales month-to-date usage by ``n / d``.
    """

    as_of: dt.datetime
    as_of_date: dt.date
    month_start: dt.date
    month_end: dt.date
    prior_start: dt.date
    prior_end: dt.date
    d: int
    n: int

    @classmethod
    def of(cls, as_of=DEFAULT_AS_OF) -> "Period":
        instant = parse_instant(as_of)
        day = instant.date()
        month_start = day.replace(day=1)
        n = days_in_month(day.year, day.month)
        prior_end = month_start - dt.timedelta(days=1)
        return cls(
            as_of=instant,
            as_of_date=day,
            month_start=month_start,
            month_end=day.replace(day=n),
            prior_start=prior_end.replace(day=1),
            prior_end=prior_end,
            d=day.day,
            n=n,
        )

    @property
    def month_key(self) -> int:
        return month_key_of(self.as_of_date)

    @property
    def prior_month_key(self) -> int:
        return month_key_of(self.prior_start)

    @property
    def month_start_ts(self) -> dt.datetime:
        return dt.datetime(self.month_start.year, self.month_start.month, 1)

    @property
    def prior_start_ts(self) -> dt.datetime:
        return dt.datetime(self.prior_start.year, self.prior_start.month, 1)

    def trailing_first_date(self, days: int) -> dt.date:
        """First date whose 00:00 lies strictly after ``as_of - days``."""
        lower = self.as_of - dt.timedelta(days=days)
        return lower.date() + dt.timedelta(days=1)

    def trailing_month_first_date(self) -> dt.date:
        """First date whose 00:00 lies strictly after ``as_of`` minus one calendar month."""
        return add_months(self.as_of, -1).date() + dt.timedelta(days=1)


def date_spine(start, end) -> list[dt.date]:
    first, last = parse_date(start), parse_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
