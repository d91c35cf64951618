"""Calendar parts of order dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_year(date: Column | str) -> Column:
    """Four-digit year as text, e.g. ``'2024'``."""
    return F.date_format(_c(date), "yyyy")


def text_month(date: Column | str) -> Column:
    """Two-digit month as text, ``'01'`` .. ``'12'``."""
    return F.date_format(_c(date), "MM")


def month_index(date: Column | str) -> Column:
    """Whole months since year 0: consecutive calendar months differ by one."""
    d = _c(date)
    return F.year(d) * 12 + F.month(d) - 1


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return F.weekday(_c(ts)) + 1


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds from ``earlier`` to ``later``, as wall-clock times (no time-zone shift)."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` (86,400 seconds per day)."""
    return micros_between(later, earlier).cast("double") / float(MICROS_PER_DAY)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return micros_between(later, earlier).cast("double") / float(MICROS_PER_HOUR)
