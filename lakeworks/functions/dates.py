"""Date helpers: integer date keys, month parsing, day sequences and day-scoped keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns accepted by date_key and the integer each one produces.
DATE_KEY_PATTERNS = ("yyyyMMdd", "yyyyMM", "yyyy")

# Multiplier that turns a day (yyyyMMdd) into the high digits of a day-scoped key.
DAY_KEY_MULTIPLIER = 100_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Microseconds in one day, to turn an instant into its UTC day without the session time zone.
MICROS_PER_DAY = 86_400_000_000


def to_day(c) -> Column:
    """The calendar day of a date or timestamp (UTC session zone)."""
    return F.to_date(_col(c))


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key(c, pattern: str = "yyyyMMdd") -> Column:
    """A date as an integer such as 20240131 (yyyyMMdd), 202401 (yyyyMM) or 2024 (yyyy).

    Computed arithmetically, so it stays inside whole-stage code generation; NULL gives NULL.
    """
    if pattern not in DATE_KEY_PATTERNS:
        raise ValueError(f"pattern must be one of {DATE_KEY_PATTERNS}")
    d = to_day(c)
    if pattern == "yyyy":
        return F.year(d)
    if pattern == "yyyyMM":
        return F.year(d) * 100 + F.month(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_start(c) -> Column:
    """Parse text such as ``Mar-2016`` (English month abbreviation, dash, year) to 2016-03-01.

    Any other text, the empty string or NULL gives NULL instead of failing the job.
    """
    s = _col(c)
    return F.when(s.rlike(r"^[A-Z][a-z]{2}-[0-9]{4}$"),
                  F.try_to_date(s, "MMM-yyyy"))


def date_range(lo, hi) -> Column:
    """Array of every day from ``lo`` to ``hi``, both included; empty when lo > hi or NULL."""
    lo_c, hi_c = to_day(lo), to_day(hi)
    return F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c, F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<date>"))


def day_scoped_key(day, key, multiplier: int = DAY_KEY_MULTIPLIER) -> Column:
    """``yyyyMMdd(day) * multiplier + key`` in 64-bit arithmetic.

    Keys must lie in ``[0, multiplier)`` or two days' keys could collide; callers check that
    bound before writing (see ``check_key_bound``).
    """
    return date_key(day).cast("long") * F.lit(multiplier).cast("long") + _col(key).cast("long")


def key_out_of_bound(key, multiplier: int = DAY_KEY_MULTIPLIER) -> Column:
    """TRUE where a key would collide after day scoping."""
    k = _col(key)
    return (k < 0) | (k >= multiplier)
