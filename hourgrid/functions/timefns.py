"""Time parsing, truncation, calendar features and period labels.

All times are wall-clock ``timestamp_ntz`` values, so no session time zone
or daylight-saving shift ever enters a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date-time as text: ISO date, a space or ``T``, then hours and minutes,
# optional seconds and fractions.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(text: str | Column) -> Column:
    """Parse date-time text, ignoring surrounding blanks; anything else is null.

    Only ``YYYY-MM-DD HH:MM[:SS[.f]]`` with a space or ``T`` separator is
    accepted; impossible dates (30 February) give null.
    """
    t = F.trim(col_(text))
    ok = t.rlike(DATETIME_TEXT)
    return F.when(ok, F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour holding ``ts`` (``timestamp_ntz``)."""
    t = col_(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(col_(ts))


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(col_(ts))


def month_of_year(ts: str | Column) -> Column:
    return F.month(col_(ts))


def day_of_week(ts: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col_(ts))


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number (2024-12-30 is week 1)."""
    return F.weekofyear(col_(ts))


def day_of_year(ts: str | Column) -> Column:
    return F.dayofyear(col_(ts))


def trip_duration_minutes(start: str | Column, end: str | Column) -> Column:
    """End minus start in fractional minutes; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(60_000_000.0)


def week_end_label(ts: str | Column) -> Column:
    """Sunday of the Monday-to-Sunday week holding ``ts``, at midnight."""
    d = F.to_date(col_(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d)).cast("timestamp_ntz")


def month_end_label(ts: str | Column) -> Column:
    """Last day of the month holding ``ts``, at midnight."""
    return F.last_day(F.to_date(col_(ts))).cast("timestamp_ntz")


def quarter_end_label(ts: str | Column) -> Column:
    """Last day of the calendar quarter holding ``ts``, at midnight."""
    first = F.trunc(F.to_date(col_(ts)), "quarter")
    return F.last_day(F.add_months(first, 2)).cast("timestamp_ntz")


def time_features(ts: str | Column, week_of_year: bool = False) -> dict[str, Column]:
    """Calendar features of a time: hour, day, month, dayofweek (Monday 0)."""
    feats = {
        "hour": hour_of_day(ts),
        "day": day_of_month(ts),
        "month": month_of_year(ts),
        "dayofweek": day_of_week(ts),
    }
    if week_of_year:
        feats["week_of_year"] = iso_week(ts)
    return feats


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ts: str | Column) -> Column:
    """The ``timestamp`` instant whose UTC reading equals the wall-clock ``ts``.

    Event-time features that need ``timestamp`` (such as watermarks) use it;
    the mapping is exact and ignores the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_(ts))
    return F.timestamp_micros(micros)


def instant_wall_clock(instant: str | Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: back to ``timestamp_ntz``."""
    micros = F.unix_micros(col_(instant))
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz"))
