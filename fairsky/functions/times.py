"""UTC date and time functions that are independent of the session time zone.

Hours are represented as epoch hours (whole hours since 1970), which are cheap to group, join and subtract.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 7

_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?\z"
)
_TIMEZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def rolling_window(run_date: date, years: int = 3) -> tuple[date, date]:
    """Return the inclusive start and end dates of the history retention window.

    The window ends with the month before `run_date` and starts on the first of that month, `years` years earlier.
    """
    end_date = run_date.replace(day=1) - timedelta(days=1)
    return date(end_date.year - years, end_date.month, 1), end_date


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Convert a timezone-aware datetime to an epoch hour, rounding down."""
    return int(dt.timestamp() // 3600)


def epoch_hour(ts: str) -> Column:
    """Convert a timestamp to an epoch hour, rounding down."""
    return F.expr(f"floor(unix_seconds({ts}) / 3600)")


def ceil_epoch_hour(ts: str) -> Column:
    """Convert a timestamp to an epoch hour, rounding up."""
    return F.expr(
        f"(unix_micros({ts}) + pmod(-unix_micros({ts}), 3600000000)) div 3600000000"
    )


def hour_start(hour: str) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.expr(f"timestamp_seconds(({hour}) * 3600L)")


def hour_date(hour: str) -> Column:
    """Return the UTC date of an epoch hour."""
    return F.expr(f"date_from_unix_date(int(floor(({hour}) / 24)))")


def day_start(day: str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.expr(f"timestamp_seconds(unix_date({day}) * 86400L)")


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def utc_month(ts: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str) -> Column:
    """Return the UTC hour of day (0 to 23) of a timestamp."""
    return F.expr(f"int(pmod(unix_seconds({ts}), 86400) div 3600)")


def day_name(ts: str) -> Column:
    """Return the English weekday name of a timestamp."""
    return F.date_format(utc_date(ts), "EEEE")


def format_iso_time(ts: str) -> Column:
    """Format a timestamp as ISO 8601, e.g. '2025-10-07T00:00:00+00:00'."""
    seconds = f"pmod(unix_seconds({ts}), 86400)"
    time_sql = f"format_string('T%02d:%02d:%02d+00:00', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
    return F.concat(utc_date(ts).cast("string"), F.expr(time_sql))


def within_days(ts: str, start: datetime, days: int) -> Column:
    """Check whether a timestamp is in the range [start, start + days). Supports predicate pushdown."""
    return (F.col(ts) >= start) & (F.col(ts) < start + timedelta(days=days))


def forecast_calendar(ts: str = "forecast_timestamp") -> dict[str, Column]:
    """Build the calendar columns shared by all forecast tables. Weekdays run from 1 (Sunday) to 7."""
    day = utc_date(ts)
    day_names = F.expr(
        "array('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')"
    )
    return {
        "forecast_date": day,
        "forecast_hour": utc_hour(ts),
        "day_of_week": F.dayofweek(day),
        "day_name": F.element_at(day_names, F.dayofweek(day)),
    }


def parse_iso_time(text: str) -> Column:
    """Parse a strict ISO date or datetime, assuming UTC if it has no offset. Returns null for invalid input."""
    value = F.expr(text)
    suffix = (
        F.when(F.length(value) == 10, "T00:00:00Z")
        .when(value.rlike(_TIMEZONE_SUFFIX_PATTERN), "")
        .otherwise("Z")
    )
    return F.when(
        value.rlike(_ISO_TIME_PATTERN), F.concat(value, suffix).try_cast("timestamp")
    )


def parse_hour_key(key: Column) -> Column:
    """Parse a yyyyMMddHH key as a timestamp. Returns null unless it is ten digits forming a valid date and hour."""
    parsed = F.try_to_timestamp(F.concat(key, F.lit("Z")), F.lit("yyyyMMddHHX"))
    return F.when(key.rlike(r"\A(?!0000)[0-9]{10}\z"), parsed)
