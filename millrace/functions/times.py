"""Date and timestamp arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime. Collecting a timestamp would give local time."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def to_utc_date(timestamp: Column, day_start: timedelta = timedelta()) -> Column:
    """Return the UTC date of a timestamp, with the day boundary at ``day_start`` after midnight."""
    micros = (
        F.unix_micros(timestamp.cast("timestamp")) - day_start // timedelta.resolution
    )
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * MICROS_PER_DAY)


def wall_time_as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def to_year_month_code(timestamp: Column) -> Column:
    """Format the UTC year and month of a timestamp as ``yyyyMM``."""
    date = to_utc_date(timestamp)
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def add_months_utc(timestamp: Column, months: Column) -> Column:
    """Add months to a timestamp, preserving the UTC time of day and clamping the day to the end of the month."""
    midnight = utc_midnight(F.add_months(to_utc_date(timestamp), months))
    return F.timestamp_micros(
        F.unix_micros(midnight) + F.pmod(F.unix_micros(timestamp), MICROS_PER_DAY)
    )


def whole_months_since(start: datetime, timestamp: Column) -> Column:
    """Return the largest n such that ``start`` plus n months (per ``add_months_utc``) is not after ``timestamp``."""
    start = to_utc(start)
    date = to_utc_date(timestamp, day_start=(start - EPOCH) % timedelta(days=1))
    is_partial_month = (F.dayofmonth(date) < start.day) & (date != F.last_day(date))
    return (
        F.year(date) * 12
        + F.month(date)
        - (start.year * 12 + start.month)
        - is_partial_month.cast("int")
    )
