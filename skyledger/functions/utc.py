"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, negative for earlier timestamps."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(epoch_hour(timestamp) * HOUR_SECONDS)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a date."""
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return epoch_seconds_to_date(unix_seconds(timestamp))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return month_start(utc_date(timestamp))


def hour_stamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyyMMdd_HH``."""
    day = replace(utc_date(timestamp).cast("string"), lit("-"))
    return concat(day, lit("_"), _pad_two_digits(pmod(epoch_hour(timestamp), 24)))


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyyMMdd_HHmmss``, truncating fractional seconds."""
    seconds = pmod(unix_seconds(timestamp), HOUR_SECONDS)
    return concat(
        hour_stamp(timestamp),
        _pad_two_digits(floor(seconds / 60)),
        _pad_two_digits(seconds % 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def today() -> date:
    return datetime.now(timezone.utc).date()


def last_year() -> int:
    """Return the most recent complete calendar year."""
    return today().year - 1


def to_aware_datetime(value: date | datetime) -> datetime:
    """Convert to a timezone-aware datetime, treating dates as midnight and naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def in_period(
    column: str, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Build a predicate for the half-open interval ``[start, end)``; ``None`` means unbounded.

    The column is compared directly so that the bounds can be pushed down to the Parquet scan.
    """
    after_start = (
        lit(True) if start is None else col(column) >= to_aware_datetime(start)
    )
    before_end = lit(True) if end is None else col(column) < to_aware_datetime(end)
    return after_start & before_end


def on_day(column: str, day: date) -> Column:
    return in_period(column, day, day + timedelta(days=1))


def on_days(column: str, days: Iterable[date | str | None]) -> Column:
    """Build a predicate matching timestamps on any of ``days``; a ``None`` entry matches null timestamps.

    The result is never null. The min and max bounds are pushed down to the Parquet scan.
    """
    days = list(days)
    epoch = date(1970, 1, 1)
    epoch_days = sorted(
        {(date.fromisoformat(str(day)) - epoch).days for day in days if day is not None}
    )
    predicates = [f"`{column}` IS NULL"] if None in days else []
    if epoch_days:
        predicates.append(
            f"`{column}` IS NOT NULL"
            f" AND `{column}` >= timestamp_seconds({epoch_days[0] * DAY_SECONDS})"
            f" AND `{column}` < timestamp_seconds({(epoch_days[-1] + 1) * DAY_SECONDS})"
            f" AND floor(unix_seconds(`{column}`) / {DAY_SECONDS}) IN ({', '.join(map(str, epoch_days))})"
        )
    return expr(" OR ".join(predicates) or "false")


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a timestamp column's distinct UTC dates in ascending order. The date range bounds the result size."""
    return sorted(
        row[0] for row in df.select(utc_date(column)).distinct().collect() if row[0]
    )
