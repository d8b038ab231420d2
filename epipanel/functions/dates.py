"""Date parsing and calendar arithmetic, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SHORT_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
CENTURY_PIVOT = "69"

# Day-first format of the dashboard's last-refresh timestamp.
RUN_TIMESTAMP_FORMAT = "%d/%m/%Y %H:%M:%S"

SECONDS_PER_DAY = 86_400


def parse_iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Returns null for other formats and invalid dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_short_day(text: Column) -> Column:
    """Parse an M/d/yy date with optional zero padding. Returns null for anything else."""
    month, day, year = (
        F.split_part(text, F.lit("/"), F.lit(part)) for part in (1, 2, 3)
    )
    century = F.when(year >= CENTURY_PIVOT, "19").otherwise("20")
    return F.when(
        text.rlike(SHORT_DATE_PATTERN),
        F.concat_ws("-", F.concat(century, year), month, day).try_cast("date"),
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its ISO week."""
    return F.date_sub(day, F.weekday(day))


def to_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def format_run_timestamp(run_time: dt.datetime | None) -> str | None:
    """Format a run time in UTC."""
    return None if run_time is None else to_utc(run_time).strftime(RUN_TIMESTAMP_FORMAT)
