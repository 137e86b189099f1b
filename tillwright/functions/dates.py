"""Business date and timestamp helpers. Timestamps are timezone-naive, and the arithmetic applies no time zone."""

import re
from datetime import date, timedelta

from tillwright.functions.sql import literal

# Business dates are formatted as yyyy-MM-dd or yyyy/MM/dd.
_DATE_PATTERN = r"(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# A till row is late if it missed the morning run that follows its business day.
IS_LATE = "loaded_at >= CAST(dt AS TIMESTAMP_NTZ) + INTERVAL 30 HOURS"


def date_argument(value: date | str) -> date:
    """Parse a date argument. Raise ``ValueError`` unless it is a valid date in either supported format."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(_DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a date written yyyy-MM-dd or yyyy/MM/dd")
    return date.fromisoformat(value.replace("/", "-"))


def parse_business_date(text: str) -> str:
    """Parse a string as a date, returning null unless it is a valid date in either supported format."""
    anchored_pattern = literal(rf"\A{_DATE_PATTERN}\z")
    return f"IF({text} RLIKE {anchored_pattern}, try_cast(replace({text}, '/', '-') AS DATE), NULL)"


def trunc_month(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'MONTH')"


def trunc_week(day: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc({day}, 'WEEK')"


def trunc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def trunc_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return f"({trunc_hour(timestamp)} + make_dt_interval(0, 0, minute({timestamp})))"


def format_time_of_day(timestamp: str) -> str:
    """Format a timestamp as ``HH:mm:ss``, dropping fractional seconds."""
    return f"left(substring_index(CAST({timestamp} AS STRING), ' ', -1), 8)"


def format_timestamp(timestamp: str, pattern: str) -> str:
    """Format a timestamp with a Spark pattern. ``date_format`` would shift times in the session time zone's DST gap."""
    as_json = f"to_json(named_struct('time', {timestamp}), map('timestampNTZFormat', {literal(pattern)}))"
    return f"get_json_object({as_json}, '$.time')"


def to_utc_instant(timestamp: str) -> str:
    """Interpret a naive timestamp as UTC, for functions that require a timezone-aware timestamp."""
    return f"timestamp_seconds(CAST({timestamp} - {_EPOCH} AS DECIMAL(18,6)))"


def to_interval(duration: timedelta) -> str:
    """Convert a duration to a SQL interval literal in whole seconds."""
    return f"INTERVAL {int(duration.total_seconds())} SECONDS"


def time_bucket(timestamp: str, bucket_width: timedelta) -> str:
    """Return the index of the fixed-width bucket that contains the timestamp, counted from the epoch."""
    return f"floor(CAST({timestamp} - {_EPOCH} AS DECIMAL(18,6)) / {int(bucket_width.total_seconds())})"
