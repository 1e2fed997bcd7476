"""Timestamp and date parsing for job arguments and string columns."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with fractional seconds and an offset of at most 18 hours: 2025-01-01T00:59:30.000+01:00.
_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
)


def parse_instant(value: str | datetime | None) -> datetime:
    """Parse a timestamp argument, raising `ValueError` if missing, malformed or timezone-naive."""
    if isinstance(value, datetime):
        if value.utcoffset() is None:
            raise ValueError(f"the time {value} needs a time zone")
        return value
    if not value or not re.fullmatch(_ISO_TIMESTAMP_PATTERN, value):
        raise ValueError(
            f"expected a time such as 2025-01-31T23:59:00.000Z; got {value!r}"
        )
    return datetime.fromisoformat(value)


def parse_range(
    start: str | datetime | None, end: str | datetime | None
) -> tuple[datetime, datetime]:
    """Read both bounds of a range, refusing an end before the start."""
    start_time = parse_instant(start)
    end_time = parse_instant(end)
    if end_time < start_time:
        raise ValueError(f"the end {end} is before the start {start}")
    return start_time, end_time


def parse_day(value: str | date | None) -> date:
    """Parse a date argument in the archive's directory format, such as 2025/1/9."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        return datetime.strptime(value or "", "%Y/%m/%d").date()
    except ValueError:
        raise ValueError(f"expected a day such as 2025/1/9; got {value!r}") from None


def try_parse_instant(text: Column) -> Column:
    """Parse a string column using the rules of `parse_instant`, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp")
    )
