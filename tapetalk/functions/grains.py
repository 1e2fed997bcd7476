"""UTC calendar buckets.

Bucketing uses integer arithmetic on epoch microseconds, which is cheaper than `date_trunc` and
independent of the session time zone. Buckets are half-open intervals: [start, end).

Arguments are column names or SQL expressions. Each function sends the JVM a single expression,
whereas composing `Column` objects would take dozens of calls in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("minute", "hour", "day", "week", "month", "year")
COARSE_GRAINS = GRAINS[1:]

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
FIXED_WIDTHS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def validate_grain(grain: str | None) -> str:
    """Return `grain`, raising `ValueError` if it is missing or unknown."""
    if grain not in GRAINS:
        raise ValueError(f"frequency must be one of {', '.join(GRAINS)}; got {grain!r}")
    return grain


def validate_grains(grains: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct `grains`, finest first. Raise `ValueError` if empty or any is unknown."""
    unique_grains = {validate_grain(grain) for grain in grains}
    if not unique_grains:
        raise ValueError("at least one frequency is required")
    return tuple(grain for grain in GRAINS if grain in unique_grains)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
    """Shift `timestamp` by an exact amount of elapsed time."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)}L)")


def floor_time(timestamp: str, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    return F.expr(f"timestamp_micros({_floored_micros_sql(timestamp, width)})")


def period_number(timestamp: str, width: timedelta) -> Column:
    """Return the index of the period containing `timestamp`. Consecutive periods differ by one."""
    return F.expr(_period_number_sql(timestamp, width))


def period_start(period_index: str, width: timedelta) -> Column:
    """Return a period's start timestamp. This is the inverse of `period_number`."""
    return F.expr(f"timestamp_micros(({period_index}) * {to_micros(width)}L)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.expr(_utc_date_sql(timestamp))


def bucket_start(timestamp: str, grain: str) -> Column:
    """Truncate `timestamp` to the start of its calendar bucket. Weeks start on Monday."""
    if validate_grain(grain) in FIXED_WIDTHS:
        return floor_time(timestamp, FIXED_WIDTHS[grain])
    return period_start(f"unix_date(trunc({_utc_date_sql(timestamp)}, '{grain}'))", DAY)


def local_day_start(timestamp: str, zone: str) -> Column:
    """Truncate `timestamp` to the start of its calendar day in `zone`, accounting for DST."""
    zone_id = ZoneInfo(zone).key
    return F.to_utc_timestamp(
        floor_time(f"from_utc_timestamp({timestamp}, '{zone_id}')", DAY), zone_id
    )


def explode_buckets(df: DataFrame, bucket_starts: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per named bucket, with `frequency` and `recorded_time` set.

    Grouping the result by those two columns aggregates every bucket size from a single scan.
    """
    id_cols = [
        name for name in df.columns if name not in ("frequency", "recorded_time")
    ]
    bucket_cols = [start.alias(name) for name, start in bucket_starts.items()]
    return df.unpivot(id_cols, bucket_cols, "frequency", "recorded_time")


def explode_grains(
    df: DataFrame, grains: Iterable[str] = GRAINS, time: str = "recorded_time"
) -> DataFrame:
    """Apply `explode_buckets` with the calendar bucket of the `time` column at each grain."""
    return explode_buckets(
        df, {grain: bucket_start(time, grain) for grain in validate_grains(grains)}
    )


def _floored_micros_sql(timestamp: str, width: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(width)}L))"


def _period_number_sql(timestamp: str, width: timedelta) -> str:
    return f"({_floored_micros_sql(timestamp, width)} div {to_micros(width)}L)"


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int({_period_number_sql(timestamp, DAY)}))"
