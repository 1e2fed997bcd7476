"""Strict numeric parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade timestamps have at most 13 digits; longer values use a unit finer than milliseconds.
MILLIS_LIMIT = 10**13

# Spark's cast alone would also accept whitespace, NaN, hexadecimal floats and a trailing "d".
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_MILLIS_PATTERN = r"\A[0-9]{1,13}\z"


def finite_test(name: str) -> str:
    """Build a SQL predicate that is false where the column `name` is null, NaN or infinite.

    Simple comparisons allow predicate pushdown to the Parquet scan. Spark sorts NaN above infinity.
    """
    return (
        f"({name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf'))"
    )


def all_finite(*names: str) -> Column:
    """Return whether all the named columns are finite."""
    return F.expr(" AND ".join(map(finite_test, names)))


def finite_or_null(name: str) -> Column:
    """Replace non-finite values in the column `name` with null."""
    return F.expr(f"if({finite_test(name)}, {name}, NULL)")


def double_to_sortable_long(name: str) -> Column:
    """Encode the finite double `name` as a long, preserving order even for adjacent values.

    The encoding is the binary exponent followed by the 52-bit mantissa. Scaling by a power of two
    is exact, and the three linear segments correct for `log2` rounding across a power of two.
    """
    exponent = f"least(greatest(floor(log2(abs({name}))), -1022), 1023)"
    scaled = f"(abs({name}) * pow(2, -{exponent}))"
    mantissa = (
        f"bigint(least(2 * ({scaled} - 1), {scaled} - 1, {scaled} / 2) * {1 << 52})"
    )
    return F.expr(
        f"bigint(signum({name})) * (shiftleft({exponent} + 1024, 52) + {mantissa})"
    )


def try_parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, or return null. May overflow to infinity."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def try_parse_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 digits of epoch milliseconds as a timestamp, returning null if invalid."""
    return F.timestamp_millis(
        F.when(text.rlike(_MILLIS_PATTERN), text.try_cast("long"))
    )


def validate_count(value: int, name: str, minimum: int = 0) -> int:
    """Return `value`, raising `ValueError` unless it is an integer of at least `minimum`."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}; got {value!r}"
        )
    return value
