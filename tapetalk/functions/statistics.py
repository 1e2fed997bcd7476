"""Bivariate aggregates that return null when the statistic is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any two points are collinear, so a meaningful fit requires at least three.
MIN_PAIRS = 3


def is_non_constant(value: str) -> Column:
    """Return whether the group has multiple distinct values. Unlike a variance check, it is exact."""
    return F.expr(_is_non_constant_sql(value))


def pearson(x: str, y: str) -> Column:
    """Return the correlation of two non-null columns; null for too few rows or a constant column."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return _if_defined_sql(coefficient, x, y)


def slope(x: str, y: str) -> Column:
    """Return the least-squares slope of `y` on `x`; null for too few rows or a constant `x`."""
    return _if_defined_sql(f"try_divide(covar_pop({x}, {y}), var_pop({x}))", x)


def _if_defined_sql(statistic: str, *non_constant_cols: str) -> Column:
    is_defined = " AND ".join(
        [f"count(*) >= {MIN_PAIRS}", *map(_is_non_constant_sql, non_constant_cols)]
    )
    return F.expr(f"if({is_defined}, {statistic}, NULL)")


def _is_non_constant_sql(value: str) -> str:
    return f"min({value}) < max({value})"
