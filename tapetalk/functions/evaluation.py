"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but avoid re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the expressions, which would parse each
    row once per predicate. Wrapping the expressions in a generator blocks this pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values)))
