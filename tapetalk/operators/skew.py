"""A skew-aware lookup join for inputs where a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.sources.scratch import fits_broadcast

MAX_HOT_KEYS = 20_000

# Groups up to this size cannot cause task skew, however small the whole input is.
_HOT_KEY_ROW_THRESHOLD = 250


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: Sequence[str], group_size: Column | str
) -> DataFrame:
    """Inner-join `df` to `groups`, a materialized or cached table with one row per `key`.

    `group_size` is the number of rows in a group. Hot groups, those with more than 1 / `MAX_HOT_KEYS`
    of all rows, are broadcast to avoid shuffling their rows; there are at most `MAX_HOT_KEYS` of
    them. Only the rows of the other groups are shuffled. `df` may be read twice.
    """
    key = list(key)
    if fits_broadcast(groups):
        return df.join(F.broadcast(groups), key)
    group_size = F.col(group_size) if isinstance(group_size, str) else group_size
    total_rows, max_group_size = groups.agg(
        F.zeroifnull(F.sum(group_size)), F.zeroifnull(F.max(group_size))
    ).first()
    threshold = max(_HOT_KEY_ROW_THRESHOLD, total_rows // MAX_HOT_KEYS)
    if max_group_size <= threshold:
        return df.join(groups, key)
    hot_groups = groups.filter(group_size > threshold)
    non_hot_rows = df.join(F.broadcast(hot_groups.select(*key)), key, "left_anti")
    return non_hot_rows.join(groups.filter(group_size <= threshold), key).union(
        df.join(F.broadcast(hot_groups), key)
    )
