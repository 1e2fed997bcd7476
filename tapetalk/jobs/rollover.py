"""Keep the live post and mention tables small by moving old rows to history tables.

The post job writes only to the live tables, so a late-arriving post adds old rows to them again.
The next rollover adds its counts to the historical totals and upserts the post by key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapetalk.functions.grains import GRAINS, bucket_start
from tapetalk.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class PostTables:
    """The post and mention tables of one storage tier: live or history."""

    posts: KeyedTable
    mentions: KeyedTable


def roll_over(live: PostTables, history: PostTables, cutoff: datetime) -> None:
    """Move posts older than `cutoff`, and mention buckets closed by then, to the history tables.

    Mention rows with an unknown frequency have no known end and stay in the live table. Run only
    while the post job is stopped. It is idempotent, and a rerun completes any failed run.
    """
    if cutoff.utcoffset() is None:
        raise ValueError("the cutoff needs a time zone")
    cutoff_sql = f"TIMESTAMP_LTZ'{cutoff.isoformat()}'"
    live.posts.move_to(history.posts, F.expr(f"recorded_time < {cutoff_sql}"))
    live.mentions.move_to(history.mentions, _bucket_ended_by(cutoff_sql))


def _bucket_ended_by(cutoff_sql: str) -> Column:
    """Match buckets before the one containing the cutoff, in a form that supports scan pushdown."""
    predicates = (
        (F.col("frequency") == grain)
        & (F.col("recorded_time") < bucket_start(cutoff_sql, grain))
        for grain in GRAINS
    )
    return reduce(or_, predicates)
