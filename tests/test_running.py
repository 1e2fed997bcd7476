"""Running aggregates are exact regardless of how the sorted rows are partitioned into slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tapetalk.operators.running import (
    ROWS_PER_SLICE_SETTING,
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tests.rows import make_dataframe, sorted_values


@pytest.fixture(params=[1, 80, 10_000])
def sliced(spark, request):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, request.param)
    return session


def test_running_aggregates_match_python_reference(sliced):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + list("abcdef")),
            rng.randrange(5),
            seq,
            rng.randrange(-9, 9),
        )
        for seq in range(300)
    ]
    expected = []
    for row in sorted(rows):
        preceding = [
            other[3] for other in sorted(rows) if other[0] == row[0] and other < row
        ]
        following = [other[3] for other in rows if other[0] == row[0] and other > row]
        last_large = [None, *(amount for amount in preceding if amount > 5)][-1]
        expected.append(
            (
                *row,
                sum(preceding),
                sum(following),
                last_large,
                max(preceding, default=None),
            )
        )
    result = with_running_aggregates(
        make_dataframe(sliced, "name string, time int, seq int, amount int", rows),
        ["name"],
        ["time", "seq"],
        before=running_sum("amount"),
        later=running_sum("amount", "after"),
        large=running_last("if(amount > 5, amount, NULL)"),
        peak=running_max("amount"),
    )
    assert sorted_values(result) == expected


def test_duplicate_rows_get_distinct_positions(sliced):
    df = make_dataframe(sliced, "time int", [(1,)] * 50 + [(0,), (2,)] * 5)
    numbered = with_running_aggregates(df, [], ["time"], position=running_sum("1"))
    times = [0] * 5 + [1] * 50 + [2] * 5
    assert sorted_values(numbered, "position", "time") == list(enumerate(times))


@pytest.mark.parametrize("seq", ["id", "7"], ids=["distinct rows", "copies"])
def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark, seq):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(40_000).selectExpr(
        "'hot' AS symbol", "0 AS time", f"{seq} AS seq"
    )
    numbered = with_running_aggregates(
        df, ["symbol"], ["time", "seq"], position=running_sum("1")
    )
    result_pdf = numbered.select("*", F.spark_partition_id().alias("task")).toPandas()
    assert list(result_pdf.sort_values(["seq", "position"]).position) == list(
        range(40_000)
    )
    assert result_pdf.task.value_counts(normalize=True).max() < 0.3
