"""Tests for the skew-aware lookup join and temporary config overrides during scratch writes."""

from __future__ import annotations

import pytest

from tapetalk.operators.skew import join_skewed_groups
from tapetalk.session import overridden
from tapetalk.sources.scratch import materialize


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("key", ["id % 700", "if(id % 3 = 0, 0, id % 700)"])
def test_skew_join_matches_regular_join(spark, key, broadcast_limit):
    df = spark.range(3000).selectExpr("id", f"{key} AS key")
    groups = materialize(df.groupBy("key").count().filter("key % 5 = 0"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined = join_skewed_groups(df, groups, ["key"], "count").collect()
    assert sorted(joined) == sorted(df.join(groups, "key").collect())


def test_materialize_restores_session_config_and_checkpoint_dir(spark):
    original_state = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    materialize(spark.range(3))
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == original_state
