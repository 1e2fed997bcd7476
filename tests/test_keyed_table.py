"""Keyed table writes are atomic and idempotent, and readers get snapshot isolation."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapetalk.operators.dashboard import latest_posts
from tapetalk.schemas import POST_SCHEMA
from tapetalk.sources import keyed_table
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.stores import ConnectorTable
from tapetalk.sources.tables import blocks_between, post_table
from tests.rows import at, make_dataframe, values

SCHEMA = "name string, total bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("total").alias("total"))

    return lambda: KeyedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ["name"], fold=sum_by_name
    )


@pytest.fixture
def rows(spark):
    return lambda **totals: make_dataframe(spark, SCHEMA, totals.items())


def read_totals(table) -> dict[str, int]:
    records = values(table.read())
    assert len(records) == len(dict(records))
    return dict(records)


def test_new_table_is_empty(open_table):
    assert read_totals(open_table()) == {}


def test_upsert_supersedes_only_earlier_writes(open_table, rows):
    table = open_table()
    table.replace(rows(a=1, b=1, c=1))
    table.add(rows(a=10, b=10))
    table.upsert(rows(a=100, d=100))
    table.add(rows(a=1000))
    assert read_totals(open_table()) == {"a": 1100, "b": 11, "c": 1, "d": 100}


def test_already_committed_batch_is_skipped(open_table, rows):
    for job, batch in [("x", 0), ("x", 0), ("x", 1), ("y", 0), ("x", 0)]:
        open_table().add(rows(a=1), {job: batch})
    assert read_totals(open_table()) == {"a": 3}
    assert open_table().progress() == {"x": 1, "y": 0}


def test_failed_write_leaves_rows_and_progress_unchanged(spark, open_table, rows):
    table = open_table()
    table.replace(rows(a=1))
    fail_on_last_row_expr = "if(id < 7, id, raise_error('disk')) AS total"
    failing_df = spark.range(8).selectExpr("'a' AS name", fail_on_last_row_expr)
    for write in (table.add, table.upsert, table.replace):
        with pytest.raises(Exception, match="disk"):
            write(failing_df, {"job": 0})
    assert (read_totals(open_table()), open_table().progress()) == ({"a": 1}, {})


def test_compaction_preserves_rows_progress_and_snapshots(open_table, rows):
    table = open_table()
    table.add(rows(a=1), {"job": 0})
    table.add(rows(a=2, b=5), {"job": 1})
    snapshot = table.read()
    table.compact()
    table.add(rows(a=2, b=5), {"job": 1})
    assert read_totals(table) == dict(values(snapshot)) == {"a": 3, "b": 5}
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("write, expected", [("add", 121), ("upsert", 6)])
def test_small_writes_are_merged_into_few_layers(
    monkeypatch, open_table, rows, write, expected
):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_MERGE", 2)
    table = open_table()
    table.replace(rows(a=100, untouched=7))
    for amount in range(1, 7):
        getattr(table, write)(rows(a=amount))
    assert read_totals(open_table()) == {"a": expected, "untouched": 7}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3


def test_write_rejects_missing_key_column(open_table, rows):
    with pytest.raises(ValueError, match="name"):
        open_table().add(rows(a=1).drop("name"))


def test_connector_table_maps_column_names(spark, tmp_path, rows):
    options = {"path": str(tmp_path / "store")}
    table = ConnectorTable(
        spark, {"name": "symbol", "total": "count"}, options, format="parquet"
    )
    table.upsert(rows(a=1))
    assert spark.read.parquet(options["path"]).columns == ["symbol", "count"]
    assert read_totals(table) == {"a": 1}


@pytest.fixture
def live_posts(spark, tmp_path):
    """Return a table of ten weekly posts in which the latest post has just been updated."""
    weeks = [at("2024-01-05") + timedelta(weeks=week) for week in range(10)]
    table = post_table(spark, str(tmp_path))
    table.replace(
        make_dataframe(
            spark, POST_SCHEMA, [("ab", time, "old", None) for time in weeks]
        )
    )
    table.add(make_dataframe(spark, POST_SCHEMA, [("ab", weeks[-1], "new", 1)]))
    return table


def test_latest_posts_does_not_shuffle_unmodified_partitions(live_posts, capsys):
    latest_df = latest_posts(live_posts.read(), 2)
    latest_df.explain("formatted")
    plan = capsys.readouterr().out
    unmodified_branch, merged_branch = plan.split("Union", 1)[1].split("Scan parquet")[
        :2
    ]
    assert "Exchange" not in unmodified_branch and "Exchange" in merged_branch
    assert [line[-8:] for line in plan.splitlines() if "PartitionFilters" in line][
        1
    ] == "= 2827)]"
    assert values(latest_df, "content") == [("new",), ("old",)]


def test_time_range_read_prunes_partitions_and_files_have_time_statistics(live_posts):
    range_df = live_posts.read(blocks_between(at("2024-01-12"), at("2024-01-20")))
    scanned_files = values(range_df.select(F.input_file_name()))
    assert len(scanned_files) == 2
    assert (
        pq.read_metadata(scanned_files[0][0]).row_group(0).column(1).statistics.min.year
        == 2024
    )


@pytest.mark.parametrize("wanted, weeks", [(1, 1), (3, 4), (99, 10)])
def test_read_last_finds_latest_posts_from_recent_partitions_only(
    live_posts, wanted, weeks
):
    recent = live_posts.read_last(wanted)
    assert recent.count() == weeks
    assert values(latest_posts(recent, wanted)) == values(
        latest_posts(live_posts.read(), wanted)
    )
