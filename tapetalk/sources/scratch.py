"""Intermediate results stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.session import PARQUET_TIMESTAMP_CONF, overridden
from tapetalk.sources.filesystem import FileSystem

MAX_BROADCAST_ROWS = 200_000

# Shuffle files are not read again after the write, so Spark can clean them up immediately.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder that lasts until the application exits."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent, "tapetalk")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back.

    This truncates lineage and gives the optimizer accurate size statistics, so a downstream join
    broadcasts the result if it is small and shuffles it otherwise.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for a `with` block and delete its files on exit."""
    spark = rows.sparkSession
    parent = shared_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent, "tapetalk") as folder:
        yield _write_and_read(rows, folder)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with overridden(spark, PARQUET_TIMESTAMP_CONF | _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for a `with` block. Leaves no files behind, so it suits streaming jobs."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count `rows` and add a broadcast hint if there are at most `MAX_BROADCAST_ROWS`."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether materialized `rows` fit within the session's auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()
