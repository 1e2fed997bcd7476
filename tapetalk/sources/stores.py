"""The candle, mention and post tables in an external store, accessed through a Spark data source.

These stores upsert by key but cannot aggregate rows or commit a job's progress, so they only
receive absolute totals, which makes writes idempotent. `StoreBackedTable` computes the totals from
the store's existing rows, and `MirroredTable` copies them from a keyed table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapetalk.schemas import ROLLUP_KEY
from tapetalk.session import PARQUET_TIMESTAMP_CONF, overridden
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.keyed_table import (
    KeyedTable,
    Progress,
    build_block_range_predicates,
    is_committed,
    filter_by_block_ranges,
)
from tapetalk.sources.scratch import cached
from tapetalk.sources.tables import LAYOUTS, WEEK_BLOCK_EXPR, TotalsTable

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Append-only file formats and the options each needs for a lossless round trip.
_FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
    "csv": _LOSSLESS_TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}

_STAGED = "store-staged"
_PUBLISHED = "store-published"

# The window already sorts rows by key, so sort aggregation avoids building hash tables.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


@dataclass(frozen=True)
class ConnectorTable:
    """A table behind a Spark connector whose appends upsert by primary key, such as Cassandra's.

    `columns` maps internal column names to the store's. `schema` is the read schema for formats
    that cannot supply their own.

    For append-only formats, set `latest_by` to the key columns. Writes then add a `written_at`
    timestamp, and reads deduplicate to the latest row per key.
    """

    spark: SparkSession
    columns: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "org.apache.spark.sql.cassandra"
    latest_by: Sequence[str] = ()
    schema: str | None = None

    def read(self) -> DataFrame:
        stored = self.versions()
        if self.latest_by:
            recency_window = Window.partitionBy(*self.latest_by).orderBy(
                F.desc("written_at")
            )
            stored = stored.withColumn(
                "age", F.row_number().over(recency_window)
            ).filter("age = 1")
        return stored.select(*self.columns)

    def versions(self) -> DataFrame:
        """Return all row versions with `written_at`, which is null if the store overwrites rows."""
        reader = self.spark.read.format(self.format)
        if self.format == "csv":
            # Null is written as an empty field and an empty string as "". The reader can only
            # distinguish them if `nullValue` is a sentinel that never occurs in the data.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        stored = reader.options(**self.options).load(schema=self.schema)
        written_at = (
            F.col("written_at") if self.latest_by else F.lit(None).cast("timestamp")
        )
        return stored.select(*self.columns.values(), written_at).toDF(
            *self.columns, "written_at"
        )

    def upsert(self, totals: DataFrame, progress: Progress | None = None) -> None:
        df = totals.select(*self.columns).toDF(*self.columns.values())
        if self.latest_by:
            df = df.withColumn("written_at", F.current_timestamp())
        with overridden(df.sparkSession, PARQUET_TIMESTAMP_CONF):
            df.write.format(self.format).options(**self.options).mode("append").save()


@dataclass(frozen=True)
class ServingStore:
    """A Spark data source and its `options`, where `{table}` is a placeholder for the table kind.

    `table_options` extends or overrides those options per table.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table(self, spark: SparkSession, kind: str) -> ConnectorTable:
        """Return the store's table for `kind`, which must be a key of `LAYOUTS`."""
        schema, key_cols, _ = LAYOUTS[kind]
        columns = {name: name for name in StructType.fromDDL(schema).names}
        options = {
            name: value.replace("{table}", kind) for name, value in self.options.items()
        }
        options |= self.table_options.get(kind, {})
        format_name = self.format.lower()
        if format_name not in _FILE_FORMATS:
            return ConnectorTable(spark, columns, options, self.format)
        versioned_schema = f"{schema}, written_at timestamp"
        return ConnectorTable(
            spark,
            columns,
            _FILE_FORMATS[format_name] | options,
            format_name,
            key_cols,
            versioned_schema,
        )

    def load(self, kind: str, df: DataFrame) -> None:
        """Upsert `df` (one row per key) into the `kind` table. Missing columns are set to null."""
        self.table(df.sparkSession, kind).upsert(
            df.to(StructType.fromDDL(LAYOUTS[kind][0]))
        )


class StoreBackedTable:
    """A table of the given `kind` stored only in `store`, with a write-ahead journal at `path`.

    `add` reads the existing totals from the store. Rereading them after a failure could
    double-count a partially written batch. The new totals are therefore committed to the journal
    first, along with the job's progress, and a restarted job republishes the same totals.

    Like a keyed table, it supports one writer at a time. All its jobs must use the same journal.
    """

    def __init__(
        self, spark: SparkSession, store: ServingStore, kind: str, path: str
    ) -> None:
        schema, key_cols, self._fold = LAYOUTS[kind]
        self.spark = spark
        self.path = path
        self._kind = kind
        self.store = store.table(spark, kind)
        self._journal = KeyedTable(spark, path, schema, key_cols)
        if self.store.format in _FILE_FORMATS:
            folder = self.store.options["path"]
            FileSystem(spark, folder).make_folder(folder)

    def progress(self) -> dict[str, int]:
        """Complete any interrupted write, then return the committed progress."""
        self._publish()
        return self._journal.progress()

    def add(self, partials: DataFrame, progress: Progress | None = None) -> DataFrame:
        committed = self.progress()
        if not is_committed(committed, progress):
            staged_progress = {
                **(progress or {}),
                _STAGED: committed.get(_STAGED, 0) + 1,
            }
            updates = partials.to(self._journal.schema)
            with cached(updates), overridden(
                updates.sparkSession, _SORT_AGGREGATE_CONF
            ):
                self._journal.replace(
                    self._fold(self._with_earlier(updates)), staged_progress
                )
            self._publish()
        return partials

    def _with_earlier(self, updates: DataFrame) -> DataFrame:
        """Union `updates` with the stored rows for its keys, scanning only its time ranges."""
        key_cols = list(self._journal.key)
        range_predicates = build_block_range_predicates(
            updates, WEEK_BLOCK_EXPR, "recorded_time"
        )
        if self._kind == "posts":
            # Any number of posts can share a key, so avoid shuffling text before deduplication.
            return updates.unionByName(
                filter_by_block_ranges(self.store.read(), range_predicates).join(
                    updates, key_cols, "left_semi"
                )
            )

        # If a plan references an unpivoted rollup twice, as the semi join above would, only the
        # first reference hits the cache and Spark recomputes the second. Instead, union rollups
        # with the stored rows and sort so each key's latest total directly follows its new rows.
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
        stored_in_range = filter_by_block_ranges(
            self.store.versions(), range_predicates
        ).filter(key_not_null)
        combined = updates.withColumn("is_new", F.lit(True)).unionByName(
            stored_in_range.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        recency_window = Window.partitionBy(*ROLLUP_KEY).orderBy(
            F.desc("is_new"), F.desc("written_at")
        )
        combined = combined.withColumn(
            "follows_new", F.lag("is_new", default=False).over(recency_window)
        )
        return combined.filter("is_new OR follows_new").select(*updates.columns)

    def _publish(self) -> None:
        committed = self._journal.progress()
        if committed.get(_STAGED, 0) > committed.get(_PUBLISHED, 0):
            self.store.upsert(self._journal.read())
            self._journal.advance({_PUBLISHED: committed[_STAGED]})


class MirroredTable:
    """A keyed table whose changed rows are replicated to a serving `store`.

    Rows are replicated even when the table skips a retried batch, since the first attempt may have
    failed between the two writes.
    """

    def __init__(self, table: KeyedTable, store: TotalsTable) -> None:
        self.spark, self.path = table.spark, table.path
        self.table, self.store = table, store

    def progress(self) -> dict[str, int]:
        return self.table.progress()

    def add(self, partials: DataFrame, progress: Progress | None = None) -> DataFrame:
        added = self.table.add(partials, progress)
        stored_in_range = self.table.read_near(added, "recorded_time")
        self.store.upsert(
            stored_in_range.join(added, list(self.table.key), "semi"), progress
        )
        return added
