"""A merge-on-read keyed table on plain Parquet, with atomic, idempotent writes.

Each write stores its rows in a new folder, called a layer, then publishes a versioned manifest
listing the live layers. Write cost therefore scales with the rows written rather than the table
size, and failed writes are invisible to readers. Reads merge the layers by key. Filters on key
columns are pushed down through the merge to the files.

Layers may be partitioned into blocks, such as weeks. Only blocks that appear in multiple layers
are then merged. The rest, which is most of a long history, are read without a shuffle.

The manifest also stores each writer's progress, such as a batch ID. Rows and progress are
committed atomically, which makes replaying a batch a no-op.

A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tapetalk.session import PARQUET_TIMESTAMP_CONF, overridden
from tapetalk.sources.filesystem import FileSystem

Progress = Mapping[str, int]

# This many layers of one generation are merged into one layer of the next. A long-running stream
# then keeps a logarithmic number of layers, and rewrites each row a logarithmic number of times.
LAYERS_PER_MERGE = 8

# Beyond this many ranges, a filter costs more to plan than it saves, so whole blocks are read.
_MAX_RANGES = 64

# How a layer's rows are merged with older rows that have the same key.
_LayerKind = Literal["added", "upserted", "inserted"]


@dataclass(frozen=True)
class _Layer:
    name: str
    kind: _LayerKind
    generation: int
    blocks: Sequence[int]

    @property
    def may_repeat_keys(self) -> bool:
        """Whether duplicate keys are possible. Partial aggregates are stored as is until merged."""
        return self.kind == "added" and self.generation == 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    layers: tuple[_Layer, ...] = ()
    progress: Progress = field(default_factory=dict)
    # The progress that the target table commits when it receives the rows of the latest move.
    last_move: Progress = field(default_factory=dict)


def is_committed(committed: Progress, progress: Progress | None) -> bool:
    """Check whether `progress` is non-empty and `committed` has reached all of its positions."""
    return bool(progress) and all(
        name in committed and position <= committed[name]
        for name, position in progress.items()
    )


def build_block_range_predicates(
    df: DataFrame, block: str, position: str
) -> dict[int, str]:
    """Build a SQL predicate for the min/max range of `position` in each `block` of `df`.

    `position` names an integer or timestamp column.
    """
    is_timestamp = df.schema[position].dataType == TimestampType()
    to_int, from_int = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    bounds = df.groupBy(F.expr(block)).agg(
        F.expr(f"min({to_int}({position}))"), F.expr(f"max({to_int}({position}))")
    )
    return {
        block_id: f"{position} BETWEEN {from_int}({low}L) AND {from_int}({high}L)"
        for block_id, low, high in bounds.collect()
    }


def filter_by_block_ranges(df: DataFrame, predicates: Mapping[int, str]) -> DataFrame:
    """Keep rows matching any predicate from `build_block_range_predicates`.

    Returns `df` unfiltered if there are more than `_MAX_RANGES` predicates.
    """
    if len(predicates) > _MAX_RANGES:
        return df
    return df.filter(" OR ".join(predicates.values()) or "false")


class KeyedTable:
    """A table stored at `path`, with one row per `key`.

    `fold` aggregates rows that share a key into one, and must be commutative and associative.
    Only `add` requires it. `block` is a SQL expression for a row's block number, which must be the
    same for rows that share a key, and should be calendar-based to bound the number of blocks.
    """

    # Generation of a layer that holds the whole table. Only `compact` rewrites such a layer.
    _BASE = -1
    # Generation of a layer that `move_to` has staged for transfer. It is never rewritten.
    _LEAVING = -2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        block: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = tuple(key)
        self._fold = fold
        self._block = block
        self._partition_by = ("block", *partition_by) if block else tuple(partition_by)
        self._file_order = tuple(dict.fromkeys([*self._partition_by, *key]))
        self._files = FileSystem(spark, self.path)
        self._manifest = _Manifest()

    def read(self, blocks: Container[int] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to `blocks`. Later writes do not affect it."""
        return self._combine(self._latest().layers, blocks)

    def read_last(self, min_rows: int) -> DataFrame:
        """Read enough of the highest blocks to return `min_rows` rows, or else the whole table."""
        layers = self._latest().layers
        blocks = sorted({block for layer in layers for block in layer.blocks})
        num_blocks = 1
        while True:
            df = self._combine(layers, blocks[-num_blocks:])
            if num_blocks >= len(blocks) or df.limit(min_rows).count() == min_rows:
                return df
            num_blocks *= 2

    def read_near(self, df: DataFrame, position: str) -> DataFrame:
        """Read the stored rows within the per-block ranges of `df`. May return extra rows.

        `position` names the integer or timestamp key column that defines the ranges.
        """
        predicates = build_block_range_predicates(df, self._block, position)
        return filter_by_block_ranges(self.read(predicates.keys()), predicates)

    def read_with(
        self, target: KeyedTable, blocks: Container[int] | None = None
    ) -> DataFrame:
        """Read this table merged with `target`, counting each row once even during a move."""
        manifest, target_manifest = self._latest(), target._latest()
        while (latest := self._latest()) != manifest:
            manifest, target_manifest = latest, target._latest()
        is_moved = is_committed(target_manifest.progress, manifest.last_move)
        layers = [
            x for x in manifest.layers if not is_moved or x.generation != self._LEAVING
        ]
        src_blocks, dst_blocks = (
            {
                block
                for layer in group
                for block in layer.blocks
                if blocks is None or block in blocks
            }
            for group in (layers, target_manifest.layers)
        )
        df = self._combine(layers, src_blocks).union(
            target._combine(target_manifest.layers, src_blocks)
        )
        return target._combine(
            target_manifest.layers, dst_blocks - src_blocks
        ).unionByName(self._fold(df))

    def progress(self) -> dict[str, int]:
        """Return the highest committed position for each progress key."""
        return dict(self._latest().progress)

    def add(self, partials: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Merge partial aggregates into the table by key, and return them for cheap rereading.

        Like every write, this is a no-op if `progress` has already been committed.
        """
        if self._fold is None:
            raise TypeError(f"the table at {self.path} has no rule for adding rows up")
        return self._append(partials, "added", progress)

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Insert or replace rows by key. `df` must have one row per key."""
        self._append(df, "upserted", progress)

    def insert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append `df` as is. An insert-only table is read without a shuffle."""
        self._append(df, "inserted", progress)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table with `df`."""
        manifest = self._latest()
        if not is_committed(manifest.progress, progress):
            self._commit(
                manifest, [self._write(manifest, df, "inserted", self._BASE)], progress
            )

    def advance(self, progress: Progress) -> None:
        """Commit `progress` without changing any data."""
        manifest = self._latest()
        self._commit(manifest, manifest.layers, progress)

    def move_to(self, target: KeyedTable, condition: Column) -> None:
        """Add the rows matching `condition` to `target`, and only then remove them from this table.

        The rows are first staged in a separate layer. If the move fails after that, the next call
        first completes it with exactly those rows, regardless of any writes in between.
        """
        if self._files.uri(self.path) == target._files.uri(target.path):
            raise ValueError(f"the table at {self.path} cannot move rows to itself")
        self._finish_move(target)
        manifest = self._latest()
        df = self._combine(manifest.layers)
        if df.filter(condition).isEmpty():
            return
        layers = [
            self._write(manifest, df.filter(condition), "inserted", self._LEAVING),
            self._write(
                manifest, df.filter(~condition.eqNullSafe(True)), "inserted", self._BASE
            ),
        ]
        move_key = next(iter(manifest.last_move), f"moves/{uuid.uuid4().hex}")
        self._commit(
            replace(manifest, last_move={move_key: manifest.version + 1}), layers, None
        )
        self._finish_move(target)

    def compact(self) -> None:
        """Rewrite the table as a single layer sorted by key.

        It can then be read without a shuffle, and a lookup touches only one or two files.
        """
        manifest = self._latest()
        if any(layer.generation == self._LEAVING for layer in manifest.layers):
            raise RuntimeError(
                f"finish moving rows out of {self.path} before compacting it"
            )
        df = self._with_block(self._combine(manifest.layers))
        partitioned = df.repartitionByRange(*self._file_order)
        self._commit(
            manifest, [self._write(manifest, partitioned, "inserted", self._BASE)], None
        )

    def unused_folders(self) -> list[str]:
        """List the folders of layers that were superseded or never committed.

        The table never deletes data, since a reader may still be using an older version. A retention
        policy can remove these folders once they are older than the longest read or write.
        """
        live_names = {f"layer={layer.name}" for layer in self._latest().layers}
        folders = self._files.folders(f"{self.path}/data/layer=*")
        return [
            folder for folder in folders if folder.rsplit("/", 1)[-1] not in live_names
        ]

    def _finish_move(self, target: KeyedTable) -> None:
        manifest = self._latest()
        if manifest.layers and manifest.layers[0].generation == self._LEAVING:
            staged, *remaining = manifest.layers
            # These rows have unique keys, so they are written as an already merged layer.
            target._append(
                self._combine([staged]), "added", manifest.last_move, generation=1
            )
            self._commit(manifest, remaining, None)

    def _append(
        self,
        df: DataFrame,
        kind: _LayerKind,
        progress: Progress | None,
        generation: int = 0,
    ) -> DataFrame:
        manifest = self._latest()
        if is_committed(manifest.progress, progress):
            return df
        new_layer = self._write(manifest, df, kind, generation)
        layers = [*manifest.layers, new_layer]
        while len(layers) >= LAYERS_PER_MERGE:
            latest = layers[-LAYERS_PER_MERGE:]
            if len({(layer.kind, layer.generation) for layer in latest}) > 1:
                break
            merged = self._write(
                manifest, self._combine(latest), kind, latest[0].generation + 1
            )
            layers[-LAYERS_PER_MERGE:] = [merged]
        self._commit(manifest, layers, progress)
        return self._scan([new_layer]).drop("layer", "block")

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("layer", "string").add("block", "long")
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(self._folder(layer) for layer in layers))

    def _combine(
        self, layers: Sequence[_Layer], block_filter: Container[int] | None = None
    ) -> DataFrame:
        layer_counts = Counter(block for layer in layers for block in layer.blocks)
        blocks = {
            block
            for block in layer_counts
            if block_filter is None or block in block_filter
        }
        blocks_to_merge = {block for block in blocks if layer_counts[block] > 1}
        for layer in layers:
            if layer.may_repeat_keys:
                blocks_to_merge |= blocks.intersection(layer.blocks)

        def read_blocks(block_ids: set[int], merge: bool) -> DataFrame:
            matching_layers = [
                layer for layer in layers if not block_ids.isdisjoint(layer.blocks)
            ]
            df = self._scan(matching_layers)
            if len(block_ids) < len(layer_counts):
                df = df.filter(f"block IN ({', '.join(map(str, sorted(block_ids)))})")
            return (
                self._merge(df, matching_layers)
                if merge
                else df.selectExpr(*self.schema.names)
            )

        groups = [(blocks - blocks_to_merge, False), (blocks_to_merge, True)]
        if not blocks:
            return self._conform(self.spark.range(0).drop("id").limit(0))
        return reduce(
            DataFrame.union, (read_blocks(ids, merge) for ids, merge in groups if ids)
        )

    def _merge(self, df: DataFrame, layers: Sequence[_Layer]) -> DataFrame:
        upsert_layers = [layer.name for layer in layers[1:] if layer.kind == "upserted"]
        if upsert_layers:
            # Layer names sort in commit order. An upsert supersedes earlier rows with the same key.
            name = F.col("layer")
            latest_upsert = F.max(F.when(name.isin(upsert_layers), name).otherwise(""))
            df = df.withColumn(
                "live", name >= latest_upsert.over(Window.partitionBy(*self.key))
            )
            df = df.filter("live")
        df = df.selectExpr(*self.schema.names)
        if all(layer.kind != "added" for layer in layers):
            return df
        return self._fold(df).selectExpr(*self.schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{column.name}`' if column.name in input_columns else 'NULL'} "
                f"AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self.schema
            )
        )

    def _write(
        self, manifest: _Manifest, df: DataFrame, kind: _LayerKind, generation: int = 0
    ) -> _Layer:
        missing = set(self.key) - set(df.columns)
        if missing:
            raise ValueError(
                f"rows for {self.path} lack the key columns {sorted(missing)}"
            )
        layer = _Layer(
            f"v{manifest.version + 1:012d}-{uuid.uuid4().hex}", kind, generation, [0]
        )
        sorted_df = self._with_block(self._conform(df)).sortWithinPartitions(
            *self._file_order
        )
        with overridden(sorted_df.sparkSession, PARQUET_TIMESTAMP_CONF):
            sorted_df.write.parquet(
                self._folder(layer), partitionBy=list(self._partition_by)
            )
        if not self._block:
            return layer
        entries = (
            name.partition("=") for name in self._files.names(self._folder(layer))
        )
        return replace(
            layer, blocks=[int(value) for name, _, value in entries if name == "block"]
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        if not self._block:
            return df
        return df.selectExpr("*", f"coalesce(bigint({self._block}), 0) AS block")

    def _commit(
        self, manifest: _Manifest, layers: Sequence[_Layer], progress: Progress | None
    ) -> None:
        positions = dict(manifest.progress)
        for name, position in (progress or {}).items():
            positions[name] = max(position, positions.get(name, position))
        new_manifest = _Manifest(
            manifest.version + 1, tuple(layers), positions, manifest.last_move
        )
        manifest_json = json.dumps(asdict(new_manifest))
        self._files.publish_text(
            self._manifest_path(new_manifest.version), manifest_json
        )
        self._manifest = new_manifest

    def _latest(self) -> _Manifest:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = self._manifest.version, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._manifest.version:
            raw_manifest = json.loads(
                self._files.read_text(self._manifest_path(version))
            )
            layers = tuple(_Layer(**layer) for layer in raw_manifest["layers"])
            self._manifest = _Manifest(**raw_manifest | {"layers": layers})
        return self._manifest

    def _folder(self, layer: _Layer) -> str:
        return f"{self.path}/data/layer={layer.name}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}.json"
