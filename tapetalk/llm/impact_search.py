"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size. Within a shard, the postings of each
dimension are grouped into segments of equal quantized value. A batch of queries shares one scan of
the segments, in descending order of score impact, which gives each query an upper bound on every
vector's score. A query terminates early once its bounds prune all but a few candidates, which are
then scored exactly. Work is split into tiles of one shard and one block of queries, and the
per-shard top-k results are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.llm.arrays import expand_counts
from tapetalk.sources.scratch import materialize

COMPONENTS_PER_BLOCK = 1 << 19

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LONG = np.iinfo(np.int64)
_IMPACT_LEVELS = 32
_PROOF_ATTEMPTS = 8
_RESCORE_FRACTION = 1 / 16
# Number of (query, vector) pairs per shared segment scan and per batch of upper bounds.
_PAIRS_PER_SCAN = 1 << 21
_PAIRS_PER_PROOF = 1 << 17
_INDEX_SCHEMA = (
    "shard long, vec_ids array<long>, components array<long>, postings array<int>, "
    "segments array<struct<dimension: int, low: long, high: long, size: int>>"
)


def quantize_embeddings(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to a `vector` of floor(`scale` * x).

    Rows are dropped if the id, the embedding or a component is null, or if a scaled component is
    not finite or overflows a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        scaled, lambda x: F.abs(x) < 2.0**63
    )
    return embeddings_df.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(
    vectors_df: DataFrame, shard_components: int = COMPONENTS_PER_BLOCK
) -> DataFrame:
    """Deduplicate and index the output of `quantize_embeddings`, returning one row per shard.

    The result is an ordinary DataFrame that can be saved and searched later.
    """
    sharded_df, _ = _assign_blocks(vectors_df, shard_components, "shard")
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(_build_shard_index, _INDEX_SCHEMA)
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    `queries_df` is the output of `quantize_embeddings`. Ties are broken by the smaller id, and
    vectors with the query's own id are excluded. The shorter of two vectors is zero-padded, so an
    empty vector scores 0. Different queries with the same id share one ranking. Scores are clamped
    to the range of a long. The result is empty if there are no candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks_df, num_blocks = _assign_blocks(queries_df, block_components, "block")
    num_shards = index_df.agg(F.zeroifnull(F.max("shard"))).first()[0] + 1
    num_tasks = min(
        num_shards * num_blocks,
        int(index_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS)),
    )

    def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, F.explode(F.expr(f"sequence(0L, {num_replicas - 1})"))
        )
        # Tiles are small but compute-heavy, so assign them round-robin instead of coalescing by size.
        assigned_df = replicated_df.withColumn(
            "task", F.expr(f"int((shard * {num_blocks} + block) % {num_tasks})")
        )
        return assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(shard):
            reader = Shard(shard)
            for batch in _split_batches(block, _PAIRS_PER_SCAN // len(reader.ids)):
                vectors = _to_matrix(batch["vector"], reader.vectors.shape[1])
                results += reader.best(batch["vec_id"].to_numpy(), vectors, k)
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(index_df, "block", num_blocks)
        .cogroup(group_by_tile(query_blocks_df, "shard", num_shards))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_blocks(
    vectors_df: DataFrame, block_components: int, block_col: str
) -> tuple[DataFrame, int]:
    """Deduplicate vectors and hash them into blocks of about `block_components` components.

    Return the vectors with their block id in `block_col`, and the number of blocks.
    """
    vectors_df = materialize(vectors_df.select("vec_id", "vector").distinct())
    num_rows, width = vectors_df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    num_blocks = max(1, math.ceil(num_rows * width / block_components))
    return (
        vectors_df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _split_batches(rows: pa.Table | np.ndarray, batch_size: int) -> list:
    """Split `rows` into batches of `batch_size`, with a minimum of one row per batch."""
    batch_size = max(batch_size, 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert `vectors` to a matrix, truncating or zero-padding each row to `width` components."""
    rows, columns = expand_counts(pc.list_value_length(vectors).to_numpy())
    in_bounds = columns < width
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def _build_shard_index(shard: pa.Table) -> pa.Table:
    """Build a shard's index row: vectors sorted by id, and their nonzero components as segments."""
    shard = shard.sort_by("vec_id")
    vectors = _to_matrix(
        shard["vector"], pc.max(pc.list_value_length(shard["vector"])).as_py()
    )
    rows, dimensions = np.nonzero(vectors)
    values = vectors[rows, dimensions]
    quantization_step = np.abs(values).max(initial=0) // _IMPACT_LEVELS + 1
    impacts = 2 * (np.abs(values) // quantization_step) + (values > 0)
    segment_keys = dimensions * 2 * _IMPACT_LEVELS - impacts
    order = np.argsort(segment_keys, kind="stable")
    _, segment_starts, sizes = np.unique(
        segment_keys[order], return_index=True, return_counts=True
    )
    segments = pa.record_batch(
        {
            "dimension": dimensions[order][segment_starts].astype(np.int32),
            "low": np.minimum.reduceat(values[order], segment_starts),
            "high": np.maximum.reduceat(values[order], segment_starts),
            "size": sizes.astype(np.int32),
        }
    )
    arrays = {
        "vec_ids": shard["vec_id"].combine_chunks(),
        "components": pa.array(vectors.ravel()),
        "postings": pa.array(rows[order].astype(np.int32)),
        "segments": segments.to_struct_array(),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"shard": shard["shard"][:1]} | list_columns)


class Shard:
    """A searchable in-memory shard, loaded from one row of the index."""

    def __init__(self, row: pa.Table) -> None:
        self.ids, components, postings = (
            row[name][0].values.to_numpy()
            for name in ("vec_ids", "components", "postings")
        )
        self.vectors = components.reshape(len(self.ids), -1)
        self.dimensions, self.lows, self.highs, self.sizes = (
            field.to_numpy() for field in row["segments"][0].values.flatten()
        )
        self.magnitudes = np.maximum(-self.lows, self.highs)
        self.largest = self.magnitudes.max(initial=0)
        self.postings = np.split(postings, np.cumsum(self.sizes))

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` in this shard as three rows: query id, vector id and score."""
        # Self-matches are excluded after pruning, so increase k to compensate for them.
        self_match_counts = np.searchsorted(
            self.ids, query_ids, "right"
        ) - np.searchsorted(self.ids, query_ids)
        rows = np.arange(len(self.ids), dtype=np.int32)
        candidates_per_query = self.possible_members(
            queries, rows, k + int(self_match_counts.max())
        )
        for query_id, query, candidates in zip(
            query_ids, queries, candidates_per_query
        ):
            candidates = candidates[self.ids[candidates] != query_id]
            scores = self._scores(candidates, query)
            top_k = np.argsort(~scores, kind="stable")[:k]
            yield np.stack(
                [
                    np.full(len(top_k), query_id),
                    self.ids[candidates[top_k]],
                    scores[top_k],
                ]
            )

    def possible_members(
        self, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> list[np.ndarray] | np.ndarray:
        """Prune rows that cannot reach the top `k` from `candidates` (ascending row indices).

        For a matrix of queries, return a list with the remaining candidates of each query.
        """
        if queries.ndim == 1:
            return self.possible_members(queries[None], candidates, k)[0]
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        coefficients = queries / query_norms[:, None]
        weights = np.linalg.norm(coefficients, axis=0)
        # By Cauchy-Schwarz, a vector's residual adds at most `residual_scale` times its weighted norm.
        residual_scale = np.linalg.norm(
            coefficients / np.where(weights, weights, 1), axis=1
        )
        coefficients = np.column_stack([coefficients, residual_scale]).astype(
            np.float32
        )

        max_candidates = max(k, _RESCORE_FRACTION * len(self.ids))
        batch_size = _PAIRS_PER_PROOF // max(len(self.ids), k * len(weights))
        candidate_masks = np.ones((len(queries), len(candidates)), bool)
        needs_pruning = np.full(len(queries), len(candidates) > max_candidates)
        for approximations, is_last in self._read(weights, candidates):
            for batch in _split_batches(np.flatnonzero(needs_pruning), batch_size):
                upper_bounds = coefficients[batch] @ approximations
                thresholds = (
                    self._bars(queries[batch], candidates, upper_bounds, k)
                    / query_norms[batch]
                )
                candidate_masks[batch] = (
                    upper_bounds >= thresholds.astype(np.float32)[:, None]
                )
                needs_pruning[batch] = [
                    np.count_nonzero(candidate_masks[query_idx]) > max_candidates
                    for query_idx in batch
                ]
                # If the bounds are too loose for this whole batch, defer the rest to the next step.
                if needs_pruning[batch].all() and not is_last:
                    break
            if not needs_pruning.any():
                break
        return [candidates[mask] for mask in candidate_masks]

    def _read(
        self, weights: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Scan the segments in a few steps, by descending impact given per-dimension `weights`.

        Each step yields a matrix and a flag marking the last step. The matrix has a column for each
        of `rows`: the quantized components read so far, then a bound on the weighted residual norm.
        """
        impacts = weights[self.dimensions] * self.magnitudes
        midpoints = self.lows / 2 + self.highs / 2
        quantization_errors = weights[self.dimensions] * (self.highs - midpoints)
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        cumulative_sizes = np.cumsum(self.sizes[order])
        # Pruning cost is independent of the number of postings, so sparse shards use fewer steps.
        step_boundaries = np.linspace(0, self.vectors.size, _PROOF_ATTEMPTS + 1)
        steps = list(
            filter(
                len,
                np.split(
                    order, np.searchsorted(cumulative_sizes, step_boundaries, "right")
                ),
            )
        )

        def concat_postings(segments: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [self.postings[segment] for segment in segments.tolist()]
            )

        def repeat_per_posting(values: np.ndarray, segments: np.ndarray) -> np.ndarray:
            return np.repeat(values[segments], self.sizes[segments])

        squared_residuals = np.zeros(len(self.ids))
        for segments in steps:
            squared_residuals += np.bincount(
                concat_postings(segments),
                repeat_per_posting(impacts**2, segments),
                len(squared_residuals),
            )
        rounding_margin = (
            2
            * (len(weights) + 4)
            * np.finfo(np.float32).eps
            * np.sqrt(squared_residuals)
        )

        approximations = np.zeros((len(weights) + 1, len(self.ids)), np.float32)
        row_selector = slice(None) if len(rows) == len(self.ids) else rows
        for segments in steps:
            postings = concat_postings(segments)
            approximations[repeat_per_posting(self.dimensions, segments), postings] = (
                repeat_per_posting(midpoints, segments)
            )
            squared_residuals -= np.bincount(
                postings,
                repeat_per_posting(impacts**2 - quantization_errors**2, segments),
                len(squared_residuals),
            )
            approximations[-1] = np.sqrt(squared_residuals.clip(0)) + rounding_margin
            yield approximations[:, row_selector], False
        # Fall back to exact vectors, since an outlier can make quantization too coarse for pruning.
        approximations[:-1], approximations[-1] = self.vectors.T, rounding_margin
        yield approximations[:, row_selector], True

    def _bars(
        self, queries: np.ndarray, rows: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's kth best score, for use as a pruning threshold.

        The minimum of any `k` exact scores is a valid bound.
        """
        top_rows = rows[np.argpartition(upper_bounds, -k)[:, -k:]]
        thresholds = self._scores(top_rows, queries[:, :, None]).min(axis=(1, 2))
        # Scores below the range of a long are clamped to its minimum, so they all tie.
        return np.where(thresholds > _LONG.min, thresholds, -np.inf)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(query.astype(float)).sum() < 2.0**62:
            return self.vectors[rows] @ query
        unclamped_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return unclamped_scores.clip(_LONG.min, _LONG.max).astype(np.int64)
