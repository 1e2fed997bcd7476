"""Cluster near-duplicate documents using DartMinHash LSH and exact verification.

Two texts share an edge if their signatures match in a band and the weighted Jaccard similarity of
their word shingles meets the threshold. A class is a connected component of this graph.

Pairs within a bucket are never enumerated. Each bucket is merged into the *star* (candidate group)
of its most central member, the *hub*, so every candidate pair belongs to some star. Members are
compared with their hub first, which resolves a group of duplicates in linear time. In large stars,
distances from the hub also rule out groups that are too far apart to match. Only the remaining
unresolved members, flagged `stray`, are compared with the rest of the star. All comparisons run in
tiles of bounded size, each emitting a spanning forest.

See `documents` for how nulls, duplicate rows and other columns are handled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.llm.arrays import expand_counts
from tapetalk.llm.darts import band_hashes, dart_minhash, weighted_shingles
from tapetalk.llm.documents import (
    KEY,
    MAX_DOC_ID,
    digest,
    document_key,
    split_by_bloom_filter,
    unique_column_name,
    sanitized_text,
    with_texts,
)
from tapetalk.llm.words import chunks
from tapetalk.operators.graphs import connected_components
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.scratch import materialize, scratch_table

# Number of bins (rings) used to quantize the Jaccard distance from a hub, which lies in [0, 1].
_RINGS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The default bands miss about one in 20,000 pairs at exactly the default threshold.
    `block_weight` is the approximate shingle count per side of a tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    block_weight: int = 250_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.rows_per_band, self.block_weight
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")

    @property
    def least_overlap(self) -> float:
        """Minimum overlap as a fraction of two texts' combined weight, less a rounding tolerance."""
        return self.threshold / (1 + self.threshold) - 1e-12


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its class) and `class_size`.

    Case and the amount of whitespace are ignored. Texts shorter than a shingle match only equal
    texts, and all texts without words form one class. `class_size` counts rows.
    """
    class_id = F.nullif("leader.id", F.lit(MAX_DOC_ID)).alias("class_id")
    return _assign_representatives(docs, similarity).select(
        "doc_id", class_id, "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each class of `near_duplicate_classes`.

    Only documents that may have a row dropped are shuffled. The rest stay in their partitions.
    """
    is_representative = F.bool_or(F.struct(*KEY) == F.col("leader")).alias("leads")
    duplicate_keys = materialize(
        _assign_representatives(docs, similarity)
        .filter("class_size > 1")
        .groupBy(*KEY)
        .agg(F.count("*").alias("repeats"), is_representative)
        .filter("repeats > 1 OR NOT leads")
    )
    candidates, unaffected = split_by_bloom_filter(docs, duplicate_keys)
    # Use flat key columns rather than a struct so the deduplication and anti join share one shuffle.
    key_cols = [unique_column_name(docs, name) for name in KEY]
    deduplicated = (
        candidates.withColumns(dict(zip(key_cols, document_key())))
        .dropDuplicates(key_cols)
        .join(
            duplicate_keys.filter("NOT leads").select(*KEY).toDF(*key_cols),
            key_cols,
            "left_anti",
        )
    )
    return unaffected.union(deduplicated.drop(*key_cols))


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and its class's smallest key (`leader`). A `node` is a distinct text."""
    with scratch_table(_compute_signatures(docs, similarity)) as signatures:
        clustered = _cluster_nodes(signatures, docs, similarity)
        classes = clustered.groupBy("root").agg(
            F.min(F.struct(*KEY)).alias("leader"), F.sum("copies").alias("class_size")
        )
        node_classes = join_skewed_groups(
            clustered.drop(*KEY), materialize(classes), ["root"], "class_size"
        )
        doc_classes = join_skewed_groups(
            signatures.drop("buckets"),
            materialize(node_classes.drop("root")),
            ["node"],
            "copies",
        )
        return materialize(doc_classes.select("doc_id", *KEY, "leader", "class_size"))


def _cluster_nodes(
    signatures: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node with its smallest key, row count (`copies`) and connected component `root`."""
    nodes = signatures.groupBy("node").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("id"),
        *(F.first(name).alias(name) for name in ("tag", "weight", "buckets")),
    )
    with scratch_table(nodes) as nodes:
        stars = _build_candidate_stars(nodes)
        candidates, _ = split_by_bloom_filter(docs, stars)
        with scratch_table(with_texts(stars, candidates).drop(*KEY)) as members:
            roots = connected_components(_find_similarity_edges(members, similarity))
        return materialize(
            nodes.join(roots, "node", "left").select(
                "node", *KEY, "copies", F.coalesce("root", "node").alias("root")
            )
        )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's total shingle `weight` and its LSH bucket in each band."""

    @F.arrow_udf("weight double, buckets array<long>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        weights, buckets = [], []
        for _, texts in chunks(batch):
            shingle_sets = weighted_shingles(texts, similarity.shingle_words)
            signatures = dart_minhash(
                shingle_sets, similarity.bands * similarity.rows_per_band
            )
            weights.extend(shingle_sets.totals())
            buckets.extend(band_hashes(signatures, similarity.bands))
        fields = pa.array(weights, pa.float64()), pa.array(
            buckets, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(fields, ["weight", "buckets"])

    node = digest(sanitized_text()).alias("node")
    signature = signature_udf(sanitized_text()).alias("signature")
    doc_signatures = docs.select("doc_id", *document_key(), node, signature)
    return doc_signatures.select("doc_id", *KEY, "node", "signature.*")


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, once per distinct `hub` of its buckets.

    A bucket's hub is the member whose shared buckets have the largest total size. Among edited
    copies this is the original text, so nearly all of a group's buckets select the same hub.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    collisions = materialize(
        join_skewed_groups(node_buckets, bucket_sizes, ["bucket"], "count").select(
            "bucket", "node", centrality
        )
    )
    hubs = collisions.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("hub"),
        F.count("*").alias("count"),
    )
    memberships = join_skewed_groups(
        collisions, materialize(hubs), ["bucket"], "count"
    ).select("hub", "node")
    return materialize(
        memberships.distinct().join(nodes.select("node", *KEY, "weight"), "node")
    )


def _find_similarity_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough (`source`, `target`) edges to connect all similar texts within each star."""
    stars = materialize(_count_blocks(members, similarity, "blocks"))
    member_blocks = join_skewed_groups(members, stars, ["hub"], "size")
    member_blocks = member_blocks.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    # A single-block star fits in one tile, so every member can be a probe.
    small_stars = member_blocks.filter("blocks = 1").selectExpr(
        "hub",
        "block",
        "0 AS probe_block",
        "node",
        "text",
        "node = hub AS settled",
        "true AS stray",
        "true AS probe",
    )
    edges = materialize(_compare_tiles(small_stars, similarity))
    if stars.filter("blocks > 1").isEmpty():
        return edges
    large_stars = member_blocks.filter("blocks > 1")
    hub_distances = materialize(_compare_with_hubs(large_stars, similarity))
    edges = edges.union(
        hub_distances.filter("settled AND node != hub").select("hub", "node")
    )
    member_flags = materialize(
        _with_strays(_assign_anchors_and_cells(hub_distances), similarity)
    )
    if member_flags.filter("stray").isEmpty():
        return edges
    with (
        scratch_table(
            large_stars.drop("size").join(member_flags, ["hub", "node"])
        ) as large_stars,
        scratch_table(_prune_unmatched_members(large_stars, similarity)) as unmatched,
    ):
        return edges.union(
            materialize(
                _find_unmatched_member_edges(large_stars, unmatched, similarity)
            )
        )


def _compare_with_hubs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each member's binned distance to its hub (`ring`) and whether they match (`settled`)."""

    def compute_hub_distances(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        index = _ShingleIndex(tile, similarity)
        overlaps = index.overlaps(0)
        weight_sums = index.totals + index.totals[0]
        rings = (_RINGS * (1 - overlaps / (weight_sums - overlaps))).astype(np.int32)
        result_cols = {
            "ring": rings,
            "settled": overlaps >= similarity.least_overlap * weight_sums,
        }
        return pa.table(
            {name: tile[name] for name in ("hub", "node", "size")} | result_cols
        )[1:]

    passthrough_cols = "hub", "node", "size", "text"
    hubs = members.filter("node = hub").selectExpr(
        *passthrough_cols, "explode(sequence(0, blocks - 1)) AS block", "true AS probe"
    )
    return (
        hubs.union(members.selectExpr(*passthrough_cols, "block", "false AS probe"))
        .groupBy("hub", "block")
        .applyInArrow(
            compute_hub_distances,
            "hub binary, node binary, size long, ring int, settled boolean",
        )
    )


def _assign_anchors_and_cells(hub_distances: DataFrame) -> DataFrame:
    """Assign each non-hub member an `anchor`, a text known to be in the same class.

    The anchor is the matching hub with the largest star, or the member itself if no hub matches.
    Within a star, all `settled` members inherit the hub's anchor. A *cell* is the set of a star's
    members with the same ring and anchor.
    """
    largest_matching_hub = F.max(F.when(F.col("settled"), F.struct("size", "hub")))[
        "hub"
    ]
    anchors = hub_distances.groupBy("node").agg(
        F.coalesce(largest_matching_hub, "node").alias("anchor")
    )
    anchored = materialize(hub_distances.join(anchors, "node"))
    hubs = anchored.filter("node = hub").selectExpr("hub", "size", "anchor AS centre")
    return join_skewed_groups(
        anchored.filter("node != hub").drop("size"), hubs, ["hub"], "size"
    ).select(*hub_distances.columns, F.expr("if(settled, centre, anchor) AS anchor"))


def _with_strays(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set the `stray` flag on members that must be compared with the rest of their star.

    By the triangle inequality for Jaccard distance, similar texts are a bounded number of rings
    apart. For any two cells within that range that have different anchors, the smaller is flagged.
    This loses no edges, and avoids comparing a large group of duplicates with itself or with a
    distant group. Checking the two largest cells per ring is sufficient, because at least one of
    them has a different anchor from the cell being tested.
    """
    members = materialize(members)
    cell_key = ["hub", "ring", "anchor"]
    cells = members.groupBy(*cell_key, "size").agg(F.count("*").alias("crowd"))
    cells = materialize(cells.withColumn("own", F.struct("crowd", "ring", "anchor")))
    rank = F.row_number().over(Window.partitionBy("hub", "ring").orderBy(F.desc("own")))
    largest_cells = (
        cells.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy("hub", "size")
        .agg(F.collect_list("own").alias("largest"))
    )
    max_ring_gap = math.ceil(_RINGS * (1 - similarity.threshold) + 1e-6)
    is_larger_neighbor = f"other > own AND other.anchor != anchor AND abs(other.ring - ring) <= {max_ring_gap}"
    cell_flags = join_skewed_groups(
        cells.drop("size"), materialize(largest_cells), ["hub"], "size"
    ).selectExpr(
        *cell_key, "crowd", f"exists(largest, other -> {is_larger_neighbor}) AS stray"
    )
    flagged_members = join_skewed_groups(
        members, materialize(cell_flags), cell_key, "crowd"
    )
    return flagged_members.select("hub", "node", "settled", "stray")


def _count_blocks(
    members: DataFrame, similarity: SimilarityConfig, name: str
) -> DataFrame:
    """Return each star's row count as `size` and its block count in the column given by `name`."""
    num_blocks = F.least(
        F.ceil(F.sum("weight") / similarity.block_weight), F.count("*")
    )
    return members.groupBy("hub").agg(
        F.count("*").alias("size"), num_blocks.alias(name)
    )


def _find_unmatched_member_edges(
    members: DataFrame, unmatched: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges in large stars by comparing each `unmatched` block with each `members` block."""
    stars = materialize(_count_blocks(unmatched, similarity, "probe_blocks"))
    passthrough_cols = "node", "text", "settled", "stray"
    probes = join_skewed_groups(unmatched, stars, ["hub"], "size").selectExpr(
        "hub",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(xxhash64(node), probe_blocks) AS probe_block",
        *passthrough_cols,
        "true AS probe",
    )
    tiles = probes.select("hub", "block", "probe_block").distinct()
    candidates = members.join(tiles, ["hub", "block"]).selectExpr(
        *tiles.columns, *passthrough_cols, "false AS probe"
    )
    return _compare_tiles(probes.unionByName(candidates), similarity)


def _prune_unmatched_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep `stray` members that share enough shingles with their star to possibly match a member.

    The bound never drops a true match. It prunes texts that share only boilerplate, which would
    otherwise all be compared pairwise.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in chunks(batch["text"]):
                row_indices, shingle_hashes, weights = weighted_shingles(
                    texts, similarity.shingle_words
                )
                keys = {
                    name: batch[name].take(offset + row_indices)
                    for name in ("hub", "stray")
                }
                yield pa.record_batch(
                    keys | {"shingle": shingle_hashes.view(np.int64), "own": weights}
                )

    unshared_weights = (
        members.selectExpr("hub", "if(stray, node, NULL) AS stray", "text")
        .mapInArrow(
            explode_shingles, "hub binary, stray binary, shingle long, own double"
        )
        .groupBy("shingle", "hub")
        .agg(
            F.count("*").alias("holders"),
            F.max("stray").alias("node"),
            F.max("own").alias("own"),
        )
        .filter("holders = 1 AND node IS NOT NULL")
        .groupBy("hub", "node")
        .agg(F.sum("own").alias("own"))
    )
    stars = members.groupBy("hub").agg(
        F.count("*").alias("size"), F.min("weight").alias("least")
    )
    shared_weight = F.col("weight") - F.zeroifnull("own")
    return (
        join_skewed_groups(members.filter("stray"), materialize(stars), ["hub"], "size")
        .join(unshared_weights, ["hub", "node"], "left")
        .filter(
            shared_weight
            >= similarity.least_overlap
            * (F.col("weight") + F.greatest("least", shared_weight))
        )
        .select(*members.columns)
    )


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    grouped = tiles.groupBy("hub", "block", "probe_block")
    return grouped.applyInArrow(find_tile_edges, "source binary, target binary")


class _ShingleIndex:
    """Inverted index of a tile's shingles, sorted for binary search."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig) -> None:
        texts = tile["text"].cast(pa.binary()).to_pylist()
        self.sets = weighted_shingles(texts, similarity.shingle_words)
        self.totals = self.sets.totals()
        self.bounds = np.searchsorted(self.sets.owners, np.arange(len(tile) + 1))
        order = np.argsort(self.sets.elements)
        self.holders, self.elements, self.weights = (
            column[order] for column in self.sets
        )

    def overlaps(self, row: int) -> np.ndarray:
        """Return each text's weighted shingle overlap with the text at index `row`."""
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        starts = np.searchsorted(self.elements, self.sets.elements[row_slice], "left")
        ends = np.searchsorted(self.elements, self.sets.elements[row_slice], "right")
        shingle_indices, offsets = expand_counts(ends - starts)
        match_indices = starts[shingle_indices] + offsets
        shared_weights = np.minimum(
            self.sets.weights[row_slice][shingle_indices], self.weights[match_indices]
        )
        return np.bincount(
            self.holders[match_indices], shared_weights, len(self.totals)
        )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each `probe` with all rows in the tile and emit one edge per class it matches.

    `settled` rows are known to be in the hub's class. A probe already merged into that class is
    skipped if every row outside the class is flagged `stray`, since those rows find the same edges
    when they are probed.
    """
    tile = tile.sort_by([("settled", "descending")])
    matches_hub = tile["settled"].to_numpy()
    probes = np.flatnonzero(tile["probe"].to_numpy())
    unflagged_rows = np.flatnonzero(~tile["stray"].to_numpy())
    index = _ShingleIndex(tile, similarity)

    classes = np.where(matches_hub, -1, np.arange(len(tile)))
    sources, targets = [], []
    for probe in probes:
        if (
            classes[probe] == -1
            and not matches_hub[probe]
            and (classes[unflagged_rows] == -1).all()
        ):
            continue
        weight_sums = index.totals + index.totals[probe]
        is_similar = index.overlaps(probe) >= similarity.least_overlap * weight_sums
        matches = np.flatnonzero(is_similar & (classes != classes[probe]))
        matched_classes, first_indices = np.unique(classes[matches], return_index=True)
        sources += [probe] * len(matched_classes)
        targets += matches[first_indices].tolist()
        merged_classes = np.append(matched_classes, classes[probe])
        classes[np.isin(classes, merged_classes)] = merged_classes.min()
    endpoints = {"source": sources, "target": targets}
    return pa.table(
        {
            name: tile["node"].take(np.array(rows, int))
            for name, rows in endpoints.items()
        }
    )
