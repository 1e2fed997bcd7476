"""Deduplicate passages across a corpus using a compacted De Bruijn graph.

Every window of `width` words is an edge of the graph, and a document is a walk along its edges.

1. *Seeds.* Identical windows share a minimizer: the half-width subwindow with the smallest hash.
   Adjacent windows usually share one too, so filtering out unique text takes a sixth of the rows.
2. *Edges.* Count the remaining windows. Exact duplicate documents are handled beforehand.
3. *Paths.* A self-join merges two repeated edges if every walk through either passes through both.
   The unmatched edges are the endpoints of the graph's nonbranching paths.
4. *Verification.* Extract the text of each walk along a path by its offsets and compare it by
   SHA-256. If a hash collision merged different passages, compare their windows individually.

Words are split on ASCII whitespace and compared without normalisation. Positions are zero-based
word offsets, and `stop` is exclusive. See `documents` for how nulls, duplicate rows and other
columns are handled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.documents import (
    KEY,
    MAX_DOC_ID,
    WHITESPACE,
    digest,
    document_key,
    sanitized_text,
    join_annotations,
    with_texts,
)
from tapetalk.llm.words import HashedWords, chunks, remove_words, find_word_starts
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.scratch import materialize, scratch_table

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))


def repeated_spans(docs: DataFrame, width: int = 20, hash_bits: int = 64) -> DataFrame:
    """Return spans (`doc_id`, `start`, `stop`) of at least `width` words that also occur earlier.

    `source_doc_id` and `source_start` locate the earlier occurrence, either in a document with a
    smaller id or earlier in the same document. Spans may overlap, and their union is exactly the
    repeated windows. Lowering `hash_bits` causes more collisions but covers the same words.
    """
    return _find_spans(docs, width, hash_bits).select(
        F.nullif("id", F.lit(MAX_DOC_ID)).alias("doc_id"),
        "start",
        "stop",
        F.nullif("source.id", F.lit(MAX_DOC_ID)).alias("source_doc_id"),
        F.col("source.start").alias("source_start"),
    )


def remove_repeated_spans(
    docs: DataFrame, width: int = 20, hash_bits: int = 64
) -> DataFrame:
    """Remove repeated spans from `text`, and add `n_words` (before removal) and `n_removed`.

    The first occurrence is kept. Words are removed with their trailing whitespace, and all other
    formatting is preserved. Texts shorter than `width` words are unchanged; nulls become empty.
    """
    spans_by_doc = (
        _find_spans(docs, width, hash_bits)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        remove_spans_udf = F.arrow_udf(
            _remove_spans, "text string, n_words long, n_removed long"
        )
        result = remove_spans_udf(sanitized_text(), annotation["spans"])
        return {field: result[field] for field in ("text", "n_words", "n_removed")}

    return join_annotations(docs, materialize(spans_by_doc), build_output_columns)


def _find_spans(docs: DataFrame, width: int, hash_bits: int) -> DataFrame:
    if width < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("width must be positive, and hash_bits between 1 and 64")
    runs = docs.select(*document_key(), sanitized_text().alias("text")).mapInArrow(
        partial(_minimizer_runs, width=width),
        "id long, tag long, start int, stop int, seed long, recurs boolean",
    )
    with scratch_table(runs) as runs:
        exact_duplicates = materialize(_find_exact_duplicate_spans(docs, runs, width))
        candidates = materialize(
            _find_candidate_ranges(runs).join(exact_duplicates, KEY, "left_anti")
        )
    texts = materialize(with_texts(candidates, docs))
    visits = texts.mapInArrow(
        partial(_edge_visits, width=width, hash_bits=hash_bits),
        "id long, tag long, start int, edge long, previous long",
    )
    with scratch_table(visits) as visits:
        duplicate_spans, variants = _verify_walks(_build_walks(visits, width), texts)
    collisions = materialize(variants.groupBy("path").count().filter("count > 1"))
    if not collisions.isEmpty():
        windows = _build_single_edge_walks(
            variants.join(collisions, "path", "left_semi"), width
        )
        duplicate_spans = duplicate_spans.unionByName(_verify_walks(windows, texts)[0])
    return duplicate_spans.unionByName(exact_duplicates)


def _find_exact_duplicate_spans(
    docs: DataFrame, runs: DataFrame, width: int
) -> DataFrame:
    """Return a full-text span for each exact duplicate of a document with a smaller id.

    Documents shorter than `width` words are skipped.
    """
    digests = materialize(
        docs.select(*document_key(), digest(sanitized_text()).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("size")
    )
    duplicates = join_skewed_groups(
        digests, materialize(groups.filter("size > 1")), ["digest"], "size"
    )
    lengths = runs.groupBy(*KEY).agg((F.max("stop") + width - 1).alias("stop"))
    return (
        duplicates.filter("id > original")
        .selectExpr(
            *KEY, "0 AS start", "struct(original AS id, tag, 0 AS start) AS source"
        )
        .distinct()
        .join(lengths, KEY)
    )


def _find_candidate_ranges(runs: DataFrame) -> DataFrame:
    """Return each document's ranges (`stretches`) of window starts with a repeated minimizer.

    The same position in exact duplicates counts once, so those alone never make a text a candidate.
    """
    position_hash = "xxhash64(tag, start)"
    is_repeated = F.expr(
        f"min({position_hash}) < max({position_hash}) OR bool_or(recurs) AS repeated"
    )
    seeds = (
        runs.groupBy("seed")
        .agg(F.count("*").alias("size"), is_repeated)
        .filter("repeated")
    )
    return (
        join_skewed_groups(runs, materialize(seeds.drop("repeated")), ["seed"], "size")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "stop")).alias("stretches"))
    )


def _find_path_endpoints(visits: DataFrame) -> DataFrame:
    """Return the repeated edges that start (`opens`) or end (`closes`) a nonbranching path."""
    has_unique_predecessor = (
        "count(previous) = count(*) AND min(previous) = max(previous)"
    )
    edges = materialize(
        visits.groupBy("edge")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"if({has_unique_predecessor}, min(previous), NULL)").alias(
                "previous"
            ),
        )
        .filter("size > 1")
    )
    # An edge continues its predecessor's path if it always follows that edge and has the same visit
    # count. Other edges get a unique join key that matches nothing.
    incoming = edges.selectExpr(
        "edge AS next",
        "size AS next_size",
        "coalesce(previous, edge) AS edge",
        "if(previous IS NULL, 0, size) AS size",
    )
    outgoing = edges.selectExpr("edge", "size", "true AS exists")
    return (
        outgoing.join(incoming, ["edge", "size"], "full")
        .filter("exists IS NULL OR next IS NULL")
        .groupBy(F.coalesce("next", "edge").alias("edge"))
        .agg(
            F.expr("bool_or(exists IS NULL) AS opens"),
            F.expr("bool_or(next IS NULL) AS closes"),
            F.expr("max(coalesce(next_size, size)) AS size"),
        )
    )


def _build_walks(visits: DataFrame, width: int) -> DataFrame:
    """Return each document's `walks` (`path`, `start`, `stop`) along complete repeated paths.

    A walk that enters a path follows it to the end, so a document's nth start edge pairs with its
    nth end edge. A path is identified by its start edge.
    """
    walk_expr = (
        f"struct(head.edge AS path, head.start AS start, tail + {width} AS stop)"
    )
    return (
        join_skewed_groups(
            visits, materialize(_find_path_endpoints(visits)), ["edge"], "size"
        )
        .groupBy(*KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(if(opens, struct(start, edge), NULL))) AS heads"
            ),
            F.expr("sort_array(collect_list(if(closes, start, NULL))) AS tails"),
        )
        .selectExpr(
            *KEY, f"zip_with(heads, tails, (head, tail) -> {walk_expr}) AS walks"
        )
    )


def _verify_walks(walks: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the walks that duplicate an earlier walk's words, and each path's text variants."""
    fingerprinted = materialize(
        walks.join(texts.select(*KEY, "text"), KEY).mapInArrow(
            _fingerprint_walks,
            "id long, tag long, path long, start int, stop int, spelling long",
        )
    )
    position = F.struct(*KEY, "start")
    variants = materialize(
        fingerprinted.groupBy("path", "spelling").agg(
            F.min(position).alias("source"),
            F.expr("max(stop - start) AS length"),
            F.count("*").alias("size"),
        )
    )
    occurrences = join_skewed_groups(
        fingerprinted, variants, ["path", "spelling"], "size"
    )
    return (
        occurrences.filter(position > F.col("source")).select(
            *KEY, "start", "stop", "source"
        ),
        variants,
    )


def _build_single_edge_walks(variants: DataFrame, width: int) -> DataFrame:
    """Split the first occurrence of each variant into single-edge walks, one per window."""
    starts_expr = f"sequence(source.start, source.start + length - {width})"
    return (
        variants.selectExpr(
            "source.id", "source.tag", "path", f"explode({starts_expr}) AS start"
        )
        .groupBy(*KEY)
        .agg(
            F.expr(
                f"collect_list(struct(path, start, start + {width} AS stop)) AS walks"
            )
        )
    )


def _minimizer_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing a minimizer (`seed`), and whether it `recurs` in the run."""
    seed_width = (width + 1) // 2
    for batch in batches:
        for row_offset, texts in chunks(batch["text"]):
            words = HashedWords([text.split() for text in texts])
            doc_indices, starts = words.places(width)
            if not len(doc_indices):
                continue
            hashes = words.rolling(seed_width)
            window_positions = words.firsts[doc_indices] + starts
            seed_offsets = sliding_window_view(hashes, width - seed_width + 1).argmin(
                axis=1
            )
            seed_positions = window_positions + seed_offsets[window_positions]
            seeds = hashes[seed_positions].view(np.int64)
            run_starts = np.flatnonzero((starts == 0) | (seeds != np.roll(seeds, 1)))
            position_changed = np.diff(seed_positions, prepend=-1) != 0
            yield _build_keyed_batch(
                batch,
                row_offset + doc_indices[run_starts],
                start=starts[run_starts].astype(np.int32),
                stop=(
                    starts[run_starts] + np.diff(run_starts, append=len(starts))
                ).astype(np.int32),
                seed=seeds[run_starts],
                recurs=np.add.reduceat(position_changed, run_starts, dtype=np.int32)
                > 1,
            )


def _edge_visits(
    batches: Iterable[pa.RecordBatch], width: int, hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate window as an `edge`, with the `previous` edge if also a candidate."""
    for batch in batches:
        for row_offset, texts in chunks(batch["text"]):
            words = HashedWords([text.split() for text in texts])
            doc_indices, starts, hashes = words.windows(width)
            edges = (hashes >> (64 - hash_bits)).view(np.int64)
            candidate_ranges = batch["stretches"][row_offset : row_offset + len(texts)]
            word_offsets = np.repeat(words.firsts, candidate_ranges.value_lengths())
            is_candidate = _span_mask(
                candidate_ranges.flatten(), len(words.hashes), word_offsets
            )
            is_candidate = is_candidate[words.firsts[doc_indices] + starts]
            has_previous = np.roll(is_candidate, 1) & (starts > 0)
            yield _build_keyed_batch(
                batch,
                row_offset + doc_indices[is_candidate],
                start=starts[is_candidate].astype(np.int32),
                edge=edges[is_candidate],
                previous=pa.array(
                    np.roll(edges, 1)[is_candidate], mask=~has_previous[is_candidate]
                ),
            )


def _fingerprint_walks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each walk with a fingerprint (`spelling`): the first 64 bits of its words' SHA-256."""
    for batch in batches:
        for row_offset, texts in chunks(batch["text"]):
            words = [text.split() for text in texts]
            walks = batch["walks"][row_offset : row_offset + len(texts)]
            doc_indices = np.repeat(np.arange(len(texts)), walks.value_lengths())
            path, start, stop = walks.flatten().flatten()
            digest_bytes = b"".join(
                hashlib.sha256(b" ".join(words[doc_index][begin:end])).digest()[:8]
                for doc_index, begin, end in zip(
                    doc_indices.tolist(), start.tolist(), stop.tolist()
                )
            )
            fingerprints = np.frombuffer(digest_bytes, np.int64)
            yield _build_keyed_batch(
                batch,
                row_offset + doc_indices,
                path=path,
                start=start,
                stop=stop,
                spelling=fingerprints,
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its `spans` removed, plus the original and removed word counts."""
    results = []
    for value, doc_spans in zip(texts.cast(pa.large_binary()), spans):
        text = value.as_py()
        starts = find_word_starts(_IS_SPACE.take(np.frombuffer(text, np.uint8)))
        if doc_spans.is_valid:
            is_removed = _span_mask(doc_spans.values, len(starts))
            results.append(
                (remove_words(text, starts, is_removed), len(starts), is_removed.sum())
            )
        else:
            results.append((text, len(starts), 0))
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))


def _span_mask(
    spans: pa.StructArray, size: int, offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Return a mask of length `size` covering the (`start`, `stop`) spans, shifted by `offsets`."""
    start_counts, stop_counts = (
        np.bincount(bound.to_numpy() + offsets, minlength=size + 1)
        for bound in spans.flatten()
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a record batch from the document keys at `row_indices` of `batch`, plus `columns`."""
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in KEY} | columns
    )
