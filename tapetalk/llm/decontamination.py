"""Detect benchmark contamination in training text and remove the affected spans or documents.

The hashes of all benchmark n-grams are broadcast. Every document n-gram is looked up in that index
and each match is verified word by word, so the corpus is read once and never shuffled. A benchmark
too large for one broadcast is split into partitions, which are searched sequentially.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
(or window) is `width` consecutive words of an item, or all its words if it has fewer. Items without
words match nothing. An item with a null id still flags words but is omitted from `item_ids`, and
duplicate ids are listed once. See `documents` for nulls, duplicate rows and pass-through columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.documents import (
    KEY,
    document_key,
    unique_column_name,
    sanitized_text,
    join_annotations,
)
from tapetalk.llm.words import HashedWords, chunks, remove_words, find_word_starts
from tapetalk.operators.running import running_sum, with_running_aggregates
from tapetalk.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20

_ITEM_BYTES = "octet_length(concat_ws(' ', item_id, text))"
_FOLD = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_MARKS = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the word count `n_words` and the `hit_words` and `item_ids` of benchmark n-gram matches.

    `benchmark` must have `item_id` and `text` columns. `hit_words` holds ascending zero-based word
    positions, and `item_ids` holds sorted strings. Each broadcast contains at most
    `max_broadcast_bytes` of text, plus one item.
    """
    matches_col = unique_column_name(docs, "marks")
    annotated_df = _with_contamination_matches(
        docs, matches_col, benchmark, width, max_broadcast_bytes
    )
    fields = {
        field: F.col(matches_col)[field]
        for field in ("n_words", "hit_words", "item_ids")
    }
    return annotated_df.withColumns(fields).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, leaving the other rows unchanged."""
    matches_col = unique_column_name(docs, "marks")
    annotated_df = _with_contamination_matches(
        docs, matches_col, benchmark, width, MAX_BROADCAST_BYTES
    )
    return annotated_df.filter(F.size(F.col(matches_col)["hit_words"]) == 0).drop(
        matches_col
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping every row."""
    matches_col = unique_column_name(docs, "marks")
    annotated_df = _with_contamination_matches(
        docs, matches_col, benchmark, width, MAX_BROADCAST_BYTES
    )
    cleaned_text = F.arrow_udf(_remove_hit_words, "string")(
        sanitized_text(), F.col(matches_col)["hit_words"]
    )
    return annotated_df.withColumn("text", cleaned_text).drop(matches_col)


def partition_benchmark(items_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each item a `part`. Each partition is under `max_bytes`, excluding its last item."""
    hashed_df = materialize(items_df.withColumn("draw", F.xxhash64("item_id", "text")))
    cumulative_df = with_running_aggregates(
        hashed_df, [], ["draw"], earlier=running_sum(_ITEM_BYTES)
    )
    return materialize(
        cumulative_df.selectExpr("item_id", "text", f"earlier DIV {max_bytes} AS part")
    )


def _with_contamination_matches(
    docs: DataFrame, name: str, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError("width must be positive")
    sc = docs.sparkSession.sparkContext
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    if items_df.selectExpr(f"coalesce(sum({_ITEM_BYTES}), 0)").first()[0] <= max_bytes:
        return docs.withColumn(
            name, _match_windows(sc.broadcast(_build_window_index(items_df, width)))
        )

    partitioned_df = partition_benchmark(items_df, max_bytes)
    match_dfs = []
    for (partition_id,) in sorted(partitioned_df.select("part").distinct().collect()):
        broadcast_index = sc.broadcast(
            _build_window_index(
                partitioned_df.filter(F.col("part") == partition_id), width
            )
        )
        annotated_df = docs.select(
            *document_key(), _match_windows(broadcast_index).alias("marks")
        )
        match_dfs.append(materialize(annotated_df.select(*KEY, "marks.*")))
        broadcast_index.destroy()
    array_union_aggs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(field)))).alias(field)
        for field in ("hit_words", "item_ids")
    )
    merged = reduce(DataFrame.union, match_dfs).groupBy(*KEY)
    merged = merged.agg(F.max("n_words").alias("n_words"), *array_union_aggs)
    return join_annotations(docs, merged, lambda annotation: {name: annotation})


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _build_window_index(
    items_df: DataFrame, width: int
) -> tuple[list, list[bytes], dict]:
    """Return the item ids, their normalized texts and a lookup table for each n-gram length.

    Each table has three rows: the sorted n-gram hashes, the index of each item containing the
    hash, and the byte offset of its first occurrence in that item.
    """
    table = items_df.toArrow()
    ids, texts, entries_by_length = table["item_id"].to_pylist(), [], defaultdict(list)
    for chunk_start, chunk in chunks(table["text"]):
        tokenized = [_tokenize(text) for text in chunk]
        texts += [b" %b " % b" ".join(tokens) for tokens in tokenized]
        space_masks = (
            np.frombuffer(text, np.uint8) == ord(" ") for text in texts[chunk_start:]
        )
        offsets = np.concatenate(
            [find_word_starts(is_space) - 1 for is_space in space_masks]
        )
        words = HashedWords(tokenized)
        lengths = np.minimum(words.counts, width)
        for length in np.unique(lengths[lengths > 0]).tolist():
            text_indices, starts, hashes = words.windows(length)
            entries = (
                hashes.view(np.int64),
                chunk_start + text_indices,
                offsets[words.firsts[text_indices] + starts],
            )
            entries_by_length[length].append(
                np.stack(entries)[:, lengths[text_indices] == length]
            )
    return (
        ids,
        texts,
        {
            length: _deduplicate_entries(np.hstack(arrays))
            for length, arrays in entries_by_length.items()
        },
    )


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Sort `entries` by hash and keep the first per (hash, item). Input must be in text order."""
    entries = entries[:, np.argsort(entries[0], kind="stable")]
    is_new_key = (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)
    return np.ascontiguousarray(entries[:, np.append(True, is_new_key)])


def _match_windows(broadcast_index: Broadcast) -> Column:
    @F.arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def match_batch(batch: pa.Array) -> pa.Array:
        rows = [
            row
            for _, texts in chunks(batch)
            for row in _scan(texts, *broadcast_index.value)
        ]
        return pa.array(rows, _MARKS)

    return match_batch(sanitized_text())


def _scan(
    texts: list[bytes], ids: list, item_texts: list[bytes], lookup_tables: dict
) -> Iterator[tuple]:
    """Yield the word count, matched word positions and matched item ids for each text."""
    tokenized = [_tokenize(text) for text in texts]
    words = HashedWords(tokenized)
    hit_words = defaultdict(set)
    hit_ngrams = defaultdict(set)
    items_by_ngram = {}
    for length, table in lookup_tables.items():
        text_indices, starts, hashes = words.windows(length)
        benchmark_hashes = table[0]
        hashes = hashes.view(np.int64)
        left_bounds = np.searchsorted(benchmark_hashes, hashes)
        matches = np.flatnonzero(
            benchmark_hashes.take(left_bounds, mode="clip") == hashes
        )
        right_bounds = np.searchsorted(benchmark_hashes, hashes[matches], "right")
        candidates = np.column_stack(
            [text_indices[matches], starts[matches], left_bounds[matches], right_bounds]
        )
        for text_idx, start, left, right in candidates.tolist():
            ngram = b" %b " % b" ".join(tokenized[text_idx][start : start + length])
            if ngram not in items_by_ngram:
                items_by_ngram[ngram] = _verify_matches(
                    ngram, table[1:, left:right], item_texts
                )
            if items_by_ngram[ngram]:
                hit_words[text_idx].update(range(start, start + length))
                hit_ngrams[text_idx].add(ngram)
    for text_idx, word_count in enumerate(words.counts.tolist()):
        matched_ids = {
            ids[item_idx]
            for ngram in hit_ngrams[text_idx]
            for item_idx in items_by_ngram[ngram]
        }
        yield word_count, np.array(sorted(hit_words[text_idx]), np.int32), sorted(
            matched_ids - {None}
        )


def _verify_matches(
    ngram: bytes, candidates: np.ndarray, item_texts: list[bytes]
) -> list[int]:
    """Return the indices of the candidate items that contain `ngram`.

    The stored offset is checked first, so the full text is only searched on a hash collision.
    """
    return [
        item_idx
        for item_idx, offset in zip(*candidates.tolist())
        if item_texts[item_idx].startswith(ngram, offset)
        or ngram in item_texts[item_idx]
    ]


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    results = texts.to_pylist()
    for row in np.flatnonzero(hit_words.value_lengths()):
        text = results[row].encode()
        is_separator = np.frombuffer(text.translate(_FOLD), np.uint8) == ord(" ")
        word_starts = find_word_starts(is_separator)
        is_hit = np.isin(np.arange(len(word_starts)), hit_words[row].values)
        results[row] = remove_words(text, word_starts, is_hit)
    return pa.array(results, pa.string())
