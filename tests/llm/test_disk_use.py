"""Tests that deduplication shuffles only the texts it needs and cleans up large scratch tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tapetalk.llm import near_duplicates
from tapetalk.llm.documents import document_key, split_by_bloom_filter
from tapetalk.llm.lines import drop_common_lines, without_common_lines
from tapetalk.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tapetalk.sources import scratch
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values

# The texts and the footer are synthetic.
TEXTS = [" ".join(generate_words(seed, 400)) for seed in range(300)]
FOOTER = "All rights reserved by a publisher that does not exist"
CORPUS_BYTES = sum(map(len, TEXTS))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_texts_without_near_duplicates_are_not_shuffled(
    spark, as_if_large, monkeypatch
):
    shuffle_bytes = []
    original_with_texts = near_duplicates.with_texts

    def spy_with_texts(keys, docs):
        joined_df = original_with_texts(keys, docs)
        shuffle_bytes.append(measure_shuffle_bytes(joined_df))
        return joined_df

    monkeypatch.setattr(near_duplicates, "with_texts", spy_with_texts)
    docs = documents(
        spark, [*TEXTS, *TEXTS[:3], *(f"{text} more" for text in TEXTS[2:6])]
    )
    deduped_df = drop_near_duplicates(docs.union(docs.filter("doc_id IN (0, 50, 300)")))
    shuffle_bytes.append(measure_shuffle_bytes(deduped_df))
    assert sorted_values(deduped_df) == list(enumerate(TEXTS))
    compare_bytes, drop_bytes = shuffle_bytes
    assert (
        0 < compare_bytes < CORPUS_BYTES / 10 and 0 < drop_bytes < CORPUS_BYTES / 10
    ), shuffle_bytes


@pytest.mark.parametrize("operator", [drop_common_lines, without_common_lines])
def test_texts_without_dropped_lines_are_not_shuffled(spark, as_if_large, operator):
    texts = [*(f"{text}\n{FOOTER}" for text in TEXTS[:10]), *TEXTS[10:], None]
    deduped_df = operator(documents(spark, texts))
    expected = [*TEXTS[:9], *texts[9:-1], ""]
    assert sorted_values(deduped_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert 0 < measure_shuffle_bytes(deduped_df) < CORPUS_BYTES / 10


@pytest.mark.parametrize("operator", [drop_near_duplicates, without_common_lines])
def test_cleans_up_scratch_texts_signatures_and_line_digests(
    spark, tmp_path, monkeypatch, operator
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: tmp_path.as_uri())
    deduped_df = operator(
        documents(spark, [f"{TEXTS[0]} {n}\n{FOOTER}" for n in range(6)])
    )
    scratch_columns = {
        name
        for path in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }
    assert scratch_columns and not scratch_columns & {"text", "buckets", "digest"}
    assert deduped_df.count() == (1 if operator is drop_near_duplicates else 6)


def test_cleans_up_scratch_texts_for_large_group_with_outliers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: tmp_path.as_uri())
    outlier = " ".join(generate_words(0, 400)[:345] + generate_words(1, 55))
    texts = [outlier, f"{outlier} more", *(f"{TEXTS[0]} {n}" for n in range(20))]
    deduped_df = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_weight=4000)
    )
    scratch_columns = {
        name
        for path in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }
    assert "probe_blocks" in scratch_columns and "text" not in scratch_columns
    assert sorted_values(deduped_df) == [(0, texts[0]), (2, texts[2])]


@pytest.mark.parametrize(
    "listed", ["false", "doc_id IS NULL OR doc_id % 3 = 0", "true"]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, listed):
    rows = [
        *((n, str(n)) for n in range(3000)),
        (3, "3"),
        (3, "other"),
        (None, "x"),
        (6, None),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    docs = docs.selectExpr("*", "1 AS hashed", "2 AS WORD", "3 AS bits")
    keys = scratch.materialize(docs.filter(listed).select(*document_key()))
    candidates_df, unmatched_df = split_by_bloom_filter(docs, keys)
    assert candidates_df.dtypes == unmatched_df.dtypes == docs.dtypes
    assert Counter(candidates_df.collect() + unmatched_df.collect()) == Counter(
        docs.collect()
    )
    assert (
        unmatched_df.filter(listed).isEmpty()
        and candidates_df.filter(f"NOT ({listed})").count() <= 30
    )


def test_saturated_bloom_filter_does_not_change_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tapetalk.llm.documents._MAX_FILTER_WORDS", 1)
    docs = documents(spark, [*TEXTS, *(f"{text} more" for text in TEXTS[:100])])
    assert sorted_values(drop_near_duplicates(docs)) == list(enumerate(TEXTS))
    texts = [*(f"{text}\n{FOOTER}" for text in TEXTS[:100]), *TEXTS[100:]]
    deduped_df = without_common_lines(documents(spark, texts))
    assert sorted_values(deduped_df) == list(enumerate([*TEXTS[:99], *texts[99:]]))
