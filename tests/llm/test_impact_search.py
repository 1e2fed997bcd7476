"""Tests that search with early termination returns the same results as a full scan."""

from __future__ import annotations

import numpy as np
import pytest

from tapetalk.llm.impact_search import Shard, build_index, quantize_embeddings, search
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_dataframe, sorted_values

VECTOR_SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(0)
MATRICES = {
    "dense": RNG.normal(0, 40, (900, 24)),
    "tied": RNG.integers(-1, 2, (900, 3)),
    "sparse": RNG.standard_cauchy((900, 50)) * 1000 * (RNG.random((900, 50)) < 0.1),
    "one third copies": RNG.normal(0, 9, (600, 8))[np.maximum(np.arange(-300, 600), 0)],
}


@pytest.mark.parametrize("kind", MATRICES)
def test_ranking_matches_brute_force_across_shards_and_blocks(spark, kind):
    matrix = MATRICES[kind].astype(np.int64)
    vectors = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    dim = matrix.shape[1]
    index = build_index(vectors, 300 * dim)
    result_df = search(index, vectors.filter("vec_id % 9 = 0"), 4, 50 * dim)
    expected = []
    for query_id in range(0, 900, 9):
        scores = matrix @ matrix[query_id]
        top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:4]
        expected += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    assert sorted_values(result_df) == expected


def test_pruning_leaves_few_candidates_to_rescore(spark):
    matrix = MATRICES["dense"].astype(np.int64)
    shard = Shard(
        build_index(
            make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
        ).toArrow()
    )
    assert (
        max(len(shard.possible_members(query, np.arange(900), 5)) for query in matrix)
        < 60
    )


def test_queries_share_one_segment_scan_that_terminates_early(spark, monkeypatch):
    steps = spark.sparkContext.accumulator(0)
    original_read = Shard._read

    class CountingShard(Shard):
        def _read(self, *args):
            for step in original_read(self, *args):
                steps.add(1)
                yield step

    monkeypatch.setattr("tapetalk.llm.impact_search.Shard", CountingShard)
    vectors = make_dataframe(
        spark, VECTOR_SCHEMA, enumerate(MATRICES["dense"].astype(np.int64).tolist())
    )
    assert (
        len(search(build_index(vectors), vectors.filter("vec_id < 100")).collect())
        == 500
    )
    assert 0 < steps.value < 8


@pytest.mark.parametrize("k", [1, 6, 500])
def test_query_batch_handles_duplicate_ids_near_ties_and_outliers(spark, k):
    small_vectors = np.random.default_rng(1).integers(-9, 10, (300, 5)).tolist()
    near_ties = [[2**30 + x for x in vector] for vector in small_vectors[:40]]
    edge_cases = [[], [0] * 5, [3], [2**61, 1], [-(2**61)] * 5]
    rows = {
        (n % 150, tuple(vector))
        for n, vector in enumerate([*edge_cases, *small_vectors, *near_ties])
    }
    rows |= {(7, tuple(20 * x for x in vector)) for vector in small_vectors[:60]}
    vectors = make_dataframe(
        spark, VECTOR_SCHEMA, [(n, list(vector)) for n, vector in [*rows, *rows]]
    )

    def score(query, vector):
        return min(max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1)

    expected = []
    for query_id in range(10):
        queries = [vector for n, vector in rows if n == query_id]
        top_k = sorted(
            (-score(q, v), n) for q in queries for n, v in rows if n != query_id
        )[:k]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    assert (
        sorted_values(search(build_index(vectors), vectors.filter("vec_id < 10"), k))
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [-0.5]),
        (2, [-0.5]),
        (3, []),
        (None, [9.0]),
        (4, [1e30]),
    ]
    embeddings = with_conflicting_columns(
        make_dataframe(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors = quantize_embeddings(embeddings, scale=1)
    query_df = vectors.filter("vec_id = 1")
    empty_vector_df = vectors.filter("vec_id = 3")
    assert sorted_values(search(build_index(vectors), query_df)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -1),
    ]
    assert sorted_values(
        search(build_index(empty_vector_df), query_df.union(empty_vector_df))
    ) == [(1, 1, 3, 0)]


def test_large_scores_are_exact_and_saturate_on_int64_overflow(spark):
    vectors = make_dataframe(
        spark,
        VECTOR_SCHEMA,
        enumerate([[2**40, 1], [2**40], [-(2**40)], [1, 2**62 + 1]]),
    )
    result_df = search(build_index(vectors), vectors.filter("vec_id = 0"), k=3)
    assert sorted_values(result_df, "score") == [
        (-(2**63),),
        (2**62 + 2**40 + 1,),
        (2**63 - 1,),
    ]
