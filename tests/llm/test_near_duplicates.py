"""Signatures estimate weighted Jaccard similarity, and clusters match an all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tapetalk.llm import near_duplicates
from tapetalk.llm.darts import Shingles, dart_minhash, weighted_shingles
from tapetalk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_dicts,
    conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values


@pytest.mark.parametrize("elements, noise", [(1, 3.0), (20, 0.3), (5000, 2.0)])
def test_signature_match_rate_approximates_weighted_jaccard(elements, noise):
    rng = np.random.default_rng(0)
    weights = 1 + rng.random(elements) + noise * rng.random((2, elements))
    shingle_hashes = np.tile(rng.integers(2**64, size=elements, dtype=np.uint64), 2)
    shingles = Shingles(np.repeat([0, 1], elements), shingle_hashes, weights.ravel())
    signature_a, signature_b = dart_minhash(shingles, 8000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.02)


def test_signature_is_independent_of_batch():
    texts = [" ".join(generate_words(seed, 3 * seed)).encode() for seed in range(40)]
    unbatched = [dart_minhash(weighted_shingles([text], 5), 125)[0] for text in texts]
    assert np.isfinite(unbatched).all()
    np.testing.assert_array_equal(
        dart_minhash(weighted_shingles(texts, 5), 125), unbatched
    )


def brute_force_classes(texts: list[str]) -> list[int]:
    ngram_counts = (
        Counter(zip(*(text.split()[n:] for n in range(5)))) for text in texts
    )
    shingles = [
        {ngram: 1 + math.log(count) for ngram, count in counts.items()}
        for counts in ngram_counts
    ]
    totals = [sum(weights.values()) for weights in shingles]
    classes = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(shingles[a][ngram], shingles[b][ngram])
            for ngram in shingles[a].keys() & shingles[b].keys()
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8 - 1e-12:
            classes[classes == max(classes[[a, b]])] = min(classes[[a, b]])
    return classes.tolist()


@pytest.mark.parametrize("block_weight", [250_000, 600])
def test_clusters_match_brute_force(spark, as_if_large, block_weight):
    rng = random.Random(0)
    original = generate_words(0, 120)
    boilerplate = generate_words(1, 60)
    chain_words = generate_words(2, 400)
    texts = []
    for seed in range(100):
        edited = list(original)
        for position in rng.sample(range(120), rng.randrange(1, 6)):
            edited[position] = f"edit{seed}"
        texts += [edited, boilerplate + generate_words(seed + 10, rng.randrange(3, 30))]
    # Add near-duplicates of outliers, which are only found by comparing outliers with each other,
    # and a long chain of overlapping texts.
    texts += [[*words, "more"] for words in texts[:60]]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts = [" ".join(words) for words in texts] + ["ha " * 50, "ha " * 55, "ha " * 900]
    rng.shuffle(texts)
    result_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_weight=block_weight)
    )
    expected = brute_force_classes(texts)
    assert sorted_values(result_df) == [
        (n, c, expected.count(c)) for n, c in enumerate(expected)
    ]


def make_bridged_clusters(copies: int) -> tuple[list[str], list[str]]:
    """Return near-duplicates of two texts with 2/3 similarity, and bridge texts linking them."""
    prefix = generate_words(0, 160)
    suffix_a = generate_words(1, 40)
    suffix_b = generate_words(2, 40)
    members = [
        [*prefix, *suffix, f"copy{n}"]
        for suffix in (suffix_a, suffix_b)
        for n in range(copies)
    ]
    bridge = [prefix + suffix_b[:offset] + suffix_a[offset:] for offset in (13, 27)]
    return [" ".join(words) for words in members], [" ".join(words) for words in bridge]


@pytest.mark.parametrize("bridged, n_classes", [(0, 2), (1, 2), (2, 1)])
def test_overlapping_clusters_merge_only_through_outliers(
    spark, as_if_large, monkeypatch, bridged, n_classes
):
    recorded_counts = []
    flag_outliers = near_duplicates._with_strays

    def flag_outliers_spy(members, similarity):
        flagged_df = flag_outliers(members, similarity)
        recorded_counts.append(
            flagged_df.selectExpr("count_if(NOT settled)", "count_if(stray)").first()
        )
        return flagged_df

    monkeypatch.setattr(near_duplicates, "_with_strays", flag_outliers_spy)
    cluster_texts, bridge_texts = make_bridged_clusters(60)
    texts = cluster_texts + bridge_texts[:bridged]
    result_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_weight=4000)
    )
    expected = brute_force_classes(texts)
    assert len(set(expected)) == n_classes
    assert sorted_values(result_df) == [
        (n, c, expected.count(c)) for n, c in enumerate(expected)
    ]
    [(hub_mismatch_count, outlier_count)] = recorded_counts
    assert hub_mismatch_count >= 50 and outlier_count <= 2 * bridged


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(0, 50))
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (8, text.upper().replace(" ", "\n ")),
        (7, "other"),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (None, "no id"),
    ]
    deduplicated = as_dicts(
        drop_near_duplicates(
            with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(7, text), (7, "other"), (1, None), (4, "two words"), (None, "no id")]
    )
    assert conflicting_columns_preserved(deduplicated)
