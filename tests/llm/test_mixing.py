"""Tests for weighted token budgets, shortfall redistribution and exact per-leaf sampling."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tapetalk.llm.mixing import Mixture, compute_leaf_budgets, mix_sources
from tests.llm.corpus import (
    as_dicts,
    conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values, values

SCHEMA = "doc_id long, text string, lang string, source string"
MIXTURE = Mixture(
    domains={"novels": "books", "poems": "books"},
    domain_weights={"books": 1, "web": 1},
    lang_weights={"en": 3},
    source_weights={"spam": 0},
    max_epochs=2,
)
STRATA = [
    ("en", "poems", 10),
    ("en", "novels", 200),
    ("fr", "novels", 150),
    ("en", "crawl", 5000),
]


@pytest.mark.parametrize(
    "budget, expected",
    [
        (80, [15, 15, 10, 40]),
        (83, [16, 16, 10, 41]),
        # The shortfall in poems is reallocated to English novels, then French novels, then the web.
        (800, [20, 280, 100, 400]),
        (1200, [20, 400, 180, 600]),
        (2000, [20, 400, 300, 1280]),
        (10**15, [20, 400, 300, 10_000]),
    ],
)
def test_redistributes_shortfall_to_nearest_leaves(spark, budget, expected):
    rows = [(0, "w " * size, *leaf) for *leaf, size in [*STRATA, ("de", "spam", 9000)]]
    budgets = compute_leaf_budgets(
        make_dataframe(spark, SCHEMA, rows), replace(MIXTURE, token_budget=budget)
    )
    actual = {
        (lang, source): n
        for lang, source, n in values(budgets, "lang", "source", "budget")
    }
    assert [actual[leaf[:2]] for leaf in STRATA] == expected and actual[
        "de", "spam"
    ] == 0


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, as_if_large):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "NULL AS lang",
        "if(id % 6 = 0, 'rare', 'hot') AS source",
    )
    token_counts = F.col("doc_id") % 50 + 1
    mixture = Mixture(token_budget=60_000, max_epochs=3, seed=7)
    columns = "source", "epoch", "draw", "doc_id", "tokens_taken"
    uncapped_df = mix_sources(docs, replace(mixture, token_budget=10**9), token_counts)
    ordered_rows = sorted_values(uncapped_df, *columns)
    expected = []
    remaining_budget = {"hot": 30_000, "rare": 30_000}
    for source, *sort_key, num_tokens in ordered_rows:
        if remaining_budget[source]:
            expected.append(
                (source, *sort_key, min(num_tokens, remaining_budget[source]))
            )
            remaining_budget[source] -= expected[-1][-1]
    mixed_df = mix_sources(docs.repartition(5), mixture, token_counts)
    assert sorted_values(mixed_df, *columns) == expected
    assert len(ordered_rows) == 9000 and ordered_rows[0][3] != ordered_rows[2500][3]
    assert not any(
        node in get_physical_plan(mixed_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, "a b c", None, None)] * 2 + [
        (1, None, None, None),
        (2, " ", "en", "empty"),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, SCHEMA, rows)).withColumn(
        "epoch", F.lit("old")
    )
    mixed_rows = as_dicts(mix_sources(docs, Mixture(token_budget=10, max_epochs=2)))
    assert (
        sorted((row["epoch"], row["tokens_taken"]) for row in mixed_rows)
        == [(0, 3)] * 2 + [(1, 2)] * 2
    )
    assert conflicting_columns_preserved(mixed_rows)


@pytest.mark.parametrize("wrong", [{"lang_weights": {"en": -1}}, {"max_epochs": 0}])
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        Mixture(**wrong)
