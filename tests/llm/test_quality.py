"""The classifier detects low-quality texts and estimates the prior from positive labels only."""

from __future__ import annotations

import pytest

from tapetalk.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.corpus import (
    as_dicts,
    conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import values

# Transformations that generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(words).upper(),
    lambda words: " {} ".join(words),
    lambda words: " ".join(words[:6] * 20),
    lambda words: " ".join(str(len(word) * 1234) for word in words),
)


def good(seed: int) -> str:
    return " ".join(generate_words(seed, 20 + seed % 200)) + "."


def bad(seed: int) -> str:
    return TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](generate_words(seed, 80))


@pytest.mark.parametrize("n_bad", [60, 900])
def test_estimates_prior_and_classifies_unseen_texts(spark, n_bad):
    docs = documents(spark, [*map(good, range(600)), *map(bad, range(n_bad))])
    model = fit_quality(docs, docs.filter("doc_id < 600 AND doc_id % 3 = 0"))
    assert model.prior == pytest.approx(600 / (600 + n_bad), abs=0.03)
    unseen_docs = documents(
        spark, [*map(good, range(2000, 2100)), *map(bad, range(2000, 2100))]
    )
    assert values(filter_by_quality(unseen_docs, model), "doc_id") == [
        (n,) for n in range(100)
    ]


@pytest.mark.parametrize("trusted", ["doc_id % 2 = 0", "false"])
def test_only_null_or_blank_texts_score_low_in_clean_corpus(spark, trusted):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", *map(good, range(200))])
    )
    docs = docs.union(docs.replace(5, None, "doc_id"))
    rows = as_dicts(score_quality(docs, fit_quality(docs, docs.filter(trusted))))
    assert len(rows) == 406 and conflicting_columns_preserved(rows)
    assert [row["quality"] for row in rows if row["quality"] < 0.5] == [0] * 6
