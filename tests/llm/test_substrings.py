"""Substring deduplication with path compaction matches a brute-force sliding-window scan."""

from __future__ import annotations

import random

import pytest

from tapetalk.llm.substrings import remove_repeated_spans, repeated_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_dicts,
    conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values


def brute_force_substring_dedup(texts: list[str], width: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(str.split, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return results


@pytest.mark.parametrize("width, hash_bits", [(7, 64), (7, 6), (1, 64)])
def test_overlapping_repeats_match_brute_force(spark, as_if_large, width, hash_bits):
    rng = random.Random(0)
    source = generate_words(0, 400)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    for seed in range(400):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randrange(25)]
        texts.append(
            " ".join(
                [
                    *generate_words(seed + 1, 5),
                    *excerpt,
                    *source[:9],
                    *generate_words(-seed, 2),
                ]
            )
        )
    texts += [*texts[:20], "x y " * 40, "z " * 8, "y x " * 9]
    result_df = remove_repeated_spans(documents(spark, texts), width, hash_bits)
    actual = sorted_values(result_df, "doc_id", "text", "n_words", "n_removed")
    assert [text.split() for _, text, _, _ in actual] == brute_force_substring_dedup(
        texts, width
    )
    assert all(
        len(text.split()) == n_words - n_removed
        for _, text, n_words, n_removed in actual
    )


def test_long_repeat_yields_single_span_with_source_reference(spark):
    passage = generate_words(0, 300)
    texts = [
        generate_words(1, 7) + passage,
        generate_words(2, 3) + passage + generate_words(3, 30),
        generate_words(1, 7) + passage,
    ]
    spans = repeated_spans(documents(spark, map(" ".join, texts)))
    assert sorted_values(spans) == [(1, 3, 303, 0, 7), (2, 0, 307, 0, 0)]


def test_preserves_whitespace_and_columns_for_edge_case_rows(spark):
    cases = [
        (1, "a b c", "a b c"),
        (1, "a b c", "a b c"),
        (2, " new\n\na b\tc  end\n", " new\n\nend\n"),
        (2, "d e f", "d e f"),
        (None, "d e f g", "g"),
        (3, "a b", "a b"),
        (4, "a b", "a b"),
        (5, None, ""),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, f"{DOCUMENT_SCHEMA}, expected string", cases)
    )
    rows = as_dicts(
        remove_repeated_spans(docs.selectExpr("*", "'old' AS n_words"), width=3)
    )
    assert len(rows) == len(cases) and conflicting_columns_preserved(rows)
    assert all(
        row["text"] == row["expected"] and row["n_words"] != "old" for row in rows
    )
