"""Tests that benchmark n-gram matching is exact regardless of partitioning and hash collisions."""

from __future__ import annotations

import random

import pytest

from tapetalk.llm import decontamination
from tapetalk.llm.words import HashedWords
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_dicts,
    conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values, values

ITEM_SCHEMA = "item_id long, text string"
RNG = random.Random(0)
ITEMS = [RNG.choices("abcde", k=RNG.choice([0, 3, 4, 5, 12])) for _ in range(14)]
TEXTS = [RNG.choices("abcde", k=RNG.randrange(40)) for _ in range(300)]


def brute_force_contamination(words: list[str], width: int) -> tuple:
    hit_positions, item_ids = set(), set()
    for item_id, item in enumerate(ITEMS):
        size = min(width, len(item))
        ngrams = [item[n : n + size] for n in range(len(item) - size + 1) if size]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "max_bytes, colliding", [(10**6, False), (60, False), (10**6, True)]
)
def test_mark_contamination_matches_brute_force(
    spark, monkeypatch, max_bytes, colliding
):
    class CollidingWords(HashedWords):
        def rolling(self, width):
            return super().rolling(width) % 7

    if colliding:
        monkeypatch.setattr(decontamination, "HashedWords", CollidingWords)
    docs = documents(spark, map(", ".join, TEXTS))
    benchmark = make_dataframe(
        spark, ITEM_SCHEMA, enumerate(" ".join(item).upper() for item in ITEMS)
    )
    marked_df = decontamination.mark_contamination(docs, benchmark, 5, max_bytes).drop(
        "text"
    )
    assert sorted_values(marked_df) == [
        (n, *brute_force_contamination(words, 5)) for n, words in enumerate(TEXTS)
    ]


def test_handles_long_item_and_prompt_shared_by_many_items(spark):
    book = " ".join(generate_words(0, 50_000))
    prompt = " ".join(generate_words(1, 10))
    items = [book, *(f"{prompt} question{n}" for n in range(1, 2000))]
    docs = documents(spark, [f"foreword {book}", f"{prompt} again " * 500])
    marked_df = decontamination.mark_contamination(
        docs, make_dataframe(spark, ITEM_SCHEMA, enumerate(items))
    )
    counts = marked_df.selectExpr(
        "doc_id", "n_words", "size(hit_words)", "size(item_ids)"
    )
    assert sorted_values(counts) == [(0, 50_001, 50_000, 1), (1, 5500, 5000, 1999)]


def test_partitions_exceed_size_limit_by_at_most_one_item(spark):
    items = make_dataframe(
        spark,
        ITEM_SCHEMA,
        [(n, "x" * (996 if n % 10 else 2996)) for n in range(100, 400)],
    )
    partitioned_df = decontamination.partition_benchmark(items, 10_000)
    sizes = (
        partitioned_df.selectExpr("part", "length(text) + 4 AS size")
        .groupBy("part")
        .sum("size")
    )
    totals = [total for _, total in values(sizes)]
    assert max(totals) < 10_000 + 3000 and sum(totals) == 360_000


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = make_dataframe(
        spark, ITEM_SCHEMA, [(None, "What is 2+2?"), (1, None), (1, "größte Stadt")]
    )
    rows = [
        (1, "Q: what IS 2 + 2? Four."),
        (1, "Die größte Stadt"),
        (None, "what is 2"),
        (2, None),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    cleaned_df = decontamination.remove_contaminated_spans(docs, benchmark)
    assert values(cleaned_df, "text") == [
        ("Q: Four.",),
        ("Die ",),
        ("what is 2",),
        ("",),
    ]
    filtered_df = decontamination.drop_contaminated(docs, benchmark)
    assert (
        values(filtered_df, "doc_id", "text") == rows[2:]
        and filtered_df.columns == docs.columns
    )
    assert conflicting_columns_preserved(
        as_dicts(cleaned_df)
    ) and "Exchange" not in get_physical_plan(filtered_df)
