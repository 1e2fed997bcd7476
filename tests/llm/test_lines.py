"""Tests that common lines are dropped from all but the last document that contains them."""

from __future__ import annotations

from tapetalk.llm.lines import drop_common_lines
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_dicts,
    conflicting_columns_preserved,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values


def test_line_frequency_counts_distinct_documents(spark):
    cases = [
        (1, "twice\ntwice\n MENU\t\nend", "twice\ntwice\nend", 1),
        (1, "twice\ntwice\n MENU\t\nend", "twice\ntwice\nend", 1),
        (2, "menu\nend\nMenu\n", "end\n", 2),
        (3, "menu", "", 1),
        (None, "menu\nend\nmenu", "menu\nend\nmenu", 0),
        (4, None, "", 0),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, f"{DOCUMENT_SCHEMA}, expected string, lost long", cases)
    )
    result_df = drop_common_lines(docs, min_documents=2, min_chars=4)
    rows = as_dicts(result_df)
    assert len(rows) == len(cases) and conflicting_columns_preserved(rows)
    assert all(
        (row["text"], row["n_dropped"]) == (row["expected"], row["lost"])
        for row in rows
    )
    assert "Python" not in get_physical_plan(result_df)


def test_handles_line_shared_by_all_documents_and_very_long_document(
    spark, as_if_large
):
    footer = "All rights reserved by a publisher that does not exist"
    texts = [f"own\n{footer}\n" * 50_000, *(f"{n}\n{footer}" for n in range(1, 600))]
    actual = sorted_values(drop_common_lines(documents(spark, texts)))
    assert actual[0] == (0, "own\n" * 50_000, 100_001, 50_000)
    assert actual[1:] == [
        *((n, str(n), 2, 1) for n in range(1, 599)),
        (599, texts[-1], 2, 0),
    ]
