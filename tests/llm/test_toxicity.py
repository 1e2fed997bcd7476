"""Obfuscated terms are matched, benign phrases are not, and new terms are learned from labels.

The insults here are synthetic test data.
"""

from __future__ import annotations

import pytest

from tapetalk.llm.lexicon import TermMatcher, normalize_words
from tapetalk.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_dicts,
    conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, values

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, hits",
    [
        ("You IDIOT!", 1),
        ("1d10ts and $cum", 2),
        ("іdіоt ｉｄｉｏｔ ídíöt id​iot 𝐢𝐝𝐢𝐨𝐭", 5),
        ("scum,scum scum$$$ @scum", 4),
        ("ki11\n  y0urself, b@stard", 2),
        ("scumble 5 10107 an idiom", 0),
        ("p0nd scum is idiot-proof", 0),
        ("pond scum scum", 1),
        ("", 0),
    ],
)
def test_term_match_counts(text, hits):
    lexicon = Lexicon()
    assert (
        len(
            TermMatcher(lexicon.weights, lexicon.exceptions).find(normalize_words(text))
        )
        == hits
    )


def test_accented_term_does_not_match_unaccented_word():
    matcher = TermMatcher({"zoño": 1.0}, [])
    assert matcher.find(normalize_words("zono Z0N\u0303O zoño")) == [("zoño", 1.0)] * 2


def test_score_decreases_with_length_and_covers_full_text(spark):
    rows = [
        (1, "stupid moron"),
        (1, " ".join([*generate_words(0, 100_000), "stupid moron"])),
        (None, None),
    ]
    result_df = score_toxicity(
        with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    )
    short_row, long_row, null_row = actual = as_dicts(result_df)
    assert short_row["toxicity"] > 0.5 > long_row["toxicity"] > null_row["toxicity"] > 0
    assert {"moron", "stupid"} <= {term.strip("*") for term in long_row["toxic_terms"]}
    assert conflicting_columns_preserved(actual)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_learns_toxic_stem_and_ignores_duplicated_boilerplate(spark):
    boilerplate = generate_words(0, 200)
    texts = [
        [*generate_words(n, 60), f"zorv{n % 7}x", f"zorv{n % 5}y"] for n in range(1, 41)
    ]
    texts += [[*boilerplate, "zorvy", str(n)] for n in range(60)]
    texts += [generate_words(n, 60) for n in range(100, 400)]
    labels = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [*((n, int(n < 100)) for n in range(400)), (0, None), (None, 1)],
    )
    lexicon = learn_lexicon(
        with_conflicting_columns(documents(spark, map(" ".join, texts))), labels
    )
    unseen_docs = documents(spark, ["what a z0rvish ZORVLING", " ".join(boilerplate)])
    (toxic_score,), (benign_score,) = values(
        score_toxicity(unseen_docs, lexicon), "toxicity"
    )
    assert toxic_score > 0.5 > benign_score


def test_single_class_labels_return_default_lexicon(spark):
    assert (
        learn_lexicon(
            documents(spark, ["a"]), make_dataframe(spark, LABEL_SCHEMA, [(0, 1)])
        )
        == Lexicon()
    )
