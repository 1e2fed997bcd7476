"""Test corpus plans against reference SQL and held-out labels, and on edge-case and empty input."""

from __future__ import annotations

import shutil
import zlib

import duckdb
import pandas as pd
import pytest

from tapetalk.llm import plans, plans_sql
from tests.compare import assert_tables_equal

PLANS_WITH_SQL = [
    plans.substring_dedup,
    plans.line_dedup,
    plans.nearest_vectors,
    plans.warc_round_trip,
    plans.benchmark_contamination,
]
CLASSIFIERS = [
    (plans.toxicity_scores, "toxic", 5, 0),
    (plans.quality_scores, "quality", 3, 1),
]


@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, awkward_corpus, plan):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{awkward_corpus}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(plans_sql, plan.__name__.upper())
        ).to_arrow_table()
    assert_tables_equal(plan(spark, awkward_corpus).toArrow(), expected)


@pytest.mark.parametrize(
    "plan",
    [*PLANS_WITH_SQL, plans.token_counts, plans.toxicity_scores, plans.quality_scores],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("plan", [plans.token_counts, plans.near_duplicates])
def test_returns_one_row_per_document(spark, awkward_corpus, plan):
    ids = pd.read_parquet(f"{awkward_corpus}/documents.parquet").doc_id
    assert sorted(plan(spark, awkward_corpus).toPandas().doc_id) == sorted(ids)


def test_source_mix_token_total_matches_corpus(spark, awkward_corpus):
    texts = pd.read_parquet(f"{awkward_corpus}/documents.parquet").text.dropna()
    mix = plans.source_mix(spark, awkward_corpus).toPandas()
    assert mix.tokens_taken.sum() == sum(len(text.encode().split()) for text in texts)


@pytest.mark.parametrize("plan, label, folds, fold", CLASSIFIERS)
def test_per_class_recall_on_held_out_rows(spark, captures, plan, label, folds, fold):
    labels = pd.read_parquet(f"{captures}/sf0.1/labels.parquet")
    scored = plan(spark, f"{captures}/sf0.1").toPandas().merge(labels)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.groupby(held_out[label]).mean().min() >= 0.9
    # Some low-quality documents are labelled toxic but no longer contain any toxic terms.
    is_predictable = (
        (label == "quality") | (held_out.quality == 1) | (held_out.toxic == 0)
    )
    assert is_correct[is_predictable].groupby(held_out[label]).mean().min() >= 0.98


@pytest.mark.parametrize("plan, label, folds, fold", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, awkward_corpus, tmp_path, plan, label, folds, fold
):
    flipped_dir = shutil.copytree(awkward_corpus, tmp_path / "flipped")
    labels = pd.read_parquet(flipped_dir / "labels.parquet")
    is_held_out = [zlib.crc32(b"%d" % n) % folds == fold for n in labels.doc_id]
    labels.loc[is_held_out, label] = 1 - labels[label]
    labels.to_parquet(flipped_dir / "labels.parquet")
    scores = plan(spark, awkward_corpus).toArrow()
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())
    assert_tables_equal(plan(spark, str(flipped_dir)).toArrow(), scores)
