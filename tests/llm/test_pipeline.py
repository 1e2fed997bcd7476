"""Each pipeline stage removes only the test data it is meant to filter out."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.scratch import materialize
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    as_dicts,
    conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe

FOOTER = "subscribe to our imaginary letter for more of this"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_rows(spark, tmp_path):
    texts = {n: " ".join(generate_words(n, 100 + n)) for n in range(60)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(10, 20)}
    texts |= {100 + n: "BUY NOW!!! $$$ " * (20 + n) for n in range(15)} | {
        120: None,
        121: "",
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]} again",
        None: " ".join(generate_words(99, 30_000)),
    }
    rows = [
        (n, text, *(("en", "src1") if n else (None, None)), 0)
        for n, text in texts.items()
    ]
    tables = {
        "labels": make_dataframe(
            spark, "doc_id long, quality int", [(n, 1) for n in range(0, 60, 2)]
        ),
        "benchmark": make_dataframe(
            spark, "item_id long, text string", [(0, " ".join(generate_words(3, 12)))]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    docs = input_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, [*rows, rows[4]])
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = as_dicts(docs)
        assert conflicting_columns_preserved(outputs[name])

    ids = {
        name: {row["doc_id"] for row in stage_rows}
        for name, stage_rows in outputs.items()
    }
    clean_ids = {*range(60), None}
    assert ids["quality"] == ids["line_dedup"] == clean_ids | {200, 201}
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if FOOTER in row["text"]
    ] == [19]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert ids["near_dedup"] == clean_ids and len(outputs["near_dedup"]) == len(
        clean_ids
    )
    assert ids["mixing"] <= ids["decontamination"] == clean_ids - {3}
    word_count = sum(len(row["text"].split()) for row in outputs["decontamination"])
    assert sum(row["tokens_taken"] for row in outputs["mixing"]) == word_count


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, awkward_corpus, monkeypatch
):
    fs = FileSystem(spark, awkward_corpus)
    input_paths = []
    exists_by_stage = []

    def spy_stage(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([fs.exists(path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    result_df = corpus_pipeline.run_pipeline(spark, awkward_corpus)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [fs.exists(path) for path in input_paths] == [True, False, False, False]
    assert result_df.count() == spark.read.parquet(input_paths[0]).count()


def test_pipeline_resumes_from_failed_stage(
    spark, awkward_corpus, tmp_path, monkeypatch
):
    expected = corpus_pipeline.run_pipeline(spark, awkward_corpus).toArrow()
    started_stages = []

    def inject_transient_failure(name, stage):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            if name == "decontamination" and started_stages.count(name) == 1:
                return docs.filter(
                    "if(doc_id = 0, true, boolean(raise_error('disk is gone')))"
                )
            return stage(spark, docs, sf_dir)

        return name, run_stage

    stages = [inject_transient_failure(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException):
        corpus_pipeline.resume_pipeline(spark, awkward_corpus, str(tmp_path))
    resumed_df = corpus_pipeline.resume_pipeline(spark, awkward_corpus, str(tmp_path))
    assert started_stages == [
        "quality",
        "line_dedup",
        "near_dedup",
        *["decontamination"] * 2,
        "mixing",
    ]
    assert_tables_equal(resumed_df.toArrow(), expected)
