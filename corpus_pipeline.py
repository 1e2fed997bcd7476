"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages except the last preserve their input columns. See
`tapetalk.llm.documents` for the handling of nulls, duplicate rows, extra columns and empty tables.

Run it as `python corpus_pipeline.py CORPUS OUTPUT [--stages FOLDER]`, or through `spark-submit`.
"""

from __future__ import annotations

import argparse
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.llm.decontamination import drop_contaminated
from tapetalk.llm.lines import without_common_lines
from tapetalk.llm.mixing import mix_sources
from tapetalk.llm.near_duplicates import drop_near_duplicates
from tapetalk.llm.plans import TRAINING_MIXTURE, read_table
from tapetalk.llm.quality import fit_quality, filter_by_quality
from tapetalk.session import build_session
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.scratch import materialize, scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or do not resemble those labelled as high quality."""
    positive_labels = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return filter_by_quality(docs, fit_quality(docs, positive_labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars`. Rows left with empty text are retained."""
    return without_common_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target weights, returning one row per document and epoch."""
    return mix_sources(docs, TRAINING_MIXTURE)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared directory.

    A stage's output is deleted once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(scratch_table(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def resume_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run_pipeline`, but checkpoint each stage by name in `folder` and skip completed ones.

    Output is published only once fully written, so a failed job resumes at the interrupted stage.
    Use a separate `folder` for each corpus: changes to the inputs are not detected.
    """
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, folder)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not fs.exists(path):
            staging_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.publish(staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark in Parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--stages", help="keep each stage's result here, and reuse those found"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    mixed_df = (
        resume_pipeline(spark, args.corpus, args.stages)
        if args.stages
        else run_pipeline(spark, args.corpus)
    )
    mixed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
