"""Preconfigured plans that run each corpus operator on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url,
html). Plans that rewrite texts return a SHA-256 of each new text instead of the text itself.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.llm.decontamination import mark_contamination
from tapetalk.llm.documents import WHITESPACE
from tapetalk.llm.impact_search import build_index, quantize_embeddings, search
from tapetalk.llm.lines import drop_common_lines
from tapetalk.llm.mixing import Mixture, mix_sources
from tapetalk.llm.near_duplicates import near_duplicate_classes
from tapetalk.llm.quality import fit_quality, score_quality
from tapetalk.llm.substrings import remove_repeated_spans
from tapetalk.llm.token_counts import count_tokens
from tapetalk.llm.toxicity import learn_lexicon, score_toxicity
from tapetalk.llm.warc import extract_page_metadata, read_warc, write_warc
from tapetalk.sources.scratch import create_scratch_folder

# Upsample curated sources and lower-resource languages for up to two epochs, downsampling web data.
TRAINING_MIXTURE = Mixture(
    domains={f"src{i}": "curated" for i in range(12, 16)}
    | {f"src{i}": "forums" for i in range(16, 20)},
    domain_weights={"web": 5, "curated": 3, "forums": 2},
    lang_weights={"en": 5, "de": 2, "es": 1.5, "fr": 1.5},
    source_weights={"src0": 2},
    max_epochs=2,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word spans that also occur earlier, and count the words removed per document."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents"), width=20
    )
    normalized_text = F.regexp_replace(
        F.btrim("text", F.lit(WHITESPACE)), r"[\t-\r]\s*| \s+", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    cache_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a context length of `limit` tokens.

    Defaults to the byte-level BPE tokenizer in $TOKENIZER_DIR and an empty cache.
    """
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        cache_path or create_scratch_folder(spark),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a weighted Jaccard similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).drop(
        "class_size"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate boilerplate lines found in five or more documents, counting drops per document."""
    deduplicated = drop_common_lines(
        read_table(spark, folder, "documents"), min_documents=5, min_chars=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five embeddings by inner product for each `vec_id` divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=256)
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back and list the verified pages."""
    archive_path = f"{create_scratch_folder(spark)}/warc"
    # The pages have no capture timestamp, so use the Unix epoch.
    write_warc(
        read_table(spark, folder, "pages"), archive_path, datetime.fromtimestamp(0, UTC)
    )
    return extract_page_metadata(read_warc(spark, archive_path)).drop("url", "html")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, folds=5)
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, lexicon), "toxicity", held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one of three folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, folds=3)
    positive_labels = read_table(spark, folder, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _select_predictions(
        score_quality(docs, fit_quality(docs, positive_labels)), "quality", held_out
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark, width=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents using `TRAINING_MIXTURE`, returning one row per selected document and epoch."""
    return mix_sources(read_table(spark, folder, "documents"), TRAINING_MIXTURE)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= 0.5).cast("int").alias("predicted"),
    )
