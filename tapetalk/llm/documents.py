"""Document keys, shared conventions and helpers for joining annotations back to input rows.

Every operator takes a DataFrame with an integer `doc_id` and a `text`, and follows these rules:

- Null text is treated as empty. Invalid UTF-8 is read as U+FFFD. Text is never truncated.
- A document is identified by its id and text. Rows that duplicate both count as one document, and
  each receives its result. Rows that share only the id are distinct documents, ordered by text hash.
- A null id is treated as the largest id.
- Other columns pass through unchanged regardless of their names or values, except that an output
  column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.

Operators compute results on narrow tables keyed by `KEY`, and shuffle text only to apply them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.sources.scratch import fits_broadcast

KEY = ["id", "tag"]
MAX_DOC_ID = 2**63 - 1
WHITESPACE = " \t\n\x0b\x0c\r"

# Bloom filter sizing, in 64-bit words. The false positive rate is about 0.5% up to 4 million keys.
_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def sanitized_text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the `KEY` columns, which identify and order documents."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(sanitized_text(text_column)).alias("tag"),
    ]


def digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of `text`, for use in equality comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add `fields` of `struct_expr` as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(docs, "result")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return docs.withColumn(temp_col, struct_expr).withColumns(columns).drop(temp_col)


def join_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `annotations_df` to `docs` and add the columns returned by `derive_columns`.

    `annotations_df` must have at most one row per `KEY`. `derive_columns` receives that row as a
    struct, or null for unmatched documents.
    """
    key_col = unique_column_name(docs, "key")
    annotation_col = unique_column_name(docs, "found")
    packed_df = annotations_df.select(
        F.struct(*KEY).alias(key_col),
        F.struct(*annotations_df.drop(*KEY).columns).alias(annotation_col),
    )
    joined_df = docs.withColumn(key_col, F.struct(*document_key())).join(
        packed_df, key_col, "left"
    )
    return joined_df.withColumns(dict(derive_columns(F.col(annotation_col)))).drop(
        key_col, annotation_col
    )


def join_sparse_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Join like `join_annotations`, but avoid shuffling most unannotated documents.

    Use this when many documents have no annotation. `annotations_df` must be materialized.
    """
    if fits_broadcast(annotations_df):
        return join_annotations(docs, F.broadcast(annotations_df), derive_columns)
    candidates_df, unmatched_df = split_by_bloom_filter(docs, annotations_df)
    # A join to an empty table is optimized away, leaving a null of the correct type.
    passthrough_df = join_annotations(
        unmatched_df, annotations_df.limit(0), derive_columns
    )
    return passthrough_df.union(
        join_annotations(candidates_df, annotations_df, derive_columns)
    )


def with_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's `text` onto `wanted`, a materialized table with the `KEY` columns."""
    texts_df = docs.select(*document_key(), sanitized_text().alias("text"))
    if fits_broadcast(wanted):
        texts_df = texts_df.join(F.broadcast(wanted.select(*KEY)), KEY, "left_semi")
    return texts_df.dropDuplicates(KEY).join(wanted, KEY)


def split_by_bloom_filter(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows that may be in `keys_df` and rows that definitely are not.

    `keys_df` must be a materialized table with the `KEY` columns. No text is shuffled: only a Bloom
    filter of bounded size is broadcast, so the first result still needs an exact join. Exceeding
    the filter's capacity adds false positives but does not affect correctness.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    hash_col, word_col, bits_col = (
        unique_column_name(docs, name) for name in ("hashed", "word", "bits")
    )
    word_idx = F.pmod(F.shiftright(hash_col, 6 * _BITS_PER_KEY), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"(1L << (({hash_col} >> {6 * n}) & 63))" for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter_df = (
        keys_df.select(F.xxhash64(*KEY).alias(hash_col))
        .groupBy(word_idx.alias(word_col))
        .agg(F.bit_or(mask).alias(bits_col))
    )
    probed_df = docs.withColumn(hash_col, F.xxhash64(*document_key())).withColumn(
        word_col, word_idx
    )
    probed_df = probed_df.join(F.broadcast(bloom_filter_df), word_col, "left")
    is_candidate = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    temp_cols = hash_col, word_col, bits_col
    return probed_df.filter(is_candidate).drop(*temp_cols), probed_df.filter(
        ~is_candidate
    ).drop(*temp_cols)
