"""Drop boilerplate: lines that stand in many documents. Built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.documents import (
    KEY,
    WHITESPACE,
    digest,
    document_key,
    sanitized_text,
    join_sparse_annotations,
)
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.scratch import materialize, scratch_table


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (before) and `n_dropped`.

    Lines end at a line feed. They are compared without outer ASCII whitespace and with A-Z in lower
    case. A line of at least `min_chars` code points that stands in at least `min_documents`
    documents stays only in the one with the largest id. A null or empty text is one empty line.
    See `documents` for repeated rows and other columns.

    Only line digests and positions are shuffled to decide. Texts that lose a line move once, whole.
    """

    def apply(found: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(found["positions"]),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(found["positions"])).cast("long"),
        }

    return join_sparse_annotations(
        docs, _find_lines_to_drop(docs, min_documents, min_chars), apply
    )


def without_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """The same as `drop_common_lines`, but no column is added."""
    drops = _find_lines_to_drop(docs, min_documents, min_chars)
    return join_sparse_annotations(
        docs, drops, lambda found: {"text": _remove_lines(found["positions"])}
    )


def _split_lines() -> Column:
    return F.split(sanitized_text(), "\n")


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """The `positions` of the lines to drop, for each document that loses any."""
    folded = F.translate("line", ascii_uppercase, ascii_lowercase)
    holdings = (
        docs.select(*document_key(), "text")
        .select(*KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_chars)
        .groupBy(digest(folded).alias("digest"), *KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    with scratch_table(holdings) as holdings:
        common = (
            holdings.groupBy("digest")
            .agg(F.count("*").alias("documents"), F.max(F.struct(*KEY)).alias("keeper"))
            .filter(F.col("documents") >= min_documents)
        )
        with scratch_table(common) as common:
            return materialize(
                join_skewed_groups(holdings, common, ["digest"], "documents")
                .filter(F.struct(*KEY) != F.col("keeper"))
                .groupBy(*KEY)
                .agg(F.flatten(F.collect_list("positions")).alias("positions"))
            )


def _remove_lines(dropped: Column) -> Column:
    """The text without the lines at the positions `dropped`, in time linear in both."""

    def reassemble(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    # Bound to a lambda variable, the text is split once instead of once per line.
    rest = F.transform(F.array(_split_lines()), reassemble)[0]
    return F.when(dropped.isNull(), sanitized_text()).otherwise(rest)
