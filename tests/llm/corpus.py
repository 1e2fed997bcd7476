"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "KEY",
    "found",
    "result",
    "marks",
    "digest",
    "size",
    "line",
    "position",
    "node",
    "leader",
    "path",
    "plan",
    "pass",
    "tokens",
    "start",
    "spans",
    "trusted",
    "a.b",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce almost no shared n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgkmnprstaeiou", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_dataframe(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
