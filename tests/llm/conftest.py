"""Shared fixtures for the corpus tests: datasets and cluster-like Spark settings."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapetalk.session import overridden
from tests.llm.corpus import generate_words

# Synthetic rows that cover the operators' edge cases.
_PASSAGE = " ".join(generate_words(1, 60))
_LINE = "A line of exactly forty code points: ÄÖ🙂"
_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "no break or\x1fspace\x85here",
    "la " * 300,
    " ".join(generate_words(2, 30_000)),
    _PASSAGE,
    _PASSAGE,
    _PASSAGE.replace(" ", "\x0b\r\n").upper(),
    f"before {_PASSAGE.replace(' ', chr(9))} between {_PASSAGE}",
    "Short_ITEM, über-kurz! And ÜBER kurz.",
    *(
        f"{n}\n{' ' * n}{_LINE}\r\n{_LINE.replace('line', 'LINE')}\n{_LINE[1:]}"
        for n in range(5)
    ),
    _LINE.lower(),
]
_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [0.5] * 64,
    [0.5] * 64,
    [-0.001] * 3,
    [9.0] * 70,
    [None] * 64,
]
_VECTORS += [[math.nan] * 64, [1.0, math.inf]]
_PAGES = [None, "", *["é" * 500] * 3, *["x" * 999] * 2, "\r\n\r\nWARC/1.1\r\n\r\n\0"]

_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10**12 - n, "text": text} for n, text in enumerate(_TEXTS)
    ],
    "embeddings": [
        {"vec_id": -50 * n, "embedding": x} for n, x in enumerate(_VECTORS, 1)
    ],
    "pages": [
        {"page_id": -n, "url": "a\r\nb", "html": html}
        for n, html in enumerate(_PAGES, 1)
    ],
    "benchmark": [
        {"item_id": 900 + 50 * n, "text": text}
        for n, text in enumerate(
            [None, "?!", "short item", "ÜBER kurz", _PASSAGE, _PASSAGE]
        )
    ],
    "labels": [{"doc_id": 10**12, "quality": 1, "toxic": 1}, {"doc_id": 10**12 - 1}],
}


@pytest.fixture(scope="session")
def awkward_corpus(captures, tmp_path_factory):
    """Return the path to a copy of the smallest corpus with edge-case rows added to every table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{captures}/sf0.001/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(captures, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name in _EDGE_CASE_ROWS:
        schema = pq.read_schema(f"{captures}/sf0.001/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and shrinking Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with overridden(spark, settings):
        yield
