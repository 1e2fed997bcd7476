"""Cached token counts match the tokenizer libraries, and each text is encoded only once."""

from __future__ import annotations

import os
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tapetalk.llm.token_counts import count_tokens, make_text_counter
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, sorted_values, values

TEXTS = [
    "It's  two spaces.\n\n Über 🙂 ",
    "a <|endoftext|> b<s>",
    " ".join(generate_words(0, 20_000)),
    "",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_tokenizers_sharing_a_cache_match_reference_counts(
    spark, tmp_path, as_if_large
):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (1, TEXTS[0]), (None, "no id"), (9, None)]
    docs = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        reference_counter = make_reference_token_counter(get_tokenizer_path(name))
        expected = [
            (n, len((text or "").encode()), reference_counter(text or ""))
            for n, text in rows
        ]
        actual = values(count_tokens(docs, get_tokenizer_path(name), str(tmp_path)))
        assert sorted(actual, key=str) == sorted(expected, key=str)


def test_appends_only_distinct_cache_misses(spark, tmp_path):
    def run_and_get_cache_size(*texts):
        docs = documents(spark, texts)
        counts = count_tokens(
            docs, get_tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
        )
        assert [row[2] for row in sorted_values(counts)] == [
            len(text.split()) for text in texts
        ]
        return sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.rglob("*.parquet")
        )

    assert run_and_get_cache_size("one", "one two", "one") == 2
    assert run_and_get_cache_size("one two", "one") == 2
    assert run_and_get_cache_size("one", "one two three", "one two three") == 3


def test_per_word_counting_matches_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    counter = make_text_counter("tokenizers", Path(path).read_bytes())
    reference_counter = make_reference_token_counter(path)
    edge_cases = [
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        "᠎",
        "'s",
        "'",
        "<|endoftext|>",
    ]

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.sampled_from([*edge_cases, "the", "7", "."]) | st.text(max_size=3)
        ).map("".join)
    )
    def assert_matches_reference(text):
        assert counter([text]) == [reference_counter(text)]

    assert_matches_reference()


def test_plain_words_skip_full_encoding_and_are_tokenized_once(monkeypatch):
    path = get_tokenizer_path("byte_bpe_50k.json")
    stems = ["".join(letters) for letters in product("taéж語", repeat=4)]
    texts = [f"So {f'{punctuation} '.join(stems)}\n" for punctuation in ("", ",", "?!")]
    expected = list(map(make_reference_token_counter(path), texts))

    spy = Mock(wraps=Tokenizer.from_file(path))
    monkeypatch.setattr("tokenizers.Tokenizer", Mock(from_buffer=lambda model: spy))
    counter = make_text_counter("tokenizers", Path(path).read_bytes())
    assert counter(texts[:2]) + counter(texts[2:]) == expected
    encoded_texts = [
        text for call in spy.encode_batch_fast.call_args_list for text in call.args[0]
    ]
    assert sorted(encoded_texts) == ["", "\n", ",", "?!", "So"]
    assert spy.model.tokenize.call_count == len(stems)


@pytest.mark.parametrize(
    "added",
    [
        [],
        ["he.", "c++", ".\n", "\n\n"],
        [AddedToken(x, single_word=True) for x in "é!"],
    ],
)
def test_counts_match_reference_with_added_tokens_chunking_and_cache_eviction(
    monkeypatch, added
):
    monkeypatch.setattr("tapetalk.llm.token_counts._BYTES_SPLIT_AT_ONCE", 20)
    monkeypatch.setattr("tapetalk.llm.token_counts._REMEMBERED_WORDS", 30)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(added)
    counter = make_text_counter("tokenizers", tokenizer.to_str().encode())
    fragments = [
        " the",
        " c",
        " é",
        " ÿÅ",
        " 語",
        " " + "x" * 40,
        "++",
        "'s",
        "<|endoftext|>",
    ]
    fragments += list(" \n\r\xa0\u3000\0.!'_7²\u0301")
    text_strategy = st.lists(
        st.sampled_from(fragments) | st.text(max_size=1), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(text_strategy, max_size=6))
    def assert_matches_reference(texts):
        assert counter(texts) == [
            len(tokenizer.encode(x, add_special_tokens=False)) for x in texts
        ]

    assert_matches_reference()


def test_counts_null_blank_invalid_and_duplicate_rows(spark, tmp_path):
    # The invalid UTF-8 is intentional, synthetic test data.
    texts = [None, b"", b" ", b"\n \n", b" a\xff b\xff", b"a\0 b", b"a   b ", b"a   b "]
    rows = [(doc_id, text) for doc_id in (1, None) for text in texts]
    docs = make_dataframe(spark, "doc_id long, text binary", rows)
    path = get_tokenizer_path("byte_bpe_50k.json")
    reference_counter = make_reference_token_counter(path)
    decoded_rows = [
        (doc_id, (text or b"").decode(errors="replace")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(text.encode()), reference_counter(text))
        for doc_id, text in decoded_rows
    ]
    actual = values(count_tokens(docs, path, str(tmp_path)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rejects_unsupported_tokenizer_format(spark, tmp_path):
    with pytest.raises(ValueError, match="json"):
        count_tokens(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.tiktoken"),
            str(tmp_path),
        )
