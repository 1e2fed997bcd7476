"""Count tokens, caching the counts so that each text is encoded only once per tokenizer.

The cache is a Parquet table of (`digest`, `n_tokens`) partitioned by tokenizer version. Each run
joins its text digests to that partition, encodes one document per missing digest, appends the new
counts and reads the results from the cache. On a warm cache no text is shuffled or encoded.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import string
import uuid
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.llm.documents import digest, document_key, sanitized_text, with_texts
from tapetalk.llm.words import chunks
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.scratch import materialize

MAX_TOKENIZER_BYTES = 64 << 20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_SPLIT_AT_ONCE = 1 << 21
# Mark split points with a byte that never occurs in UTF-8. Runs of whitespace are never split.
_SPLIT_MARKER = b"\xff"
_WHITESPACE = "|".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_SPLIT_MARKER_AFTER_WHITESPACE = f"({_WHITESPACE})".encode() + _SPLIT_MARKER

TokenCounter = Callable[[pa.Array], np.ndarray]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` for every row, caching any new counts.

    `tokenizer_path` is a `tokenizers` (.json) or SentencePiece (.model) file on the driver. No
    special tokens, truncation or padding are applied. Texts are normalised only in ways that
    preserve their count: null is treated as empty, with 0 bytes and 0 tokens. Duplicate rows are
    preserved. Concurrent jobs can share a cache, but may write duplicate entries.
    """
    spark = docs.sparkSession
    library, model = _read_tokenizer(Path(tokenizer_path))
    partition_path = f"{cache_path}/tokenizer={_tokenizer_fingerprint(library, model)}"
    FileSystem(spark, partition_path).make_folder(partition_path)

    doc_digests = materialize(
        docs.select(
            "doc_id",
            *document_key(),
            digest(sanitized_text()).alias("digest"),
            F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        )
    )
    unique_digests = doc_digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.min("tag").alias("tag"), F.count("*").alias("size")
    )
    cache_misses = materialize(
        unique_digests.join(
            _read_cached_counts(spark, partition_path), "digest", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        broadcast_model = spark.sparkContext.broadcast(model)

        @F.arrow_udf("long")
        def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = make_text_counter(library, broadcast_model.value)
            for batch in batches:
                yield pa.array(counter(batch), pa.int64())

        new_counts = with_texts(cache_misses, docs).select(
            "digest", token_count_udf("text").alias("n_tokens")
        )
        _append(new_counts, partition_path)
        broadcast_model.destroy()
    counts = materialize(
        unique_digests.select("digest", "size").join(
            _read_cached_counts(spark, partition_path), "digest"
        )
    )
    return join_skewed_groups(doc_digests, counts, ["digest"], "size").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_tokenizer(path: Path) -> tuple[str, bytes]:
    if path.suffix not in _LIBRARIES:
        raise ValueError(
            f"a tokenizer file ends in one of {', '.join(_LIBRARIES)}: {path}"
        )
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return _LIBRARIES[path.suffix], path.read_bytes()


def _tokenizer_fingerprint(library: str, model: bytes) -> str:
    """Hash everything besides the text that affects a count: library, version and model."""
    return hashlib.sha256(
        f"{library} {metadata.version(library)}\n".encode() + model
    ).hexdigest()


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    reader = spark.read.schema("digest binary, n_tokens long").option(
        "recursiveFileLookup", True
    )
    return (
        reader.parquet(partition_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _append(counts: DataFrame, partition_path: str) -> None:
    """Stage `counts` in a unique hidden directory, then publish it, to avoid write conflicts."""
    write_id = uuid.uuid4().hex
    counts.write.parquet(f"{partition_path}/_{write_id}")
    FileSystem(counts.sparkSession, partition_path).publish(
        f"{partition_path}/_{write_id}", f"{partition_path}/{write_id}"
    )


def make_text_counter(
    library: str, model: bytes
) -> Callable[[pa.Array | list[str]], list[int]]:
    """Build a function that counts the tokens in each text, given a serialised tokenizer."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        counter = _make_full_text_counter(
            lambda texts: processor.encode(texts, num_threads=1)
        )
    else:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        can_count_per_word = _respects_word_boundaries(json.loads(model))
        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counter = _make_full_text_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
        if can_count_per_word:
            counter = _make_per_word_counter(tokenizer, counter)
    return lambda texts: counter(pa.array(texts)).tolist() if len(texts) else []


def _make_full_text_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    """Build a token counter that passes each full text to `encode`."""

    def count_texts(texts: pa.Array) -> np.ndarray:
        decoded = ([text.decode() for text in chunk] for _, chunk in chunks(texts))
        return np.fromiter(
            (len(tokens) for chunk in decoded for tokens in encode(chunk)), np.int64
        )

    return count_texts


def _respects_word_boundaries(config: dict) -> bool:
    """Return True if no token can span a word and the space that follows it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _make_per_word_counter(
    tokenizer: tokenizers.Tokenizer, counter: TokenCounter
) -> TokenCounter:
    """Build a token counter that sums cached per-word counts, since most words repeat."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    delimiters = [char.encode() for char in " \n" if char not in "".join(added_tokens)]
    word_counter = _make_stem_counter(tokenizer, added_tokens, counter)

    def count_slice(texts: pa.Array) -> np.ndarray:
        # Arrow would otherwise retain the memory used by earlier slices.
        pa.default_memory_pool().release_unused()
        word_lists = _split_before(texts, delimiters)
        words = word_lists.values.dictionary_encode()
        counts = word_counter(words.dictionary.cast(pa.large_string()))[
            words.indices.to_numpy()
        ]
        return np.add.reduceat(counts, word_lists.offsets.to_numpy()[:-1])

    def count_by_word(texts: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(texts).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // _BYTES_SPLIT_AT_ONCE
        _, offsets, lengths = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        return np.concatenate(
            [
                count_slice(texts.slice(*row_range))
                for row_range in zip(offsets, lengths)
            ]
        )

    return count_by_word


def _split_before(texts: pa.Array, delimiters: list[bytes]) -> pa.ListArray:
    """Split `texts` before each delimiter that ends a word. An empty text gives one empty word."""
    marked = texts.cast(pa.large_binary())
    for delimiter in delimiters:
        marked = pc.replace_substring(marked, delimiter, _SPLIT_MARKER + delimiter)
    marked = pc.replace_substring_regex(marked, _SPLIT_MARKER_AFTER_WHITESPACE, rb"\1")
    return pc.split_pattern(marked, _SPLIT_MARKER)


def _make_cached_counter(counter: TokenCounter) -> TokenCounter:
    """Wrap `counter` to deduplicate its input and cache the counts of short words."""
    empty_cache = pa.chunked_array([], pa.large_string()), np.empty(0, np.int32)
    cached_words, cached_counts = empty_cache

    def count_with_cache(words: pa.Array) -> np.ndarray:
        nonlocal cached_words, cached_counts
        if len(cached_words) > _REMEMBERED_WORDS:
            cached_words, cached_counts = empty_cache
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        match_indices = pc.index_in(cached_words, unique_words).fill_null(-1).to_numpy()
        counts = np.full(len(unique_words), -1)
        counts[match_indices[match_indices >= 0]] = cached_counts[match_indices >= 0]
        is_miss = counts < 0
        counts[is_miss] = counter(unique_words.filter(is_miss))
        should_cache = is_miss & (
            pc.utf8_length(unique_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if should_cache.any():
            cached_words = pa.chunked_array(
                [*cached_words.chunks, unique_words.filter(should_cache)]
            )
            cached_counts = np.append(
                cached_counts, counts[should_cache].astype(np.int32)
            )
        return counts[encoded.indices.to_numpy()]

    return count_with_cache


def _make_stem_counter(
    tokenizer: tokenizers.Tokenizer, added_tokens: list[str], counter: TokenCounter
) -> TokenCounter:
    """Build a per-word token counter with a fast path for stems (a space followed by letters).

    Most words are a stem plus optional punctuation. The byte-level pre-tokenizer never splits a
    stem unless one of `added_tokens` starts inside it, so stems are passed directly to the
    tokenizer's model, which is much cheaper than a full encoding.
    """
    drop_start_chars = str.maketrans(
        "", "", "".join(token[:1] for token in added_tokens)
    )
    letters = _get_tokenizer_letters(tokenizer).translate(drop_start_chars)
    punctuation = string.punctuation.translate(drop_start_chars)
    tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()

    def count_with_model(stems: pa.Array) -> np.ndarray:
        stem_bytes = stems.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        byte_level_stems = (
            codecs.charmap_decode(stem, "strict", alphabet)[0] for stem in stem_bytes
        )
        return np.fromiter(map(len, map(tokenize, byte_level_stems)), np.int64)

    stem_counter = _make_cached_counter(count_with_model)
    remainder_counter = _make_cached_counter(counter)

    def count_by_stem(words: pa.Array) -> np.ndarray:
        stems = pc.utf8_rtrim(words, punctuation)
        is_stem = pc.and_(
            pc.equal(pc.utf8_rtrim(stems, letters), " "), pc.not_equal(stems, " ")
        )
        counts = remainder_counter(
            pc.if_else(is_stem, pc.utf8_ltrim(words, f" {letters}"), words)
        )
        counts[is_stem.to_numpy(zero_copy_only=False)] += stem_counter(
            stems.filter(is_stem)
        )
        return counts

    return count_by_stem


def _get_tokenizer_letters(tokenizer: tokenizers.Tokenizer) -> str:
    """Return the letters below the surrogate range, per the pre-tokenizer's Unicode version."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    chars = "".join(map(chr, range(ord("A"), 0xD800)))
    runs = (chars[start:end] for _, (start, end) in pre_tokenize(chars))
    return "".join(run for run in runs if len(pre_tokenize(f"a{run[0]}")) == 1)


def _byte_alphabet() -> str:
    """Return the byte-to-character mapping of a byte-level vocabulary, indexed by byte value."""
    chars = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    remapped_chars = (char for char in sorted(chars) if ord(char) > 255)
    return "".join(
        char if char in chars else next(remapped_chars) for char in map(chr, range(256))
    )
