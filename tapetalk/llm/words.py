"""64-bit word and n-gram hashing for steps that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from tapetalk.llm.arrays import GOLDEN_GAMMA, expand_counts

_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 256


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Split the UTF-8 `texts` into chunks, yielding (index of first text, chunk) pairs.

    Intermediate arrays are many times larger than their input, so chunking bounds task memory.
    """
    start_index, chunk, chunk_bytes = 0, [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES or len(chunk) == _CHUNK_ROWS:
            yield start_index, chunk
            start_index = start_index + len(chunk)
            chunk = []
            chunk_bytes = 0
    if chunk:
        yield start_index, chunk


def find_word_starts(is_separator: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in a text, given a mask of its separator bytes."""
    return np.flatnonzero(np.diff(is_separator, prepend=True))[::2]


def remove_words(text: bytes, word_starts: np.ndarray, remove_mask: np.ndarray) -> str:
    """Remove the words flagged in `remove_mask` from `text`, with their trailing separators."""
    keep_mask = np.repeat(
        np.append(True, ~remove_mask), np.diff(word_starts, prepend=0, append=len(text))
    )
    return np.frombuffer(text, np.uint8)[keep_mask].tobytes().decode()


class HashedWords:
    """Word hashes for a batch of texts, stored in one flat array."""

    def __init__(self, texts: Sequence[Sequence[bytes]]) -> None:
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts))
        self.hashes = np.fromiter(hashes, np.uint64, self.counts.sum())

    def rolling(self, width: int) -> np.ndarray:
        """Return the rolling hash of each `width`-word window, including those that span texts."""
        window_hashes = self.hashes[: max(len(self.hashes) - width + 1, 0)].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += self.hashes[offset : offset + len(window_hashes)]
        return window_hashes

    def places(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each `width`-word window within a text."""
        return expand_counts(np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset and hash of each `width`-word window within a text."""
        text_indices, starts = self.places(width)
        return (
            text_indices,
            starts,
            self.rolling(width)[self.firsts[text_indices] + starts],
        )
