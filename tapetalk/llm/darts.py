"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tapetalk.llm.arrays import GOLDEN_GAMMA, mix64, expand_counts
from tapetalk.llm.words import HashedWords

_ELEMENTS_PER_BATCH = 1 << 14
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


class Shingles(NamedTuple):
    """Weighted sets as parallel arrays, sorted by `owners`, the set index of each element."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights)


def weighted_shingles(texts: list[bytes], width: int) -> Shingles:
    """Return each text's distinct shingles of `width` lowercased words, weighted 1 + ln(count).

    A shorter or empty text is padded to one shingle, so no set is empty.
    """
    tokenized = (text.decode().lower().encode().split() for text in texts)
    words = HashedWords(
        [tokens + [b""] * (width - len(tokens)) for tokens in tokenized]
    )
    text_indices, _, hashes = words.windows(width)
    for text_hashes in np.split(hashes, np.cumsum(words.counts - width + 1)[:-1]):
        text_hashes.sort()
    run_starts = np.flatnonzero(
        (np.diff(text_indices, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
    )
    return Shingles(
        text_indices[run_starts],
        hashes[run_starts],
        1 + np.log(np.diff(run_starts, append=len(hashes))),
    )


def dart_minhash(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature of `num_hashes` values for each set.

    The fraction of matching values in two signatures estimates their weighted Jaccard similarity.

    Each element seeds a unit-rate Poisson process over (weight, time), whose points are called
    darts. A dart hits a set if it falls below the element's weight in that set. Each dart hashes
    to one signature position, which stores the time of its earliest hit.
    """
    total_weights = shingles.totals()
    signatures = np.full((len(total_weights), num_hashes), np.inf)
    # Within this time limit, about six in seven sets have a hit in every signature position.
    time_limits = num_hashes * (math.log(num_hashes) + 2) / total_weights
    while len(shingles.owners):
        for start in range(0, len(shingles.owners), _ELEMENTS_PER_BATCH):
            batch = Shingles(
                *(column[start : start + _ELEMENTS_PER_BATCH] for column in shingles)
            )
            set_indices, times, bucket_hashes = _generate_dart_hits(
                batch, time_limits[batch.owners]
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_indices * num_hashes + bucket_hashes % num_hashes,
                times,
            )
        is_incomplete = np.isinf(signatures).any(axis=1)[shingles.owners]
        shingles, time_limits = (
            Shingles(*(column[is_incomplete] for column in shingles)),
            2 * time_limits,
        )
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal bands and hash each band to an LSH bucket."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    buckets = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        buckets = mix64(buckets + bands[:, :, row])
    return buckets.view(np.int64)


def _generate_dart_hits(
    shingles: Shingles, time_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, time and bucket hash of every hit within its element's time limit."""
    time_steps = np.ceil(time_limits).astype(np.int64)
    element_indices, cells = expand_counts(
        np.ceil(shingles.weights).astype(np.int64) * time_steps
    )
    weight_steps, time_steps = np.divmod(cells, time_steps[element_indices])
    cell_keys = ((weight_steps << 32) + time_steps).view(np.uint64)
    seeds = mix64(shingles.elements[element_indices] ^ mix64(cell_keys))

    cells, dart_indices = expand_counts(
        np.searchsorted(_POISSON_CDF, _to_unit_interval(seeds))
    )
    dart_hashes = mix64(
        seeds[cells] + (dart_indices + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    element_indices = element_indices[cells]
    times = time_steps[cells] + _to_unit_interval(dart_hashes)
    random_bits = mix64(dart_hashes)
    dart_weights = weight_steps[cells] + _to_unit_interval(random_bits)
    is_hit = (dart_weights < shingles.weights[element_indices]) & (
        times < time_limits[element_indices]
    )
    return (
        shingles.owners[element_indices[is_hit]],
        times[is_hit],
        (random_bits[is_hit] & 0xFFFFFFFF).view(np.int64),
    )


def _to_unit_interval(values: np.ndarray) -> np.ndarray:
    return (values >> 11).view(np.int64) * 2.0**-53
