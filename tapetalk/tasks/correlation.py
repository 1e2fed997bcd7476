"""Pearson correlations between the row and column return series of one correlation matrix tile.

A tile has the columns (`symbol`, `period`, `log_return`, `is_row`, `is_column`). Each pair of
series is correlated over its overlapping periods.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FOREST_SCHEMA = "symbol string, root string, links bigint"

# Below this fraction of the sum of squares, a variance has lost too much precision to cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


class _Pairs(NamedTuple):
    """Index pairs into the sorted `symbols`, smaller index first, with their correlations."""

    symbols: pa.Array
    first: np.ndarray
    second: np.ndarray
    correlation: np.ndarray


def find_connected_components(
    tile: pa.Table, min_periods: int, min_correlation: float
) -> pa.Table:
    """Return each correlated symbol with its degree and the smallest symbol in its component."""
    pairs = _compute_pairwise_correlations(tile, min_periods)
    is_edge = pairs.correlation >= min_correlation
    src = np.concatenate([pairs.first[is_edge], pairs.second[is_edge]])
    dst = np.concatenate([pairs.second[is_edge], pairs.first[is_edge]])
    roots = np.arange(len(pairs.symbols))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    nodes, degrees = np.unique(src, return_counts=True)
    return pa.table(
        {
            "symbol": pairs.symbols.take(nodes),
            "root": pairs.symbols.take(roots[nodes]),
            "links": degrees,
        }
    )


def _compute_pairwise_correlations(tile: pa.Table, min_periods: int) -> _Pairs:
    symbols = pc.unique(tile["symbol"]).sort()
    symbol_idx = pc.index_in(tile["symbol"], symbols).to_numpy()
    periods, period_idx = np.unique(tile["period"].to_numpy(), return_inverse=True)
    values = np.zeros((len(symbols), len(periods)))
    present = np.zeros_like(values)
    values[symbol_idx, period_idx] = tile["log_return"].to_numpy()
    present[symbol_idx, period_idx] = 1

    rows, columns = (
        np.unique(symbol_idx[tile[side].to_numpy()]) for side in ("is_row", "is_column")
    )
    x = values[rows]
    has_x = present[rows]
    y = values[columns]
    has_y = present[columns]
    overlap_counts = has_x @ has_y.T
    mask = overlap_counts >= min_periods
    if np.array_equal(rows, columns):
        mask = np.triu(mask, 1)

    count = overlap_counts[mask]
    sum_x = (x @ has_y.T)[mask]
    sum_y = (has_x @ y.T)[mask]
    sum_sq_x = (x**2 @ has_y.T)[mask]
    sum_sq_y = (has_x @ y.T**2)[mask]
    sq_dev_x = sum_sq_x - sum_x**2 / count
    sq_dev_y = sum_sq_y - sum_y**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        correlations = ((x @ y.T)[mask] - sum_x * sum_y / count) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    row_idx, column_idx = np.nonzero(mask)
    a, b = rows[row_idx], columns[column_idx]
    ill_conditioned = (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
    )
    for pair in np.flatnonzero(ill_conditioned):
        overlap = (present[a[pair]] * present[b[pair]]).astype(bool)
        correlations[pair] = _centred_pearson(
            values[a[pair], overlap], values[b[pair], overlap]
        )
    return _Pairs(symbols, np.minimum(a, b), np.maximum(a, b), correlations.clip(-1, 1))


def _centred_pearson(x: np.ndarray, y: np.ndarray) -> float:
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
