"""Graph algorithms and tiled correlations match dense linear algebra and known graph structures."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tapetalk.operators import graphs, networks
from tapetalk.schemas import CAPTURE_SCHEMAS
from tapetalk.tasks import correlation
from tests.rows import at, make_dataframe, sorted_values, trades, values

START = at("2024-01-01")


def test_connected_components_converge_on_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(150), 150)
    chains = [nodes[:120], nodes[120:149], nodes[149:] * 2]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = make_dataframe(spark, "source int, target int", edges)
    expected = {node: min(chain) for chain in chains for node in chain}
    assert dict(values(graphs.connected_components(edges_df))) == expected


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_cycles(spark):
    rng = random.Random(0)
    weights = {
        (rng.randrange(25), rng.randrange(32)): rng.randrange(1, 9) for _ in range(70)
    }
    weights |= {(0, 30): 1, (30, 31): 1, (31, 30): 1, (1, 32): 5}
    weights |= dict.fromkeys(pairwise([*range(32, 49), 32]), 1)
    transition_matrix = np.zeros((50, 50))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(50) - 0.85 * transition_matrix.T, np.full(50, 0.15 / 50)
    )

    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(spark, "source long, target long, weight int", rows)
    ranks = graphs.page_rank(spark.range(50).toDF("node"), edges_df)
    np.testing.assert_allclose(
        [score for _, score in sorted_values(ranks)], expected, rtol=1e-9
    )


def test_conversion_has_no_hop_limit(spark):
    assets = ["USD", *(f"A{n}" for n in range(1, 11))]
    pairs = [
        (a + b, *((b, a) if n % 2 else (a, b)))
        for n, (a, b) in enumerate(pairwise(assets))
    ]
    listings = make_dataframe(
        spark, CAPTURE_SCHEMAS["pair_listings"], [*pairs, ("UNTRADED", "X", "USD")]
    )
    trades_df = trades(
        spark, [(p[0], 6.0 if n % 2 else 2.0, 1.0, START) for n, p in enumerate(pairs)]
    )
    rates = {
        row[0]: row[1:]
        for row in values(networks.compute_conversion_rates(trades_df, listings, "USD"))
    }
    assert rates["USD"] == (0, None, 1)
    assert rates["A10"] == (10, "A9A10", 3**5)
    assert rates["X"] == (None, None, None)


def make_trades_from_returns(spark, returns: pd.DataFrame, gap: timedelta):
    prices = np.exp(returns.cumsum())
    rows = [
        (s, p, 1.0, START + n * gap)
        for s in prices
        for n, p in prices[s].dropna().items()
    ]
    return trades(spark, rows)


def test_each_watchlist_symbol_pair_is_correlated_once(spark):
    noise = np.random.default_rng(0).normal(0, 0.01, (30, 9))
    returns = pd.DataFrame(noise, columns=list("ABCDEFGHI"))
    returns.loc[20:, "A"] = np.nan
    watchlist = make_dataframe(spark, CAPTURE_SCHEMAS["watchlist"], enumerate(returns))
    result = networks.compute_watchlist_correlations(
        make_trades_from_returns(spark, returns, timedelta(hours=1)), watchlist
    )
    matrix = returns[1:].corr()
    expected = [
        (a, b, pytest.approx(matrix[a][b], abs=1e-9))
        for a, b in combinations(returns, 2)
    ]
    assert sorted_values(result.drop("hours")) == expected


def test_comovement_groups_merge_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(networks, "MAX_TILE_SYMBOLS", 3)
    angles = np.arange(41) * 2 * np.pi / 40
    # Adjacent series are 30 degrees out of phase and correlate at 0.87; those two apart at 0.5.
    chain = {f"C{n}": np.sin(angles + n * np.pi / 6) for n in range(6)}
    clique = {f"H{n}": np.sin(3 * angles) * (n + 1) for n in range(5)}
    returns = pd.DataFrame(chain | clique | {"FLAT": 0 * angles}) / 100
    actual = sorted_values(
        networks.find_comovement_groups(
            make_trades_from_returns(spark, returns, timedelta(days=1))
        )
    )
    assert actual == [
        *((f"C{n}", "C0", 6, 1 if n in (0, 5) else 2) for n in range(6)),
        ("FLAT", "FLAT", 1, 0),
        *((f"H{n}", "H0", 5, 4) for n in range(5)),
    ]


def test_correlation_is_undefined_for_zero_variance_overlap():
    series = {
        "A": [0.1, 0.1, 0.1, 5.0],
        "B": [1.0, 2.0, 4.0],
        "C": [1e6 + 1, 1e6 + 2, 1e6 + 4],
    }
    tile = pa.Table.from_pylist(
        [
            {
                "symbol": symbol,
                "period": n,
                "log_return": r,
                "is_row": True,
                "is_column": True,
            }
            for symbol, returns in series.items()
            for n, r in enumerate(returns)
        ]
    )
    for min_corr in (-1, 1 - 1e-12):
        assert correlation.find_connected_components(tile, 3, min_corr)[
            "symbol"
        ].to_pylist() == ["B", "C"]
