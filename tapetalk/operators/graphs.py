"""Graph algorithms implemented as iterative joins and aggregations.

Each step joins the node states to the edges and aggregates by target, so messages to high-degree
nodes are combined before the shuffle. Each node also has a self-loop that preserves its own state.
A step therefore reads the state only once, and several steps can be chained into one query plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.sources.scratch import broadcast_if_small, materialize

_RANK_STEPS_PER_PASS = 10


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], steps_per_pass: int
) -> DataFrame:
    """Apply `step` until no row is `changed`, truncating lineage every `steps_per_pass` steps."""
    while True:
        for _ in range(steps_per_pass):
            state = step(state)
        state = materialize(state)
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected component, as `root`.

    `links` contains undirected (`source`, `target`) edges.
    """
    endpoints = "array(source, target)"
    edges = materialize(
        links.selectExpr(f"{endpoints} AS ends", f"explode({endpoints}) AS node")
        .selectExpr("node", "explode(ends) AS target")
        .distinct()
    )

    def propagate_min_root(roots: DataFrame) -> DataFrame:
        return (
            roots.join(edges, "node")
            .groupBy("target")
            .agg(
                F.min("root").alias("root"),
                F.expr("min(if(node = target, root, NULL)) AS old"),
            )
            .withColumnRenamed("target", "node")
        )

    def update_roots(roots: DataFrame) -> DataFrame:
        # Each node also passes a smaller root to its previous root (hooking), then every node moves
        # to its root's root (pointer jumping). Long chains converge in O(log n) steps.
        hooked = (
            propagate_min_root(roots)
            .selectExpr(
                "explode(array(node, old)) AS node", "root", "root < old AS changed"
            )
            .groupBy("node")
            .agg(F.min("root").alias("parent"), F.bool_or("changed").alias("changed"))
        )
        parents = roots.selectExpr("node AS parent", "root")
        return hooked.join(parents, "parent").select("node", "root", "changed")

    initial_roots = materialize(
        edges.groupBy("node").agg(F.min("target").alias("root"))
    )
    return iterate_until_converged(initial_roots, update_roots, steps_per_pass=1)


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's weighted PageRank `score` from (`source`, `target`, `weight`) links.

    Teleportation and jumps from dangling nodes are both uniform, so they only scale the result.
    The iteration solves `visits = 1 + damping * inflow`, which needs no global sum, and normalizes
    the visits once at the end. Each pass of ten steps ends by extrapolating from all ten iterates,
    which cuts the number of passes to about a third.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = (
        links.join(out_weights, "source")
        .selectExpr(
            "source AS node", "target", f"{damping!r}D * weight / outflow AS share"
        )
        .unionByName(
            nodes.selectExpr("node", "node AS target", "double(NULL) AS share")
        )
    )
    edges = broadcast_if_small(materialize(transitions))

    state, residual = nodes.selectExpr("node", "1D AS visits_0"), math.inf
    while residual > tolerance:
        for step in range(_RANK_STEPS_PER_PASS):
            prior_visits = (
                f"max(if(share IS NULL, {name}, NULL)) AS {name}"
                for name in state.columns[1:]
            )
            next_visits = (
                f"1 + coalesce(sum(visits_{step} * share), 0) AS visits_{step + 1}"
            )
            updated = (
                state.join(edges, "node")
                .groupBy("target")
                .agg(*map(F.expr, [*prior_visits, next_visits]))
            )
            state = updated.withColumnRenamed("target", "node")
        state, residual = _extrapolate(materialize(state), damping)
    total_visits = state.agg(F.sum("visits_0")).scalar()
    return state.select("node", (F.col("visits_0") / total_visits).alias("score"))


def _extrapolate(iterates: DataFrame, damping: float) -> tuple[DataFrame, float]:
    """Return the minimum-residual combination of one pass's iterates, and its residual.

    This is reduced rank extrapolation (Sidi, 2008). It needs only the Gram matrix of the
    differences between successive iterates, which is computed in a single aggregation.
    """
    steps = range(_RANK_STEPS_PER_PASS)
    deltas = (
        f"(visits_{n + 1} - visits_{n}) / sqrt(visits_{len(steps)}) AS change_{n}"
        for n in steps
    )
    upper = np.triu_indices(len(steps))
    sums = ", ".join(
        f"coalesce(sum(change_{i} * change_{j}), 0)" for i, j in zip(*upper)
    )
    gram = np.zeros((len(steps), len(steps)))
    gram[upper] = (
        iterates.selectExpr(*deltas).selectExpr(f"array({sums}) AS sums").first()[0]
    )
    gram += np.triu(gram, 1).T

    norms = np.sqrt(np.diag(gram))
    weights, residual = np.eye(len(steps))[-1], norms[-1]
    if norms.all():
        # The deltas are nearly collinear. Ridge regularization keeps the solve numerically stable.
        regularized = gram + np.diag(1e-13 * norms**2)
        coefficients = (
            np.linalg.solve(regularized / np.outer(norms, norms), 1 / norms) / norms
        )
        coefficients /= coefficients.sum()
        extrapolated_residual = math.sqrt(
            abs(coefficients @ regularized @ coefficients)
        )
        # To avoid stalling, extrapolate only if it beats plain iteration's guaranteed convergence.
        if extrapolated_residual < norms[0] * damping ** len(steps):
            weights, residual = coefficients, extrapolated_residual
    estimate = " + ".join(
        f"{weight!r}D * visits_{n}" for n, weight in enumerate(weights.tolist(), 1)
    )
    return (
        iterates.selectExpr("node", f"greatest({estimate}, 1D) AS visits_0"),
        residual,
    )
