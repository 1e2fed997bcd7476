"""Mix sources to target weights by hierarchical token budgets. Built-in functions only.

The budget flows down a tree of domain, language and source. Each node shares its budget among its
children by weight. What a child cannot supply within the allowed epochs goes to its siblings, and
only what they cannot supply together is left to other branches. Each leaf then repeats its
documents epoch after epoch, each epoch in its own seeded order, up to its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.llm.documents import (
    KEY,
    WHITESPACE,
    document_key,
    unique_column_name,
    sanitized_text,
)
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """The tree's weights and the size of the mix.

    Weights are relative among the siblings that have data. A name that is not listed, or is null,
    weighs 1, and a weight of 0 leaves a branch out. Sources that `domains` does not list belong to
    `default_domain`. Without a `token_budget`, the mix is as large as the corpus.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    token_budget: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for level in self.levels for weight in level.values()
        ):
            raise ValueError("weights must be finite and not negative")
        if self.max_epochs < 1 or (self.token_budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and token_budget not negative"
            )

    @property
    def levels(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """The plan of `mix_sources`: each leaf's `documents` and `tokens`, and its token `budget`."""
    budgets = _allocate_leaf_budgets(
        _build_sampling_units(docs, mixture, _token_count(tokens)), mixture
    )
    names = (
        F.col("path")[n].alias(name)
        for n, name in enumerate(("domain", "lang", "source"))
    )
    return budgets.select(*names, "documents", "tokens", "budget")


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Each chosen row of `docs`, which also have `lang` and `source`, once for each `epoch` from 0.

    Adds `domain`, `n_tokens`, `tokens_taken` and the `draw` that orders an epoch. `tokens` gives a
    row's size and defaults to its number of words. Texts stay whole, but of a leaf's last document
    only the first `tokens_taken` count, so the budgets are met exactly. A budget beyond what the
    corpus can supply takes everything `max_epochs` times.

    Rows without tokens are never chosen. A null language or source is a branch of its own. Repeated
    rows are chosen together, and if they come last they share the rest, rounded up. See `documents`
    for other columns. While the leaves are few enough to broadcast, no text is shuffled.
    """
    sizes = _token_count(tokens)
    units = materialize(_build_sampling_units(docs, mixture, sizes))
    budgets = materialize(
        _allocate_leaf_budgets(units, mixture).selectExpr(
            "path",
            "documents",
            "int(budget DIV tokens) AS full_epochs",
            "budget % tokens AS rest",
        )
    )
    path, plan, size, epoch = (
        unique_column_name(docs, name) for name in ("path", "plan", "size", "pass")
    )
    plans = budgets.join(
        _find_partial_epoch_cutoffs(units, budgets, mixture), "path", "left"
    )
    plans = materialize(
        plans.select(F.col("path").alias(path), F.struct("*").alias(plan))
    )
    rows = docs.withColumns({path: _leaf_path(mixture), size: sizes})
    leaf = F.col(plan)

    last_draw = _sampling_hash(mixture, leaf["full_epochs"], document_key())
    extra = F.when(last_draw <= leaf["last_draw"], 1).otherwise(0)
    epochs = F.when(F.col(size) > 0, leaf["full_epochs"] + extra).otherwise(0)
    is_last = (F.col(epoch) == leaf["full_epochs"]) & (last_draw == leaf["last_draw"])
    added = {
        "domain": F.col(path)[0],
        "epoch": F.col(epoch),
        "draw": _sampling_hash(mixture, F.col(epoch), document_key()),
        "n_tokens": F.col(size),
        "tokens_taken": F.when(is_last, leaf["last_tokens"]).otherwise(F.col(size)),
    }
    return (
        join_skewed_groups(rows, plans, [path], leaf["documents"])
        .withColumn(
            epoch, F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1)))
        )
        .withColumns(added)
        .drop(path, plan, size, epoch)
    )


def _token_count(tokens: Column | None) -> Column:
    words = F.regexp_count(sanitized_text(), F.lit(f"[^{WHITESPACE}]+"))
    return F.greatest((words if tokens is None else tokens).cast("long"), F.lit(0))


def _lookup(table: Mapping, name: Column, default: str | float) -> Column:
    if not table:
        return F.lit(default)
    entries = (F.lit(part) for entry in table.items() for part in entry)
    return F.coalesce(F.try_element_at(F.create_map(*entries), name), F.lit(default))


def _leaf_path(mixture: Mixture) -> Column:
    """A row's path from the root. Arrays compare nulls as equal, so any path can be joined on."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(
        _lookup(mixture.domains, source, mixture.default_domain), lang, source
    )


def _sampling_hash(mixture: Mixture, epoch: Column, key: list) -> Column:
    return F.xxhash64(F.lit(mixture.seed).cast("long"), epoch, *key)


def _build_sampling_units(
    docs: DataFrame, mixture: Mixture, sizes: Column
) -> DataFrame:
    return docs.select(
        _leaf_path(mixture).alias("path"), *document_key(), sizes.alias("tokens")
    )


def _allocate_leaf_budgets(units: DataFrame, mixture: Mixture) -> DataFrame:
    """Each leaf that has tokens, with its whole-number `budget`."""
    weights = [
        _lookup(level, F.col("path")[n], 1.0) for n, level in enumerate(mixture.levels)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("tokens") * mixture.max_epochs
    ).otherwise(0)
    leaves = materialize(
        units.groupBy("path")
        .agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumn("capacity", capacity)
    ).filter("tokens > 0")

    wanted = (
        F.sum("tokens") if mixture.token_budget is None else F.lit(mixture.token_budget)
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path"))
    nodes = nodes.agg(F.least(wanted, F.sum("capacity")).alias("budget"))
    for depth, weight in enumerate(weights):
        children = (
            leaves.filter("capacity > 0")
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        nodes = _allocate_child_budgets(
            children.join(nodes.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(nodes, "path", "left").fillna({"budget": 0})


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's `budget` among its children by `weight`, up to their `capacity`.

    Children run out in the order of capacity per weight. If those before a child have run out, the
    rest of the budget gives each remaining unit of weight some rate, and the true rate is the
    highest of these. Shares are rounded by largest remainder, so they add up exactly.
    """
    siblings = Window.partitionBy("parent")
    scarcity = [F.col("capacity") / F.col("weight"), F.col("path")]
    spent = F.sum("capacity").over(siblings.orderBy(*scarcity)) - F.col("capacity")
    open_weight = F.sum("weight").over(
        siblings.orderBy(*(key.desc() for key in scarcity))
    )
    share = F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
    whole = F.floor("share")
    by_remainder = siblings.orderBy(
        whole >= F.col("capacity"), whole - F.col("share"), "path"
    )
    rounds_up = F.row_number().over(by_remainder) <= F.col("budget") - F.sum(
        whole
    ).over(siblings)
    return (
        children.withColumn("rate", (F.col("budget") - spent) / open_weight)
        .withColumn("share", share)
        .select("path", (whole + rounds_up.cast("long")).alias("budget"))
    )


def _find_partial_epoch_cutoffs(
    units: DataFrame, budgets: DataFrame, mixture: Mixture
) -> DataFrame:
    """Where each leaf's unfinished epoch ends: the `last_draw`, and its `last_tokens`.

    No leaf is sorted. The leading bits of the draws cut its n documents into about √n slices.
    Their totals show in which slice the budget runs out, and only that one is put in order.
    """
    drawn = (
        join_skewed_groups(units, budgets, ["path"], "documents")
        .filter("rest > 0 AND tokens > 0")
        .withColumn("draw", _sampling_hash(mixture, F.col("full_epochs"), KEY))
        .withColumn("slice", F.expr("shiftright(draw, 63 - int(log2(documents) / 2))"))
    )
    slices = materialize(_find_budget_cutoff(drawn, "slice"))
    inside = join_skewed_groups(drawn.drop("rest"), slices, ["path", "slice"], "rows")
    return _find_budget_cutoff(inside, "draw").selectExpr(
        "path", "draw AS last_draw", "(rest + rows - 1) DIV rows AS last_tokens"
    )


def _find_budget_cutoff(rows: DataFrame, step: str) -> DataFrame:
    """Per leaf, the `step` that uses up the `rest`, with its `rows` and what is left for them."""
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(step)) - F.col(
        "tokens"
    )
    return (
        rows.groupBy("path", "rest", step)
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        .withColumn("rest", F.col("rest") - before)
        .filter("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )
