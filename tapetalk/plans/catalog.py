"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapetalk.plans import (
    dashboard,
    ingest,
    jobs,
    market,
    models,
    rollups,
    social,
    streams,
)

PLAN_MODULES = (ingest, rollups, dashboard, jobs, streams, market, social, models)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
