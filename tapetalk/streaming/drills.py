"""Fault injection and restart testing for the streaming jobs, using captured data."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapetalk.sources.keyed_table import Progress
from tapetalk.sources.replay import Replay
from tapetalk.sources.tables import AdditiveTable


class PlannedCrash(RuntimeError):
    """A failure raised deliberately to test recovery."""


class FaultInjectingTable:
    """Delegates `add` to `table`, injecting a failure before or after the given call numbers."""

    def __init__(
        self,
        table: AdditiveTable,
        before: Collection[int] = (),
        after: Collection[int] = (),
    ) -> None:
        self.spark, self.path = table.spark, table.path
        self._table = table
        self._before = before
        self._after = after
        self._calls = 0

    def progress(self) -> dict[str, int]:
        return self._table.progress()

    def verify(self, crash_count: int) -> None:
        """Check for one crash per injection point reached, and at least one if `add` was called."""
        expected_count = sum(
            call <= self._calls for call in {*self._before, *self._after}
        )
        if crash_count != expected_count or (self._calls and not crash_count):
            raise RuntimeError(
                f"the drill saw {crash_count} crashes in {self._calls} writes"
            )

    def add(self, partials: DataFrame, progress: Progress | None = None) -> DataFrame:
        self._calls += 1
        if self._calls in self._before:
            raise PlannedCrash(f"before write {self._calls}")
        added = self._table.add(partials, progress)
        if self._calls in self._after:
            raise PlannedCrash(f"after write {self._calls}")
        return added


def run_with_restarts(start_query: Callable[[], StreamingQuery]) -> int:
    """Run a job to completion, restarting after injected failures, and return the crash count."""
    crash_count = 0
    while True:
        try:
            start_query().awaitTermination()
            return crash_count
        except StreamingQueryException as exc:
            if f"{PlannedCrash.__name__}:" not in str(exc):
                raise
            crash_count += 1


def run_replay(start_query: Callable[[], StreamingQuery], *replays: Replay) -> int:
    """Feed `replays` to a job one chunk per run, so that it restarts between batches.

    Returns the total number of injected crashes.
    """
    crash_count = 0
    while True:
        for replay in replays:
            replay.deliver()
        crash_count += run_with_restarts(start_query)
        if all(replay.exhausted for replay in replays):
            return crash_count
