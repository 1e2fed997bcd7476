"""Shared configuration and startup logic for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapetalk.session import overridden
from tapetalk.sources.keyed_table import Progress


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    With a trigger `interval` such as "1 minute" the job runs until stopped. Without one it
    processes the available data and exits, to be rerun by a scheduler. Either way it resumes from
    `checkpoint`, which must be on shared storage and unique to this job. `settings` are Spark SQL
    settings for this query only.
    """

    checkpoint: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, df: DataFrame, writer_factory: Callable[[DataFrame], DataStreamWriter]
    ) -> StreamingQuery:
        """Start a streaming query that writes `df` with the writer built by `writer_factory`."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            writer_factory(df)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
        )
        # A query copies the session's settings when it starts.
        with overridden(df.sparkSession, self.settings):
            return writer.start()

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, Progress], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and the progress to commit with its rows.

        After a failure Spark retries the last batch with the same batch ID, and a table that has
        already committed that progress skips the write. Progress is keyed by query ID, which is
        stable for the life of the checkpoint, so several jobs can take turns writing to one table.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "the streaming query's id is needed to recognise repeats"
                )
            write_batch(batch, {f"stream/{query_id}": batch_id})

        return self.start(
            df,
            lambda stream: stream.writeStream.outputMode(output_mode).foreachBatch(
                process_batch
            ),
        )
