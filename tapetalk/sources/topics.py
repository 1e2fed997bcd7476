"""Topics of unkeyed records, backed by Kafka or a folder.

Both backends expose the same three columns: `seq`, `record_time` and `payload`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapetalk.schemas import RECORD_SCHEMA
from tapetalk.sources.filesystem import FileSystem, create_file_stream_reader

Start = Literal["earliest", "latest"]


class Topic(Protocol):
    """The interface that jobs use to read from and write to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. `start` only applies the first time `checkpoint` is used."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of records to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Spark's Kafka sink is at-least-once: a retried batch may be published twice.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.source_options("earliest"))
        return kafka_records(reader.load())

    def stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return kafka_records(reader.load())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        values = records.selectExpr("payload AS value")
        return values.writeStream.format("kafka").options(
            **self._connection(), topic=self.name
        )

    def source_options(self, start: Start) -> dict[str, str]:
        """Return the connector options for reading this topic."""
        return {
            "startingOffsets": _validate_start(start),
            "subscribe": self.name,
        } | self._connection()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


def kafka_records(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the record schema.

    Offsets are unique only within a partition, so `seq` encodes the partition in its low 16 bits.
    """
    return df.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS seq",
        "`timestamp` AS record_time",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, with exactly-once writes."""

    path: str
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        records = read_parquet_stream(
            spark, self.path, RECORD_SCHEMA, self.max_files_per_batch
        )
        last_skipped_seq = self._last_skipped(spark, checkpoint, _validate_start(start))
        return (
            records
            if last_skipped_seq is None
            else records.filter(F.col("seq") > last_skipped_seq)
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option("path", self.path)

    def _last_skipped(
        self, spark: SparkSession, checkpoint: str, start: Start
    ) -> int | None:
        """The last `seq` before the starting point, which is fixed at the job's first start."""
        fs = FileSystem(spark, checkpoint)
        marker_path = (
            f"{checkpoint}/start-positions/{self.path.strip('/').rsplit('/', 1)[-1]}"
        )
        if start == "latest" and not fs.exists(marker_path):
            is_first_run = not fs.exists(f"{checkpoint}/metadata")
            max_seq = (
                self.read(spark).agg(F.max("seq")).first()[0] if is_first_run else None
            )
            if max_seq is not None:
                fs.publish_text(marker_path, str(max_seq))
        return int(fs.read_text(marker_path)) if fs.exists(marker_path) else None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` recursively, regardless of file age."""
    return create_file_stream_reader(spark, schema, max_files_per_batch).parquet(
        path, recursiveFileLookup=True
    )


def open_topic(location: str) -> Topic:
    """Open `kafka://host:port,host:port/name` as a Kafka topic and anything else as a folder."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic; got {location!r}")
    return KafkaTopic(servers, name)


def _validate_start(start: str) -> Start:
    if start not in ("earliest", "latest"):
        raise ValueError(
            f"the start position must be 'earliest' or 'latest'; got {start!r}"
        )
    return start
