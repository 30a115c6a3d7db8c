"""Shared infrastructure for streaming jobs: an output folder, a checkpoint and idempotent writes.

On restart, Spark replays the unfinished micro-batch with the same id and the same rows. Each batch
write overwrites any previous attempt at that batch, so every row is stored exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelmill.bounded import create_empty_df
from labelmill.sources.datasets import store
from labelmill.sources.paths import exists, list_folder

BATCH_ID_COL = "batch_id"
_CHECKPOINT = "checkpoint"


def has_started(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a checkpoint that a job would resume from."""
    return exists(spark, f"{folder}/{_CHECKPOINT}")


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table with one partition per micro-batch."""

    path: str
    schema: str
    partition_cols: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with ``df`` and return the stored rows."""
        return store(df, f"{self.path}/{BATCH_ID_COL}={batch_id}", *self.partition_cols)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        empty_df = create_empty_df(spark, f"{self.schema}, {BATCH_ID_COL} long")
        if not exists(spark, self.path):
            return empty_df
        return (
            spark.read.schema(empty_df.schema)
            .parquet(self.path)
            .select(empty_df.columns)
        )

    def previous_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the batch before ``batch_id``, which must exist. For batch 0, return an empty DataFrame."""
        if batch_id == 0:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            f"{self.path}/{BATCH_ID_COL}={batch_id - 1}"
        )

    def latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest fully written batch, or return an empty DataFrame if there is none."""
        prefix = f"{BATCH_ID_COL}="
        names = list_folder(spark, self.path)
        batch_ids = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        return self.previous_batch(spark, max(batch_ids, default=-1) + 1)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` or, if unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/{_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the stored result."""
        self.start(stream).awaitTermination()
        return self.result(stream.sparkSession)
