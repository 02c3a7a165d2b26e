"""Base classes for streaming jobs: triggers, checkpointing and micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cinelake.operators.keys import Keys
from cinelake.sources.keyed_table import KeyedTable
from cinelake.sources.scratch import save, scratch_scope

# Table version before the first micro-batch. Micro-batches commit versions 1, 2, ...
INITIAL_VERSION = 0


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under the ``home`` directory."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering one micro-batch per ``interval`` until stopped."""
        return self._checkpointed(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self.writer(stream).option(
            "checkpointLocation", f"{self.home}/checkpoint"
        )


class MergingJob(StreamJob):
    """A job that commits each micro-batch as a new version of its tables.

    On restart, Spark replays the unfinished micro-batch. Tables skip versions that are already
    committed, so writes are idempotent as long as ``apply`` builds on ``read(version - 1)``.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write one non-empty micro-batch of the prepared stream to the tables."""

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Keys,
        one_row_per_key: bool = False,
    ) -> KeyedTable:
        path = f"{self.home}/{name}"
        return KeyedTable(
            self.spark, path, schema, keys, one_row_per_key=one_row_per_key
        )

    def fixed_table(self, name: str, df: DataFrame, keys: Keys) -> KeyedTable:
        """Snapshot ``df`` on the first run as a static table, sorted by key for data skipping."""
        table = self.table(name, df.schema, keys)
        table.replace(df, INITIAL_VERSION)
        return table

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._take)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Materialising runs stateful operators fully and exactly once, as the state store requires.
        # Reading back through the job's own session re-enables adaptive execution for ``apply``.
        with scratch_scope():
            materialised = save(batch)
            if materialised.count:
                df = self.spark.read.schema(batch.schema).parquet(
                    materialised.folder.path
                )
                self.apply(df, INITIAL_VERSION + 1 + batch_id)
