"""Base class for streaming jobs, providing a Parquet inbox, checkpointing and backfill."""

import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.files import Folder


class StreamJob(ABC):
    """Streams one input from an inbox and stores the result and checkpoint in a dedicated folder."""

    source: str

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.rules = rules
        self._declared = layouts.input_layouts(rules)[self.source].schema

    @property
    def columns(self) -> list[str]:
        """The input columns that the job reads, starting with the row identifier."""
        return self._declared.names

    @property
    def schema(self) -> StructType:
        return StructType([self._declared[column] for column in self.columns])

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and return its writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint. Without an interval, it stops once the inbox is drained."""
        writer = self._checkpointed_writer(files_per_batch)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def backfill(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Backfill a new job from a stored table in several batches, and return the result.

        Rows are bucketed by hash to keep batch sizes even. The query starts and stops once per batch, as it does
        under a scheduler. Each batch rescans the table, so the table must not change during the backfill. A single
        partitioned write would force every task to sort, and therefore buffer, all of its input.
        """
        staging_dir = Folder(self.spark, self.path("backfill"))
        inbox = Folder(self.spark, self.inbox)
        bucket = F.pmod(F.xxhash64(self.columns[0]), F.lit(n_batches))
        if staging_dir.contains("."):
            raise FileExistsError(f"{self.folder} has been backfilled before")
        writer = self._checkpointed_writer().trigger(availableNow=True)
        for batch_index in range(n_batches):
            dir_name = f"delivery={batch_index}"
            batch_df = df.select(*self.columns).where(bucket == batch_index)
            if not batch_df.isEmpty():
                batch_df.write.parquet(os.path.join(staging_dir.path, dir_name))
                staging_dir.move(dir_name, inbox)
                writer.start().awaitTermination()
        return self.result()

    def spooled(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch, overwriting the previous one, so that reusing it does not update state twice."""
        batch_df.write.mode("overwrite").parquet(self.path("spool"))
        return self.spark.read.schema(batch_df.schema).parquet(self.path("spool"))

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _checkpointed_writer(
        self, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        Folder(self.spark, self.inbox).create()
        return self.writer(self._arrivals(files_per_batch)).option(
            "checkpointLocation", self.path("checkpoint")
        )

    def _arrivals(self, files_per_batch: int | None) -> DataFrame:
        # By default, the file source skips files that are a week older than the newest it has seen.
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.inbox)
