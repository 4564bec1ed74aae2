"""A Parquet table that supports streaming upserts."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolmark.operators.dedup import keep_last
from schoolmark.operators.reshape import empty_frame
from schoolmark.sources.files import Folder


class LiveTable:
    """A keyed merge-on-read table, stored as one directory of changed rows per micro-batch.

    Each batch writes only its changes, and a retried batch overwrites its own directory, so no rows are
    lost or duplicated. Reads return the latest row for each key. Every `snapshot_every` batches, a full
    snapshot is written to bound how much a reader has to merge. Directories older than the latest
    snapshot are no longer read and can be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(
        self, changes_df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Upsert a batch's changes, given as one row per key. Rows matching `remove` delete their key instead."""
        df = changes_df.select(
            *self.columns,
            (F.lit(False) if remove is None else remove).alias("_removed"),
        )
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            changelog_df = self._log(batch_id - 1).unionByName(
                df.withColumn("batch", F.lit(batch_id))
            )
            df = (
                keep_last(changelog_df, self._keys, "batch")
                .where(~F.col("_removed"))
                .drop("batch")
            )
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._directory(batch_id))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of`, which defaults to the last completed batch."""
        batch_id = self._last_finished() if as_of is None else as_of
        if batch_id < 0:
            return empty_frame(self._spark, self._schema)
        return (
            keep_last(self._log(batch_id), self._keys, "batch")
            .where(~F.col("_removed"))
            .drop("_removed", "batch")
        )

    def _log(self, batch_id: int) -> DataFrame:
        batches_since_snapshot = range(
            batch_id - batch_id % self._snapshot_every, batch_id + 1
        )
        reader = self._spark.read.schema(
            f"{self._schema}, _removed boolean, batch bigint"
        )
        return reader.option("basePath", self._folder).parquet(
            *map(self._directory, batches_since_snapshot)
        )

    def _last_finished(self) -> int:
        folder = Folder(self._spark, self._folder)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in folder.names()
            if name.startswith("batch=")
        ]
        return next(
            (
                n
                for n in sorted(batch_ids, reverse=True)
                if folder.contains(f"batch={n}/_SUCCESS")
            ),
            -1,
        )

    def _directory(self, batch_id: int) -> str:
        return os.path.join(self._folder, f"batch={batch_id}")
