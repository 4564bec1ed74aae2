"""Streaming ingestion of workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from schoolmark.operators.reshape import empty_frame
from schoolmark.sources import layouts
from schoolmark.sources.files import Folder
from schoolmark.sources.workbooks import (
    SECTION,
    ArrivingFiles,
    Files,
    Inbox,
    Workbooks,
    parse_workbooks,
)
from schoolmark.streaming.job import StreamJob

_SECONDS_PER_DAY = 24 * 60 * 60


class WorkbookIntakeStream(StreamJob):
    """Validates incoming workbooks, stages the rows of accepted files and quarantines rejected files.

    All output goes through one write to Spark's file sink, partitioned by section, which commits each batch
    exactly once. The job is stateless, so files can arrive arbitrarily late.
    """

    source = layouts.WORKBOOK_FILES

    def writer(self, files: Files) -> DataStreamWriter:
        records_df = parse_workbooks(files, self.rules)
        return (
            records_df.writeStream.format("parquet")
            .partitionBy(SECTION)
            .option("path", self.path("staged"))
        )

    def workbooks(self) -> Workbooks:
        """Return all workbooks staged so far. The result can be passed to `ingest` as its sheets."""
        staging_dir = Folder(self.spark, self.path("staged"))
        if any(name.startswith(f"{SECTION}=") for name in staging_dir.names()):
            return Workbooks(self.spark.read.parquet(staging_dir.path), self.rules)
        return Workbooks(
            parse_workbooks(empty_frame(self.spark, self.schema), self.rules),
            self.rules,
        )

    def result(self) -> DataFrame:
        """Return the intake log: file, byte and data row counts by UTC modification date and file status."""
        intake_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("modified_at") / _SECONDS_PER_DAY).cast("int")
        )
        return (
            self.workbooks()
            .verdicts()
            .groupBy(intake_date.alias("intake_date"), "file_status")
            .agg(
                F.count("*").alias("n_files"),
                F.sum("n_bytes").alias("n_bytes"),
                F.coalesce(F.sum("data_rows"), F.lit(0)).alias("data_rows"),
            )
        )


class InboxIntakeStream(WorkbookIntakeStream):
    """Ingests an inbox of raw XLSX files, which tasks read in place.

    An overwritten file is ingested again, so a partial upload is rejected and then accepted once complete.
    The output is append-only; use `refresh_inbox` to retract data. Without a trigger interval, the stream runs a single
    batch: a retry of the failed batch if there is one, otherwise a batch of all new files.
    """

    def backfill(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        raise ValueError("A table of workbooks is backfilled by WorkbookIntakeStream")

    def _arrivals(self, files_per_batch: int | None) -> ArrivingFiles:
        if files_per_batch:
            raise ValueError("A batch takes all workbooks that have arrived")
        return ArrivingFiles(Inbox(self.spark, self.inbox), self.path("ledger"))
