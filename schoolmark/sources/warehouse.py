"""The output directory of the batch jobs.

    tables/<name>/        Parquet, partitioned by academic year if the table has that column
    tables/_changes/      staged partitions, and superseded partitions that may be archived
    lookups/<name>/       Parquet, sorted for district and school lookups
    lineage/<name>/       Parquet: the source file, sheet and row of each table row
    exports/<name>/       CSV
    quarantine/<name>/    Parquet: rejected input, with the rejection reason

Data is stored as plain files that any tool can read. Small metadata files in `_notes` ensure that a partial
write from an interrupted job is never mistaken for a complete dataset.
"""

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from schoolmark.operators.reshape import quote_identifier, table_sizes
from schoolmark.sources.csv_files import write_csv, read_csv
from schoolmark.sources.database import Database
from schoolmark.sources.file_layouts import Buckets, FileLayout
from schoolmark.sources.files import Folder
from schoolmark.sources.tally import Tally, observe_tally


class WarehouseError(RuntimeError):
    """Raised when the warehouse state does not allow the requested operation."""


class Store(ABC):
    """A directory of named datasets that share a file format.

    Each dataset has two metadata files. `<name>.schema` is cleared before an overwrite and populated afterwards,
    with a new version whenever the data files change. `<name>.change` records the run that wrote the dataset, or
    marks a change as in progress.
    """

    # Whether values round-trip exactly through the format. Checksums are only meaningful if they do.
    is_lossless: bool

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._datasets = Folder(spark, folder)
        self._notes = Folder(spark, os.path.join(folder, "_notes"))

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        run_id: str | None = None,
        layout: FileLayout | None = None,
    ) -> None:
        """Overwrite the dataset with `df`. A directory that was not created by a store is never overwritten."""
        if not self._notes.has_note(f"{name}.schema") and self._datasets.contains(name):
            raise WarehouseError(
                f"{self.path(name)} exists, but was not written by this library"
            )
        self._describe(name, {})
        self._notes.clear_note(f"{name}.change")
        observed_df, get_tally = self._tallied(df, layout)
        self._write(observed_df, self.path(name), layout=layout)
        bucket_metadata = (
            {"buckets": asdict(layout)} if isinstance(layout, Buckets) else {}
        )
        self._describe(
            name,
            df.schema.toNullable().jsonValue()
            | bucket_metadata
            | {"tally": asdict(get_tally())},
        )
        if run_id:
            self._notes.write_note(f"{name}.change", {"run_id": run_id})

    def read(self, name: str) -> DataFrame:
        """Read the dataset using the schema it was written with."""
        self._require_settled(name)
        return self._read(name, self._description(name))

    def tally_written(self, name: str) -> Tally | None:
        """Return the row count and checksum recorded across writes, or None after an interrupted append."""
        stored_tally = self._description(name).get("tally")
        return (
            Tally(**stored_tally)
            if stored_tally
            and not self._notes.read_note(f"{name}.change").get("uncounted")
            else None
        )

    def rows_written(self, name: str) -> int | None:
        return (tally := self.tally_written(name)) and tally.rows

    def as_found(self, name: str) -> DataFrame:
        """Read the dataset's current files, bypassing any file listing cached by the session."""
        return self.read(name)

    def rows_found(self, name: str) -> int:
        return self.as_found(name).count()

    def verify(self, name: str) -> int:
        """Return the actual row count, raising `WarehouseError` if it differs from the recorded count."""
        expected_count = self.rows_written(name)
        actual_count = self.rows_found(name)
        if expected_count not in (None, actual_count):
            raise WarehouseError(
                f"{expected_count} rows were written to {name}, but {actual_count} are in {self.path(name)}"
            )
        return actual_count

    def names(self) -> list[str]:
        """List all datasets in the store, including partially written ones."""
        return [
            filename.removesuffix(".schema.json")
            for filename in self._notes.names()
            if filename.endswith(".schema.json")
        ]

    def is_settled(self, name: str) -> bool:
        """Return True unless a partition overwrite is in progress or was interrupted."""
        return "pending" not in self._notes.read_note(f"{name}.change")

    def version(self, name: str) -> str | None:
        return self._notes.read_note(f"{name}.schema").get("version")

    def holds(self, name: str) -> bool:
        """Return whether the dataset has been fully written."""
        return bool(self._notes.read_note(f"{name}.schema"))

    def written_by(self, name: str) -> str | None:
        """Return the ID of the run that wrote the dataset, or None if it has been modified since."""
        return self._notes.read_note(f"{name}.change").get("run_id")

    def sizes(self, names: Iterable[str], name_column: str) -> DataFrame:
        """Read each dataset and return its row and column counts."""
        return table_sizes({name: self.read(name) for name in names}, name_column)

    @abstractmethod
    def _write(self, df: DataFrame, path: str, layout: FileLayout | None) -> None: ...

    @abstractmethod
    def _read(self, name: str, metadata: dict) -> DataFrame: ...

    def _tallied(
        self, df: DataFrame, layout: FileLayout | None
    ) -> tuple[DataFrame, Callable[[], Tally]]:
        """Apply the layout and observe the tally in the write stage, where Spark counts a retried task only once."""
        return observe_tally(
            layout.arrange(df) if layout else df, values=self.is_lossless
        )

    def _description(self, name: str) -> dict:
        if not (metadata := self._notes.read_note(f"{name}.schema")):
            raise WarehouseError(f"{self.path(name)} is missing or half-written")
        return metadata

    def _describe(self, name: str, metadata: dict) -> None:
        self._notes.write_note(
            f"{name}.schema", metadata and metadata | {"version": uuid.uuid4().hex}
        )

    def _require_settled(self, name: str) -> None:
        if not self.is_settled(name):
            raise WarehouseError(
                f"A change to {self.path(name)} was stopped midway; run it again"
            )


class CsvStore(Store):
    """A store of CSV exports. Empty strings are read back as null."""

    is_lossless = False

    def _write(self, df: DataFrame, path: str, layout: FileLayout | None) -> None:
        write_csv(df, path, mode="overwrite")

    def _read(self, name: str, metadata: dict) -> DataFrame:
        return read_csv(self.spark, self.path(name), StructType.fromJson(metadata))


class TableStore(Store):
    """A store of Parquet tables, each partitioned by `partition_by` if it has that column.

    Updates preserve a table's bucketing. Spark reads bucket metadata only from the catalog, so each version of a
    bucketed table is registered in the store's `database`. Sessions cache a catalog table's file listing, so each
    version gets its own table name.
    """

    is_lossless = True

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.partition_by = partition_by
        self.database = Database(spark, self._datasets)

    def expose(self, name: str) -> None:
        """Create a view under the table's unversioned name. Later changes repoint it to the latest version."""
        self._require_settled(name)
        self._point_name(name, self._description(name))

    def as_found(self, name: str) -> DataFrame:
        """Read the table by path, because a catalog table's cached file listing would miss newly added files."""
        self._require_settled(name)
        return self._rows_in([self.path(name)], self._description(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        df = df.to(self.read(name).schema)
        metadata = self._description(name)
        previous_tally = self.tally_written(name)
        buckets = _parse_buckets(metadata)
        # If the append is interrupted, there is no way to tell whether the new files were committed.
        self._notes.write_note(f"{name}.change", {"uncounted": True})
        observed_df, get_tally = self._tallied(df, buckets)
        if buckets:
            self._writer(observed_df, buckets).saveAsTable(
                self._entered(name, metadata), "parquet", "append"
            )
        else:
            self._writer(observed_df, None).mode("append").parquet(self.path(name))
        self._describe(
            name, metadata | {"tally": _add_to_tally(previous_tally, get_tally())}
        )
        self._notes.clear_note(f"{name}.change")

    def replace_partitions(
        self, name: str, df: DataFrame, emptied: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in `df` or listed in `emptied`, leaving all others untouched.

        Because `df` may be derived from the table itself, it is written once to a staging directory and its
        partitions are then moved into place. The store persists everything `recover` needs after an interruption.
        If the staged row count differs from the count written, `WarehouseError` is raised and the table is unchanged.
        """
        self.recover(name)
        change_id = f"{name}-{uuid.uuid4().hex}"
        metadata = self._description(name)
        staging_path = self._change_folder(change_id, "new").path
        buckets = _parse_buckets(metadata)
        observed_df, get_tally = self._tallied(
            df.to(StructType.fromJson(metadata)), buckets
        )
        self._write(observed_df, staging_path, layout=buckets)
        written_tally = get_tally()
        staged_count = self._rows_in([staging_path], metadata).count()
        if written_tally.rows != staged_count:
            raise WarehouseError(
                f"{written_tally.rows} rows were written for {name}, but {staged_count} are in {staging_path}"
            )
        for value in emptied:
            Folder(
                self.spark, os.path.join(staging_path, f"{self.partition_by}={value}")
            ).create()

        replaced_partitions = set(self._partitions(staging_path)) & set(
            self._partitions(self.path(name))
        )
        paths = [
            os.path.join(self.path(name), partition)
            for partition in replaced_partitions
        ]
        replaced_tally = (
            Tally.of(self._rows_in(paths, metadata, basePath=self.path(name)))
            if paths
            else Tally()
        )
        updated_tally = _add_to_tally(
            self.tally_written(name), written_tally - replaced_tally
        )
        self._notes.write_note(
            f"{name}.change", {"pending": change_id, "tally": updated_tally}
        )
        self.recover(name)

    def recover(self, name: str) -> None:
        """Complete a pending or interrupted partition overwrite, if there is one."""
        change_metadata = self._notes.read_note(f"{name}.change")
        if change_id := change_metadata.get("pending"):
            table_dir = Folder(self.spark, self.path(name))
            staging_dir = self._change_folder(change_id, "new")
            superseded_dir = self._change_folder(change_id, "superseded")
            superseded_dir.create()
            for partition in self._partitions(staging_dir.path):
                if table_dir.contains(partition):
                    table_dir.move(partition, superseded_dir)
                staging_dir.move(partition, table_dir)
            self._describe(
                name, self._description(name) | {"tally": change_metadata.get("tally")}
            )
            self._notes.clear_note(f"{name}.change")

    def _partitions(self, folder: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, folder).names()
            if name.startswith(f"{self.partition_by}=")
        ]

    def _rows_in(self, paths: list[str], metadata: dict, **options: str) -> DataFrame:
        schema = StructType.fromJson(metadata)
        return (
            self.spark.read.schema(schema).options(**options).parquet(*paths).to(schema)
        )

    def _change_folder(self, change_id: str, subdir: str) -> Folder:
        return Folder(
            self.spark, os.path.join(self.folder, "_changes", change_id, subdir)
        )

    def _describe(self, name: str, metadata: dict) -> None:
        previous_version = self.version(name)
        super()._describe(name, metadata)
        if metadata and self.database.holds(name):
            self._point_name(name, self._description(name))
        if previous_version:
            self.database.drop_table(f"{name}_{previous_version}")

    def _point_name(self, name: str, metadata: dict) -> None:
        columns = ", ".join(map(quote_identifier, StructType.fromJson(metadata).names))
        self.database.replace_view(
            name, f"SELECT {columns} FROM {self._entered(name, metadata)}"
        )

    def _entered(self, name: str, metadata: dict) -> str:
        schema = StructType.fromJson(metadata)
        versioned_name = f"{name}_{metadata['version']}"
        partition_by = self.partition_by if self.partition_by in schema.names else None
        return self.database.enter_table(
            versioned_name, name, schema, partition_by, _parse_buckets(metadata)
        )

    def _write(self, df: DataFrame, path: str, layout: FileLayout | None) -> None:
        writer = (
            self._writer(df, layout)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if isinstance(layout, Buckets):
            self.database.write_buckets(writer, path)
        else:
            writer.parquet(path)

    def _read(self, name: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata)
        if _parse_buckets(metadata):
            df = self.spark.table(self._entered(name, metadata))
        else:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        # Restore the column order, since the reader moves the partition column to the end.
        return df.to(schema)

    def _writer(self, df: DataFrame, layout: FileLayout | None) -> DataFrameWriter:
        writer = (
            df.write.partitionBy(self.partition_by)
            if self.partition_by in df.columns
            else df.write
        )
        return layout.configure(writer) if layout else writer


class Warehouse:
    """The table, lookup, lineage, export and quarantine stores under one output directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = TableStore(
            spark, os.path.join(folder, "tables"), partition_by="academic_year"
        )
        self.lookups = TableStore(spark, os.path.join(folder, "lookups"))
        self.lineage = TableStore(spark, os.path.join(folder, "lineage"))
        self.exports = CsvStore(spark, os.path.join(folder, "exports"))
        self.quarantine = TableStore(spark, os.path.join(folder, "quarantine"))
        self._notes = Folder(spark, os.path.join(folder, "_notes"))

    def status(self, job: str) -> dict:
        """Return the job's last recorded status."""
        return self._notes.read_note(job)

    def set_status(self, job: str, **status: object) -> None:
        self._notes.write_note(job, status)

    def finished_load(self, allow_reissue: bool = False) -> dict:
        """Return the ingest status, raising `WarehouseError` if the ingest has not finished.

        An unfinished reissue also raises, unless `allow_reissue` is set.
        """
        status = self.status("ingest")
        if status.get("under_reissue") and not allow_reissue:
            raise WarehouseError(
                f"A reissue of {self.folder} was stopped midway; run it again"
            )
        if not status.get("finished"):
            raise WarehouseError(f"{self.folder} holds no finished ingest")
        return status

    def record_basis(self, job: str, tables: Iterable[str]) -> None:
        """Record the current versions of the job's upstream tables."""
        self.set_status(job, basis={name: self.tables.version(name) for name in tables})

    def is_current(self, job: str) -> bool:
        """Return whether the job has run since its upstream tables last changed."""
        upstream_versions = self.status(job).get("basis")
        return bool(upstream_versions) and all(
            self.tables.version(name) == version
            for name, version in upstream_versions.items()
        )

    def require_basis(self, job: str) -> None:
        """Raise `WarehouseError` if the job's output is missing or stale."""
        if not self.is_current(job):
            raise WarehouseError(
                f"The {job} in {self.folder} is missing or older than the tables; build it again"
            )


def _parse_buckets(metadata: dict) -> Buckets | None:
    return Buckets(**metadata["buckets"]) if "buckets" in metadata else None


def _add_to_tally(tally: Tally | None, delta: Tally) -> dict | None:
    """Return `tally + delta` as a metadata dict, or None if `tally` is unknown."""
    return None if tally is None else asdict(tally + delta)
