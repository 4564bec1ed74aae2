"""The `workbooks` Spark data source, which reads a directory of XLSX files in place.

    spark.dataSource.register(WorkbookSource)
    spark.read.format("workbooks").options(sheets='{"Scores": 1}', columns='["CODE", "20??_*"]').load("hdfs:/inbox")

Spark's built-in file readers skip empty files and names that begin with '_' or '.', but every inbox file must be
accounted for. This source plans partitions from a single recursive listing, and each task reads and parses its own
files, so file contents never pass through the driver or a shuffle.

    sheets          JSON object: maps each sheet to profile to its header row number
    rows_of         JSON list: which of those sheets to read rows from; defaults to all
    columns         JSON list: glob patterns for the headers of the columns to read; defaults to all
    order           how `file_id` is assigned: "modified" (the default) or "name", see `assign_file_ids`
    min_tasks       the target minimum number of tasks
    bytes_per_task  the maximum compressed bytes for a task with more than one file
    ledger          for `readStream` only: a directory outside the inbox; retain it as long as the checkpoint

A stream processes each file once, regardless of its age, and reprocesses it if its size or modification time changes.
Streaming file IDs start at 1 in arrival order, and `order` only breaks ties between files discovered together. A file
must remain in the inbox until its micro-batch has completed.

The `workbook_listing` source lists the same files without opening them, so a job can choose which ones to parse.
"""

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from schoolmark.sources import xlsx
from schoolmark.sources.arrow_files import resolve_uri
from schoolmark.sources.ledger import Ledger
from schoolmark.sources.xlsx import RECORD_SCHEMA, unpack_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

BY_MODIFICATION, BY_NAME = ORDERS = ("modified", "name")

# Parsing a compressed megabyte takes seconds, and opening a file costs about as much as parsing a few kilobytes.
BYTES_PER_TASK = 16 << 20
FILE_OPEN_COST_BYTES = 4 << 10
LISTED_FILES_PER_TASK = 10_000

_FILE_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("file_bytes", pa.binary()),
        ("n_bytes", pa.int32()),
    ]
)
_LISTING_SCHEMA = pa.schema(
    [
        *map(_FILE_SCHEMA.field, ("file_id", "file_path", "modified_at")),
        ("n_bytes", pa.int64()),
    ]
)
# Matches the last number in a file name. A hyphen is a minus sign unless it follows a letter or digit.
_FILE_NUMBER_PATTERN = re.compile(r"((?:(?<![A-Za-z0-9])-)?[0-9]+)[^0-9]*\Z")


class InboxFile(NamedTuple):
    """A file's path relative to the inbox, size in bytes, and modification time in microseconds."""

    name: str
    n_bytes: int
    modified: int


class WorkbookSource(DataSource):
    """Data source for the `xlsx.unpack_batches` records, with each file's ID, path, modification time and size."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> StructType:
        return from_arrow_schema(pa.unify_schemas([_FILE_SCHEMA, RECORD_SCHEMA]))

    def reader(self, schema: StructType) -> DataSourceReader:
        options = self.options
        header_rows = json.loads(self.options["sheets"])
        return _InboxReader(
            folder=options["path"].rstrip("/"),
            header_rows=header_rows,
            rows_of=(
                json.loads(options["rows_of"])
                if "rows_of" in options
                else list(header_rows)
            ),
            columns=json.loads(options.get("columns", '["*"]')),
            order=options.get("order", BY_MODIFICATION),
            min_tasks=int(options.get("min_tasks", 1)),
            bytes_per_task=int(options.get("bytes_per_task", BYTES_PER_TASK)),
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _InboxStreamReader(self.reader(schema), Ledger(self.options["ledger"]))


@dataclass
class _InboxReader(DataSourceReader):
    folder: str
    header_rows: dict[str, int]
    rows_of: list[str]
    columns: list[str]
    order: str
    min_tasks: int
    bytes_per_task: int

    def partitions(self) -> list[InputPartition]:
        return self.tasks_for(assign_file_ids(list_files(self.folder), self.order))

    def tasks_for(self, files: dict[int, InboxFile]) -> list[InputPartition]:
        return list(
            map(
                InputPartition,
                bin_pack_files(files, self.min_tasks, self.bytes_per_task),
            )
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return unpack_listed_files(
            [_build_listing_batch(self.folder, partition.value)],
            self.header_rows,
            self.rows_of,
            self.columns,
        )


class _InboxStreamReader(DataSourceStreamReader):
    """Stream reader that logs each listing's new files as one ledger entry (a delivery). Offsets count entries."""

    def __init__(self, inbox: _InboxReader, ledger: Ledger) -> None:
        self._inbox = inbox
        self._ledger = ledger
        self._n_deliveries = 0
        self._taken: set[InboxFile] = set()

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        if not self._taken:
            self._n_deliveries = self._ledger.count()
            self._taken = set(self._delivered(0, self._n_deliveries).values())
        if new_files := assign_file_ids(
            set(list_files(self._inbox.folder)) - self._taken, self._inbox.order
        ):
            sorted_files = [new_files[file_id] for file_id in sorted(new_files)]
            self._ledger.write(
                self._n_deliveries, list(enumerate(sorted_files, len(self._taken) + 1))
            )
            self._n_deliveries += 1
            self._taken.update(sorted_files)
        return {"deliveries": self._n_deliveries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._inbox.tasks_for(
            self._delivered(start["deliveries"], end["deliveries"])
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._inbox.read(partition)

    def _delivered(self, start: int, end: int) -> dict[int, InboxFile]:
        return {
            file_id: InboxFile(*file)
            for index in range(start, end)
            for file_id, file in self._ledger.read(index)
        }


class ListingSource(DataSource):
    """Data source that lists each file's ID, path, modification time and size. Its only option is `order`."""

    @classmethod
    def name(cls) -> str:
        return "workbook_listing"

    def schema(self) -> StructType:
        return from_arrow_schema(_LISTING_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ListingReader(
            self.options["path"].rstrip("/"), self.options.get("order", BY_MODIFICATION)
        )


@dataclass
class _ListingReader(DataSourceReader):
    folder: str
    order: str

    def partitions(self) -> list[InputPartition]:
        files = list(assign_file_ids(list_files(self.folder), self.order).items())
        n_tasks = 1 + len(files) // LISTED_FILES_PER_TASK
        return [
            InputPartition(dict(files[task_index::n_tasks]))
            for task_index in range(n_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            yield _build_listing_batch(self.folder, partition.value)


def unpack_listed_files(
    listing: Iterable[pa.RecordBatch],
    header_rows: dict[str, int],
    rows_of: list[str],
    headers: list[str],
) -> Iterator[pa.RecordBatch]:
    """Read and parse the listed files into `workbooks` source records. Intended for use with `mapInArrow`."""
    return unpack_batches(_fetch_files(listing), header_rows, rows_of, headers)


def _fetch_files(listing: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per listed file, containing its metadata and content.

    An I/O error fails the task, which Spark retries. A file is only ever rejected because of its content.
    """
    cached_resolve_uri = cache(resolve_uri)
    for batch in listing:
        columns = (
            batch["file_id"],
            batch["file_path"],
            batch["modified_at"].cast(pa.int64()),
        )
        for file_id, path, modified_at in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            folder, name = path.rsplit("/", 1)
            file_system, root = cached_resolve_uri(folder)
            with file_system.open_input_file(f"{root}/{name}") as stream:
                content = stream.read()
            yield pa.record_batch(
                [[file_id], [path], [modified_at], [content], [len(content)]],
                schema=_FILE_SCHEMA,
            )


def list_files(folder: str) -> list[InboxFile]:
    """List all files recursively, excluding Hadoop's `.crc` checksum sidecar files."""
    file_system, root = resolve_uri(folder)
    file_infos = [
        info
        for info in file_system.get_file_info(FileSelector(root, recursive=True))
        if info.is_file
    ]
    checksum_paths = {
        "{}/.{}.crc".format(*os.path.split(info.path)) for info in file_infos
    }
    return [
        InboxFile(
            info.path.removeprefix(root).lstrip("/"), info.size, info.mtime_ns // 1000
        )
        for info in file_infos
        if info.path not in checksum_paths
    ]


def assign_file_ids(files: Iterable[InboxFile], order: str) -> dict[int, InboxFile]:
    """Return the files keyed by their assigned IDs. A higher ID indicates a later revision.

    With "modified" order, IDs start at 1 and follow modification time, then path. With "name" order, the ID is the
    last number in the file name. Files with no valid number, or one already used by an older file, are numbered after
    the highest ID in order of modification time.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {', '.join(ORDERS)}")
    files_by_id, unassigned_files = {}, []
    for file in sorted(files, key=lambda file: (file.modified, file.name)):
        match = order == BY_NAME and _FILE_NUMBER_PATTERN.search(
            os.path.splitext(os.path.basename(file.name))[0]
        )
        if (
            match
            and -(2**63) <= int(match[1]) < 2**63
            and int(match[1]) not in files_by_id
        ):
            files_by_id[int(match[1])] = file
        else:
            unassigned_files.append(file)
    return files_by_id | dict(
        zip(count(max(files_by_id, default=0) + 1), unassigned_files)
    )


def bin_pack_files(
    files: dict[int, InboxFile], min_tasks: int, bytes_per_task: int
) -> Sequence[dict[int, InboxFile]]:
    """Bin-pack the files into tasks of roughly equal cost, largest first to avoid stragglers."""
    costs = {
        file_id: file.n_bytes + FILE_OPEN_COST_BYTES for file_id, file in files.items()
    }
    max_task_cost = min(bytes_per_task, sum(costs.values()) / min_tasks)
    tasks = [{}]
    task_cost = 0
    for file_id in sorted(costs, key=costs.get, reverse=True):
        if tasks[-1] and task_cost + costs[file_id] > max_task_cost:
            tasks.append({})
            task_cost = 0
        tasks[-1][file_id] = files[file_id]
        task_cost += costs[file_id]
    return tasks


def _build_listing_batch(folder: str, files: dict[int, InboxFile]) -> pa.RecordBatch:
    rows = [
        (file_id, f"{folder}/{file.name}", file.modified, file.n_bytes)
        for file_id, file in files.items()
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_LISTING_SCHEMA)))
