"""Validate XLSX workbooks and read their sheets as tables.

Files are unpacked in parallel, each by a single task, and every unpacked record includes its file's
profile. File validation and cell type inference are therefore plain column expressions, and no cell is
shuffled between the raw bytes and the typed rows.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from schoolmark.functions import cells
from schoolmark.operators.dedup import ROW_ORDER, keep_first
from schoolmark.operators.joins import lookup
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources import layouts, xlsx
from schoolmark.sources.files import Folder
from schoolmark.sources.inputs import with_rating_year
from schoolmark.sources.workbook_source import (
    BY_MODIFICATION,
    BYTES_PER_TASK,
    FILE_OPEN_COST_BYTES,
    ListingSource,
    WorkbookSource,
    unpack_listed_files,
)

SheetLayouts = Mapping[str, layouts.SheetLayout]

ACCEPTED = "ok"

# Records are partitioned by section. These two sections have one record per file; each table's section has its rows.
SECTION = "section"
ACCEPTED_FILES = "accepted_files"
REFUSED_FILES = "refused_files"

_FILE_COLUMNS = ("file_path", "modified_at", "file_bytes")


@dataclass(frozen=True)
class Inbox:
    """A folder of workbooks, usable in place of a DataFrame of files. `order` controls how file IDs are assigned."""

    spark: SparkSession
    folder: str
    order: str = BY_MODIFICATION

    def unpacked(
        self, header_rows: Mapping[str, int], rows_of: list[str], headers: list[str]
    ) -> DataFrame:
        return self.spark.read.load(**self.source(header_rows, rows_of, headers))

    def source(
        self, header_rows: Mapping[str, int], rows_of: list[str], headers: list[str]
    ) -> dict:
        """Register the data source and return the `load` arguments for a batch or streaming read."""
        self.spark.dataSource.register(WorkbookSource)
        selection = {"sheets": header_rows, "rows_of": rows_of, "columns": headers}
        options = {name: json.dumps(value) for name, value in selection.items()}
        options |= {
            "order": self.order,
            "min_tasks": self.spark.sparkContext.defaultParallelism,
        }
        return options | {
            "path": Folder(self.spark, self.folder).uri,
            "format": WorkbookSource.name(),
        }

    def listing(self) -> DataFrame:
        """Snapshot each file's `file_id`, `file_path`, `modified_at` and `n_bytes` without opening it."""
        self.spark.dataSource.register(ListingSource)
        folder_uri = Folder(self.spark, self.folder).uri
        return cut_lineage(
            self.spark.read.load(folder_uri, ListingSource.name(), order=self.order)
        )


@dataclass(frozen=True)
class ListedFiles:
    """Files selected from an inbox listing. Only file metadata is shuffled; each task opens its own files."""

    listing: DataFrame

    def unpacked(
        self, header_rows: Mapping[str, int], rows_of: list[str], headers: list[str]
    ) -> DataFrame:
        cost_bytes = (
            self.listing.agg(F.sum(F.col("n_bytes") + FILE_OPEN_COST_BYTES)).first()[0]
            or 0
        )
        n_tasks = max(
            cost_bytes // BYTES_PER_TASK + 1,
            self.listing.sparkSession.sparkContext.defaultParallelism,
        )
        unpack = partial(
            unpack_listed_files,
            header_rows=header_rows,
            rows_of=rows_of,
            headers=headers,
        )
        return self.listing.repartition(n_tasks, "file_id").mapInArrow(
            unpack, WorkbookSource({}).schema()
        )


@dataclass(frozen=True)
class ArrivingFiles:
    """An inbox read as a stream. The `ledger` folder tracks ingested files and must be kept with the checkpoint."""

    inbox: Inbox
    ledger: str

    def unpacked(
        self, header_rows: Mapping[str, int], rows_of: list[str], headers: list[str]
    ) -> DataFrame:
        spark = self.inbox.spark
        options = self.inbox.source(header_rows, rows_of, headers)
        ledger = Folder(spark, self.ledger).uri
        if f"{ledger}/".startswith(f"{options['path']}/"):
            raise ValueError(
                f"{ledger} lies in the inbox, so the stream would take its own files for arrivals"
            )
        return spark.readStream.load(**options, ledger=ledger)


Files = DataFrame | Inbox | ListedFiles | ArrivingFiles


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that are byte-identical to an earlier file. Loading a duplicate double-counts its summed points."""
    digests_df = cut_lineage(
        files.select("file_id", "file_path", F.sha2("file_bytes", 256).alias("digest"))
    )
    originals_df = keep_first(digests_df, ["digest"], "file_id").toDF(
        "original_id", "original_path", "digest"
    )
    return (
        lookup(digests_df, originals_df, ["digest"])
        .where(F.col("file_id") > F.col("original_id"))
        .drop("digest")
    )


def scan_cells(
    files: Files, sheets: SheetLayouts | None = None, headers: Collection[str] = ("*",)
) -> DataFrame:
    """Return one row per non-blank cell in the accepted files, with its position and kind.

    `sheets` specifies the sheets to read and their required headers, and defaults to the star schema's sheets.
    `headers` contains glob patterns that select the columns to read.
    """
    cell = F.col("cell")
    position_columns = ["file_id", "sheet_name", "sheet_row"]
    return (
        _unpack_and_validate(
            files, sheets or layouts.sheet_layouts(DEFAULT_RULES), headers
        )
        .select("file_id", "sheet_name", "float_headers", F.inline("rows"))
        .select(
            *position_columns,
            "float_headers",
            F.explode("cells").alias("header", "cell"),
        )
        .select(
            *position_columns,
            "header",
            cell["text"].alias("cell_text"),
            cell["number"].alias("cell_number"),
            _infer_cell_kind(F.col("header"), cell).alias("cell_kind"),
        )
    )


def parse_workbooks(
    files: Files, rules: Rules = DEFAULT_RULES, tables: Collection[str] | None = None
) -> DataFrame:
    """Parse a batch or stream of files into the records that `Workbooks` reads.

    The result has one record per file, plus one per sheet row of each accepted file with its table's declared
    columns. All known sheets are validated, but `tables` can limit which ones produce rows.
    """

    def type_cell(header: Column, cell: Column) -> Column:
        return cells.make_cell(
            F.coalesce(cell["text"], cells.number_as_text(cell["number"])),
            _infer_cell_kind(header, cell),
        )

    sheets, columns = layouts.sheet_layouts(rules), {}
    for sheet in sheets.values():
        for column, header in sheet.headers.items():
            cell_path = f"cells.`{header}`"
            columns[column] = F.col(
                cell_path
                if sheet.types[column] == cells.CELL_SCHEMA
                else f"{cell_path}.text"
            )
    columns["rating_cells"] = F.when(
        F.col(SECTION) == layouts.DISTRICT_RATINGS,
        F.map_filter(
            "cells", lambda header, _: header.rlike(layouts.RATING_HEADER_PATTERN)
        ),
    )
    headers = {layouts.RATING_HEADER_GLOB}.union(
        *(sheet.headers.values() for sheet in sheets.values())
    )
    return (
        _unpack_and_validate(files, sheets, headers, tables)
        .select("*", F.inline_outer("rows"))
        .withColumn("cells", F.transform_values("cells", type_cell))
        .withColumns(columns)
        .drop("sheet_name", "float_headers", "rows", "cells")
    )


class Workbooks:
    """Parsed workbooks: each file's validation result, and the four sheets combined across accepted files.

    `row_order` sorts by file ID and then row number, so a later file supersedes an earlier one.
    Persist the records before reading more than one section, or the files are unpacked again for each.
    """

    def __init__(self, records_df: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        self._records = records_df
        self._layouts = layouts.sheet_layouts(rules)

    def verdicts(self) -> DataFrame:
        """Return one row per file with its validation status and, if accepted, its data row count."""
        return self._section(ACCEPTED_FILES, REFUSED_FILES).select(
            "file_id", "file_path", "modified_at", "n_bytes", "file_status", "data_rows"
        )

    def refused(self) -> DataFrame:
        """Return the rejected files with their raw bytes, status and missing required headers."""
        return self._section(REFUSED_FILES).select(
            "file_id",
            "file_path",
            "modified_at",
            "file_bytes",
            "file_status",
            "missing_headers",
        )

    @cached_property
    def detail(self) -> DataFrame:
        return self._table(layouts.DETAIL)

    @cached_property
    def totals(self) -> DataFrame:
        return self._table(layouts.TOTALS)

    @cached_property
    def school_ratings(self) -> DataFrame:
        return self._table(layouts.SCHOOL_RATINGS)

    @cached_property
    def district_ratings(self) -> DataFrame:
        df = self._table(
            layouts.DISTRICT_RATINGS, F.explode("rating_cells").alias("header", "cell")
        )
        return with_rating_year(
            df.withColumn("final_rating", F.col("cell.text")),
            layouts.RATING_HEADER_PATTERN,
        )

    def _section(self, *sections: str) -> DataFrame:
        return self._records.where(F.col(SECTION).isin(*sections))

    def _table(self, table: str, *extra_columns: Column) -> DataFrame:
        row_order = F.struct("file_id", "sheet_row").alias(ROW_ORDER)
        return self._section(table).select(
            row_order, *self._layouts[table].headers, *extra_columns
        )


def _unpack_and_validate(
    files: Files,
    sheets: SheetLayouts,
    headers: Collection[str],
    tables: Collection[str] | None = None,
) -> DataFrame:
    """Unpack and validate the files. Keep rows only for accepted files and raw bytes only for rejected files."""
    unpack = (
        partial(_unpack_file_table, files)
        if isinstance(files, DataFrame)
        else files.unpacked
    )
    header_rows = {sheet.sheet_name: sheet.header_row for sheet in sheets.values()}
    rows_of = [
        sheets[table].sheet_name for table in (sheets if tables is None else tables)
    ]

    is_accepted = F.col("file_status") == ACCEPTED
    section = F.when(~is_accepted, REFUSED_FILES)
    for table, sheet in sheets.items():
        section = section.when(F.col("sheet_name") == sheet.sheet_name, table)
    row_count = F.aggregate(
        F.map_values("profile"),
        F.lit(0).cast("long"),
        lambda total, sheet: total + sheet["data_rows"],
    )
    return (
        unpack(header_rows, rows_of, sorted(headers))
        .withColumn(
            "missing_headers",
            F.flatten(
                F.array_compact(F.array(*map(_missing_headers, sheets.values())))
            ),
        )
        .withColumn("file_status", _file_status())
        .where(F.col("sheet_name").isNull() | is_accepted)
        .withColumns(
            {
                "file_bytes": F.when(~is_accepted, F.col("file_bytes")),
                "data_rows": F.when(is_accepted, row_count),
                "float_headers": _float_column_headers(
                    F.try_element_at("profile", F.col("sheet_name"))
                ),
                SECTION: section.otherwise(ACCEPTED_FILES),
            }
        )
        .drop("profile")
    )


def _unpack_file_table(
    files: DataFrame,
    header_rows: Mapping[str, int],
    rows_of: list[str],
    headers: list[str],
) -> DataFrame:
    files = _repartition_files(files).select(
        "file_id", *_FILE_COLUMNS, F.length("file_bytes").alias("n_bytes")
    )
    unpack_batches = partial(
        xlsx.unpack_batches, header_rows=header_rows, rows_of=rows_of, headers=headers
    )
    schema = StructType(
        files.schema.toNullable().fields + from_arrow_schema(xlsx.RECORD_SCHEMA).fields
    )
    return files.mapInArrow(unpack_batches, schema)


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition the files evenly, since unpacking costs far more than shuffling compressed bytes.

    Streams keep each micro-batch's input splits, whose count is not known in advance.
    """
    return (
        files if files.isStreaming else files.repartition(_task_count(files), "file_id")
    )


def _task_count(files: DataFrame) -> int:
    """Return a task count that uses all cores and is at least the number of input partitions."""
    n_input_partitions = files.drop("file_bytes").rdd.getNumPartitions()
    return max(n_input_partitions, files.sparkSession.sparkContext.defaultParallelism)


def _missing_headers(sheet: layouts.SheetLayout) -> Column:
    """Return a sheet's missing required headers, each with the sheet name, or null if the sheet is absent."""
    headers = F.try_element_at("profile", F.lit(sheet.sheet_name))["columns"]["header"]
    return F.transform(
        F.array_except(F.lit(sheet.required_headers).cast("array<string>"), headers),
        lambda header: F.struct(
            F.lit(sheet.sheet_name).alias("sheet_name"), header.alias("header")
        ),
    )


def _file_status() -> Column:
    return (
        F.when(F.col("profile").isNull(), "unreadable")
        .when(F.size("profile") == 0, "no_known_sheet")
        .when(F.size("missing_headers") > 0, "missing_column")
        .otherwise(ACCEPTED)
    )


def _float_column_headers(sheet: Column) -> Column:
    """Return the headers of all-numeric columns that contain a fractional value or a blank.

    Whole numbers in these columns are also treated as floats, so a score of exactly 1 means 100%.
    """
    float_columns = F.filter(
        sheet["columns"],
        lambda column: (column["texts"] == 0) & (column["wholes"] < sheet["data_rows"]),
    )
    return float_columns["header"]


def _infer_cell_kind(header: Column, cell: Column) -> Column:
    number = cell["number"]
    is_float = (number != F.rint(number)) | F.array_contains("float_headers", header)
    return (
        F.when(number.isNull(), cells.TEXT)
        .when(is_float, cells.FLOAT)
        .otherwise(cells.INT)
    )
