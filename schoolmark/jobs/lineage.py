"""Load a folder of workbooks and record row-level lineage: the source file, sheet and row of each stored row.

A row's source is the sheet row that survives deduplication. A school's facts combine several sheet rows and are
attributed to its achievement row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import load_star
from schoolmark.jobs.intake import stage_workbooks
from schoolmark.jobs.run import Run
from schoolmark.operators.joins import lookup
from schoolmark.operators.reshape import pivot_counts, union_all
from schoolmark.plans.origins import SourceMapping, build_source_mappings
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.warehouse import Warehouse, WarehouseError
from schoolmark.sources.workbook_source import BY_NAME
from schoolmark.sources.workbooks import Inbox, Workbooks

FILES_TABLE = "files"

# Maps each table with lineage tracking to its per-file row count column.
LINEAGE_COUNT_COLUMNS = {
    "dim_district": "n_districts",
    "dim_school": "n_schools",
    "fact_performance": "n_school_facts",
    "fact_subgroup": "n_subgroup_facts",
    "fact_ratings_over_time": "n_ratings",
}


def load_inbox(
    spark: SparkSession,
    inbox: str,
    target: str,
    rules: Rules = DEFAULT_RULES,
    order: str = BY_NAME,
) -> DataFrame:
    """Overwrite the star schema and lineage in `target` from the files under `inbox`, which is not modified.

    Rejected files are quarantined without failing the load. Returns `count_rows_by_file` for all files.
    """
    warehouse = Warehouse(spark, target)
    load_with_lineage(
        stage_workbooks(Inbox(spark, inbox, order), warehouse, rules), warehouse, rules
    )
    return count_rows_by_file(warehouse)


def load_with_lineage(
    workbooks: Workbooks, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the star schema and its lineage from staged workbooks."""
    load_star(workbooks, warehouse, rules)

    source_mappings = build_source_mappings(workbooks, rules)
    outputs = {
        table: partial(_build_row_lineage, source_mappings[table], rules)
        for table in LINEAGE_COUNT_COLUMNS
    }
    Run().write(warehouse.lineage, outputs | {FILES_TABLE: workbooks.verdicts})
    for table in LINEAGE_COUNT_COLUMNS:
        lineage_count = warehouse.lineage.rows_written(table)
        stored_count = warehouse.tables.rows_written(table)
        if lineage_count != stored_count:
            raise WarehouseError(
                f"{table} has {stored_count} rows, but {lineage_count} were traced"
            )
    warehouse.record_basis("lineage", LINEAGE_COUNT_COLUMNS)


def trace(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the key of each row in a stored table with its `file_id`, `sheet_name`, `sheet_row` and `file_path`."""
    warehouse.require_basis("lineage")
    files = warehouse.lineage.read(FILES_TABLE).select("file_id", "file_path")
    return lookup(warehouse.lineage.read(table), files, ["file_id"])


def count_rows_by_file(warehouse: Warehouse) -> DataFrame:
    """Return one row per file with its status and the number of rows it contributed to each tracked table."""
    warehouse.require_basis("lineage")
    row_lineage = union_all(
        warehouse.lineage.read(table).select(
            "file_id", F.lit(table).alias("table_name"), F.lit(1).alias("n")
        )
        for table in LINEAGE_COUNT_COLUMNS
    )
    files = warehouse.lineage.read(FILES_TABLE).select("file_id", "file_status")
    return files.join(
        pivot_counts(row_lineage, ["file_id"], "table_name", LINEAGE_COUNT_COLUMNS),
        "file_id",
        "left",
    ).fillna(0)


def _build_row_lineage(table_origins: list[SourceMapping], rules: Rules) -> DataFrame:
    sheet_names = {
        table: sheet.sheet_name for table, sheet in layouts.sheet_layouts(rules).items()
    }
    parts = (
        mapping.winners().withColumn("sheet_name", F.lit(sheet_names[mapping.sheet]))
        for mapping in table_origins
    )
    return union_all(parts).select("*", "row_order.*").drop("row_order")
