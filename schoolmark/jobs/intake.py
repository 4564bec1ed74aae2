"""Validate and stage a batch of workbooks."""

import os
from collections.abc import Collection

from pyspark.sql import DataFrame

from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.warehouse import TableStore, Warehouse
from schoolmark.sources.workbooks import SECTION, Files, Workbooks, parse_workbooks


def stage_workbooks(
    files: Files,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    tables: Collection[str] | None = None,
) -> Workbooks:
    """Parse the files once into the warehouse's staging area and quarantine any that are rejected.

    The result can be passed to `ingest` as its sheets. With no `tables`, the files are only validated.
    """
    return stage_records(
        layouts.WORKBOOK_FILES, parse_workbooks(files, rules, tables), warehouse, rules
    )


def get_staging_store(warehouse: Warehouse) -> TableStore:
    return TableStore(
        warehouse.spark, os.path.join(warehouse.folder, "staging"), partition_by=SECTION
    )


def stage_records(
    name: str, records: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> Workbooks:
    """Write parsed workbook records to the named staging table and overwrite the quarantine with the rejected files."""
    staging = get_staging_store(warehouse)
    staging.replace(name, records)
    workbooks = Workbooks(staging.read(name), rules)
    warehouse.quarantine.replace(layouts.WORKBOOK_FILES, workbooks.refused())
    return workbooks
