"""Tests that row count reconciliation detects lost or extra rows in a load, using injected faults."""

import shutil

import pyarrow.parquet as pq
import pytest

from schoolmark.jobs.ingest import load_star, open_star
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import TableStore, WarehouseError
from tests.helpers import list_data_files, run_sql_definition, rows_of


def test_load_fails_on_row_count_mismatch(spark, warehouse, small, monkeypatch):
    original_write = TableStore._write

    def write_with_duplicate_file(store, df, path, **options):
        original_write(store, df, path, **options)
        if path.endswith("fact_subgroup"):
            data_file = min(list_data_files(path))
            pq.write_table(
                pq.ParquetFile(data_file).read(),
                data_file.with_name(f"retry-{data_file.name}"),
            )

    monkeypatch.setattr(TableStore, "_write", write_with_duplicate_file)

    with pytest.raises(
        WarehouseError,
        match=f"{len(run_sql_definition(small, 'fact_subgroup'))} rows were written to fact_subgroup",
    ):
        load_star(InputFolder(spark, small), warehouse)
    with pytest.raises(WarehouseError, match="no finished ingest"):
        open_star(warehouse)
