"""Tests for row count tracking and warehouse corruption detection, using synthetic data and injected faults."""

import pyarrow.parquet as pq
import pytest

from schoolmark.jobs.audit import audit, validate_warehouse
from schoolmark.sources.file_layouts import Buckets
from schoolmark.sources.files import Folder
from schoolmark.sources.tally import Tally
from schoolmark.sources.warehouse import TableStore, WarehouseError
from tests.helpers import list_data_files, create_df, rows_of

BUCKETS = Buckets("id", 4)


def years(spark, n_rows, first=2022, n_years=3):
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id", f"int({first} + id % {n_years}) AS academic_year"
    )


def duplicate_data_file(folder):
    file = min(list_data_files(folder))
    pq.write_table(pq.ParquetFile(file).read(), file.with_name(f"copy-{file.name}"))


def run_with_interrupt(monkeypatch, target, method_name, action):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(target, method_name, raise_interrupt)
        action()


@pytest.mark.parametrize("layout", [None, BUCKETS])
def test_row_count_tracks_appends_and_partition_overwrites(
    spark, warehouse, monkeypatch, layout
):
    tables = warehouse.tables
    tables.replace("facts", years(spark, 9), layout=layout)

    tables.append("facts", years(spark, 3))
    tables.append("facts", years(spark, 3).limit(0))
    assert tables.rows_written("facts") == tables.verify("facts") == 12

    updates_df = years(spark, 2, first=2024, n_years=2)
    run_with_interrupt(
        monkeypatch,
        Folder,
        "move",
        lambda: tables.replace_partitions("facts", updates_df, emptied=[2022]),
    )
    tables.recover("facts")
    assert tables.rows_written("facts") == tables.verify("facts") == 4 + 2
    assert tables.tally_written("facts") == Tally.of(tables.read("facts"))


def test_partitions_with_row_count_mismatch_are_not_committed(
    spark, warehouse, monkeypatch
):
    warehouse.tables.replace("facts", years(spark, 9))
    original_write = TableStore._write

    def write_twice(store, df, path, **options):
        original_write(store, df, path, **options)
        years(spark, 2).write.partitionBy("academic_year").parquet(path, mode="append")

    monkeypatch.setattr(TableStore, "_write", write_twice)

    with pytest.raises(WarehouseError, match="2 rows were written for facts, but 4"):
        warehouse.tables.replace_partitions("facts", years(spark, 2))
    assert warehouse.tables.verify("facts") == 9


def test_audit_reports_each_corruption_type_independently(
    spark, warehouse, monkeypatch
):
    tables = warehouse.tables
    single_row_df = years(spark, 1)
    for name in ("sound", "lost", "cut", "half", "moving", "appending"):
        tables.replace(name, years(spark, 3))
    tables.replace("doubled", single_row_df, layout=BUCKETS)
    assert tables.read("doubled").count() == 1
    warehouse.exports.replace("report", years(spark, 5))
    assert validate_warehouse(warehouse).count() == 8

    min(list_data_files(tables.path("lost"))).unlink()
    min(list_data_files(tables.path("cut"))).write_bytes(b"PAR1")
    duplicate_data_file(tables.path("doubled"))
    run_with_interrupt(
        monkeypatch, TableStore, "_write", lambda: tables.replace("half", single_row_df)
    )
    run_with_interrupt(
        monkeypatch,
        Folder,
        "move",
        lambda: tables.replace_partitions("moving", single_row_df),
    )
    run_with_interrupt(
        monkeypatch,
        TableStore,
        "_describe",
        lambda: tables.append("appending", single_row_df),
    )

    assert rows_of(audit(warehouse)) == [
        ("exports", "report", "ok", 5, 5),
        ("tables", "appending", "uncounted", None, 4),
        ("tables", "cut", "unreadable", 3, None),
        ("tables", "doubled", "rows_differ", 1, 2),
        ("tables", "half", "half_written", None, None),
        ("tables", "lost", "rows_differ", 3, 2),
        ("tables", "moving", "change_stopped", None, None),
        ("tables", "sound", "ok", 3, 3),
    ]
    with pytest.raises(
        WarehouseError,
        match="tables/cut: unreadable; tables/doubled: rows_differ; tables/half",
    ):
        validate_warehouse(warehouse)


def test_empty_warehouse_fails_validation(warehouse):
    with pytest.raises(WarehouseError, match="holds no dataset"):
        validate_warehouse(warehouse)


def test_modified_values_are_detected_only_by_checksum(spark, warehouse):
    for name in ("sound", "exchanged"):
        warehouse.tables.replace(name, years(spark, 3))
    warehouse.exports.replace(
        "report", create_df(spark, "id int, name string", [(1, "")])
    )
    file = min(list_data_files(warehouse.tables.path("exchanged")))
    pq.write_table(
        pq.ParquetFile(file).read().set_column(0, "id", [[99]]),
        file.with_name("restored.parquet"),
    )
    file.unlink()
    warehouse.tables.replace_partitions(
        "exchanged", years(spark, 2, first=2024, n_years=1)
    )

    assert validate_warehouse(warehouse).count() == 3
    with pytest.raises(
        WarehouseError, match="damaged: tables/exchanged: values_differ$"
    ):
        validate_warehouse(warehouse, values=True)


def test_checksums_match_after_writing_mixed_types_and_null_partition(spark, warehouse):
    df = spark.sql("""SELECT * FROM VALUES
            (2024, double('NaN'), map('a', 1), array(named_struct('b', 'é')), X'00', timestamp'2024-01-02 03:04:05.6'),
            (NULL, -0d, NULL, array(), NULL, NULL)
        AS rows(academic_year, `a.b`, pairs, nested, content, moment)""")
    warehouse.tables.replace("facts", df)
    warehouse.tables.replace_partitions("facts", df.where("academic_year IS NULL"))

    assert rows_of(audit(warehouse, values=True)) == [("tables", "facts", "ok", 2, 2)]


def test_checksums_ignore_row_order_but_detect_swapped_values_and_changed_duplicates(
    spark,
):
    def compute_tally(*rows):
        return Tally.of(create_df(spark, "a string, b string", rows))

    assert (
        compute_tally(("x", None), ("", "y"))
        == compute_tally(("", "y"), ("x", None))
        == compute_tally(("x", None)) + compute_tally(("", "y"))
    )
    assert compute_tally(("x", None)) != compute_tally((None, "x"))
    assert compute_tally(("x", "x"), ("x", "x")) != compute_tally(
        ("y", "y"), ("y", "y")
    )
    assert compute_tally() == Tally()
