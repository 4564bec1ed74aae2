"""Tests for batch job output, failure recovery and idempotency."""

import itertools
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from schoolmark.jobs import feeds, routing
from schoolmark.jobs.analysis import analyze, export_names
from schoolmark.jobs.ingest import ingest, load_star, open_star, publish_rule_views
from schoolmark.jobs.merge import insert_ignore, upsert
from schoolmark.jobs.yearly_facts import build_yearly_facts
from schoolmark.plans.star import STAR_TABLES
from schoolmark.queries.support import sql_definition
from schoolmark.sources import layouts
from schoolmark.sources.files import Folder
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import TableStore, Warehouse, WarehouseError
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    connect_duckdb,
    create_df,
    rows_of,
    sheet,
    write_inputs,
)
from tests.hostile import write_adversarial_inputs

KEYED_SCHEMA = "code string, academic_year int, score int"
KEYS = ["code", "academic_year"]


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def inject_write_failure(patch, store_type, dataset_name):
    """Patch the store so that writing the named dataset fails after leaving partial output."""
    original_write = store_type._write

    def failing_write(store, df, path, **options):
        if Path(path).name != dataset_name:
            return original_write(store, df, path, **options)
        original_write(store, df.limit(1), path, **options)
        raise SimulatedFailure

    patch.setattr(store_type, "_write", failing_write)


def assert_complete(warehouse, source):
    for table in STAR_TABLES:
        assert_same_rows(
            warehouse.tables.read(table), run_sql_definition(source, table)
        )
    for report, export in export_names().items():
        expected = [
            [None if value == "" else value for value in row]
            for row in run_sql_definition(source, report)
        ]
        assert_same_rows(warehouse.exports.read(export), expected)


def test_upsert_replaces_entire_rows_and_preserves_other_partitions(spark, warehouse):
    warehouse.tables.replace(
        "facts",
        create_df(
            spark, KEYED_SCHEMA, [("a", 2023, 1), ("a", 2024, 2), ("b", 2024, 3)]
        ),
    )
    other_partition_files = list_data_files(
        f"{warehouse.tables.path('facts')}/academic_year=2023"
    )
    batch_df = create_df(spark, KEYED_SCHEMA, [("a", 2024, None), ("c", 2024, 4)])

    merged_rows = rows_of(upsert(warehouse.tables, "facts", batch_df, KEYS))

    assert merged_rows == [
        ("a", 2023, 1, "kept"),
        ("a", 2024, None, "replaced"),
        ("b", 2024, 3, "kept"),
        ("c", 2024, 4, "inserted"),
    ]
    assert rows_of(
        upsert(warehouse.tables, "facts", batch_df, KEYS), *batch_df.columns
    ) == [row[:3] for row in merged_rows]
    assert other_partition_files and other_partition_files < list_data_files(
        warehouse.folder
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 3])
def test_interrupted_upsert_recovers_using_only_target_directory(
    spark, warehouse, monkeypatch, tmp_path, moves_before_the_stop
):
    existing_rows = [(code, year, 1) for code in "ab" for year in (2023, 2024)]
    warehouse.tables.replace("facts", create_df(spark, KEYED_SCHEMA, existing_rows))
    original_move = Folder.move
    move_counter = itertools.count()

    def failing_move(*args):
        if next(move_counter) == moves_before_the_stop:
            raise SimulatedFailure
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "move", failing_move)
        upsert(
            warehouse.tables,
            "facts",
            create_df(spark, KEYED_SCHEMA, [("a", 2023, 2), ("a", 2024, 2)]),
            KEYS,
        )
    metadata_text = "".join(
        file.read_text() for file in Path(warehouse.folder).rglob("*.json")
    )
    assert spark.conf.get("spark.checkpoint.dir") not in metadata_text
    tables = Warehouse(
        spark, str(shutil.copytree(warehouse.folder, tmp_path / "another machine"))
    ).tables
    with pytest.raises(WarehouseError, match="stopped midway"):
        tables.read("facts")

    tables.recover("facts")

    assert rows_of(tables.read("facts")) == [
        ("a", 2023, 2),
        ("a", 2024, 2),
        *existing_rows[2:],
    ]


def test_upsert_writes_partition_once(spark, warehouse, monkeypatch):
    warehouse.tables.replace(
        "facts", create_df(spark, KEYED_SCHEMA, [("a", 2024, 1), ("b", 2024, 1)])
    )
    original_write = TableStore._write
    files_per_write = []

    def spy_write(store, df, path, **options):
        original_write(store, df, path, **options)
        files_per_write.append({file.name for file in list_data_files(path)})

    monkeypatch.setattr(TableStore, "_write", spy_write)
    upsert(
        warehouse.tables,
        "facts",
        create_df(spark, KEYED_SCHEMA, [("a", 2024, 2)]),
        KEYS,
    )

    assert files_per_write == [
        {file.name for file in list_data_files(warehouse.tables.path("facts"))}
    ]


def test_insert_ignore_preserves_existing_rows(spark, warehouse):
    warehouse.tables.replace(
        "facts", create_df(spark, KEYED_SCHEMA, [("a", 2024, None)])
    )
    files_before = list_data_files(warehouse.folder)
    batch_df = create_df(spark, KEYED_SCHEMA, [("a", 2024, 1), ("b", 2024, 2)])

    for action in ("inserted", "kept"):
        merged_df = insert_ignore(warehouse.tables, "facts", batch_df, KEYS)
        assert rows_of(merged_df) == [("a", 2024, None, "kept"), ("b", 2024, 2, action)]
    assert files_before < list_data_files(warehouse.folder)


def test_refresh_year_rewrites_only_target_partition(spark, warehouse):
    school = {"school_code": "s", "district_code": "d"}
    rows = [
        school | {"academic_year": year, "growth_mgp": growth}
        for growth in (40.0, None)
        for year in (2022, 2023)
    ]
    feed_df = sheet(spark, layouts.SCHOOL_INDICATORS, rows)
    feeds.store_school_years(feed_df, warehouse)
    files_before = list_data_files(warehouse.folder)

    for _ in range(2):
        refreshed_df = feeds.refresh_year(feed_df, warehouse, 2023)
        assert rows_of(refreshed_df, "academic_year", "growth_mgp") == [
            (2022, 40),
            (2023, None),
        ]
    assert [
        file.parent.name for file in files_before & list_data_files(warehouse.folder)
    ] == ["academic_year=2022"]


def test_replace_drops_all_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for year in (2023, 2024):
        warehouse.tables.replace(
            "facts", create_df(spark, KEYED_SCHEMA, [("a", year, 1)])
        )

    assert rows_of(warehouse.tables.read("facts")) == [("a", 2024, 1)]


def test_replace_rejects_unmanaged_directory(spark, warehouse):
    unmanaged_file = Path(warehouse.exports.path("data_quality"), "remarks.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()

    with pytest.raises(WarehouseError, match="not written by this library"):
        warehouse.exports.replace("data_quality", spark.range(1))

    assert unmanaged_file.exists()


def test_rejections_cascade_and_are_excluded_from_deduplication(
    spark, warehouse, tmp_path
):
    source = write_inputs(
        tmp_path / "source",
        district_directory=[
            {"district_code": "d", "district_name": ""},
            {"district_code": "unnamed"},
        ],
        school_directory=[
            {"school_code": school, "school_name": "n", "district_code": district}
            for school, district in [
                ("s", "unnamed"),
                ("s", "d"),
                ("s", "d"),
                ("lost", "unnamed"),
            ]
        ],
        school_indicators=[
            {"school_code": school, "district_code": district, "academic_year": 2024}
            for school, district in [
                ("s", "d"),
                ("s", "d"),
                ("s", "unnamed"),
                ("lost", "d"),
                ("lost", None),
            ]
        ],
    )

    feeds.load_feeds(InputFolder(spark, source), warehouse)

    def get_outcomes(table_name):
        loaded = [
            (row_order, "loaded")
            for (row_order,) in rows_of(warehouse.tables.read(table_name), "row_order")
        ]
        rejected = rows_of(
            warehouse.quarantine.read(table_name), "row_order", "outcome"
        )
        return [outcome for _, outcome in sorted(loaded + rejected)]

    assert get_outcomes(layouts.DISTRICT_DIRECTORY) == ["loaded", "missing_required"]
    assert get_outcomes(layouts.SCHOOL_DIRECTORY) == [
        "orphan",
        "loaded",
        "duplicate",
        "orphan",
    ]
    assert get_outcomes(layouts.SCHOOL_INDICATORS) == [
        "duplicate",
        "loaded",
        "orphan",
        "orphan",
        "missing_required",
    ]


def test_yearly_facts_use_only_loaded_rows(spark, warehouse, tmp_path):
    inputs = InputFolder(spark, write_adversarial_inputs(tmp_path / "source", seed=1))
    feeds.load_feeds(inputs, warehouse)
    loaded_rows = warehouse.tables.read(layouts.SCHOOL_INDICATORS).toArrow().to_pylist()
    folder = write_inputs(tmp_path / "loaded", school_indicators=loaded_rows)

    result_df = build_yearly_facts(inputs.district_ratings, warehouse)

    assert result_df.count() == len(loaded_rows) > 0
    for table, query_name in [
        ("yearly_school_performance", "weighted_composite"),
        ("yearly_district_performance", "district_rollup"),
        ("yearly_anomaly", "indicator_changes"),
    ]:
        expected = connect_duckdb(folder).execute(sql_definition(query_name))
        columns = [column[0] for column in expected.description]
        assert_same_rows(
            warehouse.tables.read(table).select(*columns), expected.fetchall()
        )


def test_routing_and_quarantine_preserve_all_columns(spark, warehouse, small):
    inputs = InputFolder(spark, small)

    routing.split_by_level(inputs, warehouse)
    routing.quarantine_rejects(inputs, warehouse)

    districts_df = spark.read.parquet(
        f"{warehouse.folder}/levels/indicator_detail/entity_level=district"
    )
    assert set(districts_df.collect()) == set(
        inputs.detail.where("sch_number = 'ALL'").collect()
    )
    rejected_df = warehouse.quarantine.read(layouts.DETAIL).drop("missing_column")
    assert not rejected_df.isEmpty() and rejected_df.exceptAll(inputs.detail).isEmpty()
