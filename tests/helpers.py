"""Helpers for building small test inputs and comparing results."""

import itertools
import math
import statistics
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolmark import DEFAULT_RULES, Rules
from schoolmark.queries.support import sql_definition
from schoolmark.sources.layouts import input_layouts

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_input_table(
    table_name: str, rows: Iterable[Mapping], rules: Rules = DEFAULT_RULES
) -> pa.Table:
    """Build an input table with its declared schema. Omitted values are null; `row_order` defaults to list position."""
    schema = to_arrow_schema(input_layouts(rules)[table_name].schema)
    records = [
        {schema.names[0]: position, **row} for position, row in enumerate(rows, start=1)
    ]
    for column in sorted(
        {column for row in records for column in row} - set(schema.names)
    ):
        schema = schema.append(pa.field(column, pa.string()))
    return pa.Table.from_pylist(records, schema)


def sheet(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(build_input_table(table_name, rows))


def write_inputs(
    folder: Path, rules: Rules = DEFAULT_RULES, **tables: Iterable[Mapping]
) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in input_layouts(rules):
        pq.write_table(
            build_input_table(table_name, tables.get(table_name, []), rules),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def cell(value: str | int | float | None) -> dict | None:
    """Build a percent or score cell, inferring its `kind` from the value's Python type."""
    kind_by_type = {str: "text", int: "int", float: "float"}
    return (
        None
        if value is None
        else {"text": str(value), "kind": kind_by_type[type(value)]}
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `folder` registered as views."""
    connection = duckdb.connect()
    for table_name in input_layouts(DEFAULT_RULES):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_sql_definition(folder: str, query_name: str) -> list[tuple]:
    """Run a SQL definition in DuckDB against the inputs in `folder` and return its rows."""
    return connect_duckdb(folder).execute(sql_definition(query_name)).fetchall()


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def reference_sigma_clip(
    values: Sequence[float], z_threshold: float = 3
) -> list[tuple]:
    """Run sigma clipping locally and return, for each value, the iteration that removed it and its final z-score."""
    remaining, removal_iterations = list(values), {}
    for iteration in itertools.count(1):
        if len(set(remaining)) == 1:
            return [(removal_iterations.get(value), None) for value in values]
        mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
        outliers = {
            value
            for value in remaining
            if round(abs(value - mean) / stddev, 9) > z_threshold
        }
        if not outliers:
            return [
                (removal_iterations.get(value), (value - mean) / stddev)
                for value in values
            ]
        removal_iterations |= dict.fromkeys(outliers, iteration)
        remaining = [value for value in remaining if value not in outliers]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides have the same rows, including duplicates, ignoring order and floating-point error."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (False, 0)
                if v is None
                else (True, round(v, 6) if isinstance(v, float) else v)
            )
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
