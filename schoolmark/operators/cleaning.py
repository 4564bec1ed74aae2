"""Conform raw tables to a declared schema and parse their cells as numbers."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from schoolmark.functions import cells


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def conform_columns(
    rows: DataFrame,
    table_name: str,
    expected_types: Mapping[str, DataType],
    optional: Collection[str] = (),
) -> DataFrame:
    """Conform an input table to the declared columns and types. Other columns pass through unchanged.

    Missing optional columns are filled with nulls; missing required columns raise `MissingColumnError`.
    """
    actual_types = {field.name: field.dataType for field in rows.schema}
    missing = [
        column
        for column in expected_types
        if column not in actual_types and column not in optional
    ]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )

    casts = {}
    for column, expected_type in expected_types.items():
        if column not in actual_types:
            casts[column] = F.lit(None).cast(expected_type)
        elif actual_types[column].simpleString() != expected_type.simpleString():
            casts[column] = _cast_column(
                F.col(column), actual_types[column], expected_type
            )
    return rows.withColumns(casts) if casts else rows


def clean_number(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse numeric cells as doubles."""
    return rows.withColumns({column: cells.read_number(column) for column in columns})


def clean_count(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse numeric cells as integers."""
    return rows.withColumns({column: cells.parse_count(column) for column in columns})


def clean_percent(
    rows: DataFrame, columns: Iterable[str], trust_percent_sign: bool = False
) -> DataFrame:
    """Parse percent cells as percentage points."""
    return rows.withColumns(
        {column: cells.read_percent(column, trust_percent_sign) for column in columns}
    )


def rescale_fraction(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the rating history's score cells to percentage points."""
    return rows.withColumns({column: cells.read_score(column) for column in columns})


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if target_type == cells.CELL_SCHEMA:
        if isinstance(source_type, StructType):
            return cells.make_cell(
                value["text"].cast("string"), value["kind"].cast("string")
            )
        return cells.make_cell(
            _cast_column(value, source_type, StringType()),
            F.lit(_cell_kind(source_type)),
        )
    if target_type == StringType() and isinstance(source_type, FractionalType):
        return cells.number_as_text(value)
    return value.try_cast(target_type)


def _cell_kind(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return cells.INT
    return cells.FLOAT if isinstance(data_type, FractionalType) else cells.TEXT
