"""Reshape tables between wide and long formats."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column for `select` that emits one row per record, using its keys as column names.

    Values can be columns or literals. Unlike `unpivot`, this supports multiple value columns per row.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def unpivot_by_pattern(
    df: DataFrame, id_cols: Sequence[str], pattern: str, name_col: str, value_col: str
) -> DataFrame:
    """Unpivot columns whose names start with a match of `pattern`, casting values to strings and dropping nulls."""
    matching_cols = [column for column in df.columns if re.match(pattern, column)]
    records = [
        {name_col: column, value_col: literal_column(column).cast("string")}
        for column in matching_cols
    ]
    null_record = {name_col: "", value_col: F.lit(None).cast("string")}
    return df.select(*id_cols, explode_records(records or [null_record])).where(
        F.col(value_col).isNotNull()
    )


def pivot_counts(
    counts: DataFrame,
    keys: Sequence[str],
    category_col: str,
    columns: Mapping[str, str],
    count_col: str = "n",
) -> DataFrame:
    """Pivot category counts to one row per key, defaulting to 0. `columns` maps categories to output column names."""
    return counts.groupBy(*keys).agg(
        *[
            F.sum(
                F.when(F.col(category_col) == value, F.col(count_col)).otherwise(0)
            ).alias(column)
            for value, column in columns.items()
        ]
    )


def table_sizes(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return each table's `row_count` and `column_count`, with the table name in the column given by `name`."""
    return union_all(
        df.select(
            F.lit(table_name).alias(name),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for table_name, df in tables.items()
    )


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))
