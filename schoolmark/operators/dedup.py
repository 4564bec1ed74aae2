"""Deduplicate rows by key, using their order in the source.

These operators use aggregates rather than windows. Partial aggregation reduces each task's rows to one per key
before the shuffle, so a hot key costs no more than any other, and the same code runs on streaming DataFrames.
The ordering column must be unique within each key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ORDER = "row_order"


def earliest(value: Column | str, condition: Column) -> Column:
    """Return an aggregate that takes `value` from the first row matching `condition`, even if it is null."""
    return F.min_by(value, F.when(condition, F.col(ROW_ORDER)))


def latest(value: Column | str, condition: Column) -> Column:
    """Return an aggregate that takes `value` from the last row matching `condition`, even if it is null."""
    return F.max_by(value, F.when(condition, F.col(ROW_ORDER)))


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: str = ROW_ORDER, packed: bool = False
) -> DataFrame:
    """Return the first row for each key. Nulls are not filled from later rows.

    With `packed`, each row is compared, copied and shuffled as a single struct with one ordering value, instead of
    column by column. This is faster when all columns are used, but prevents column pruning.
    """
    if not packed:
        return _keep_one_per_key(rows, keys, order, F.min_by)
    values = F.struct(*[column for column in rows.columns if column not in keys]).alias(
        "_row"
    )
    first_row = F.min_by("_row", F.col("_row")[order]).alias("_row")
    return (
        rows.select(*keys, values)
        .groupBy(*keys)
        .agg(first_row)
        .select(*keys, "_row.*")
        .select(*rows.columns)
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: str = ROW_ORDER
) -> DataFrame:
    """Return the last row for each key. Nulls are not filled from earlier rows."""
    return _keep_one_per_key(rows, keys, order, F.max_by)


def _keep_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as a struct, so Spark can prune unused columns from the scan.
    aggregates = [
        agg_fn(column, order).alias(column)
        for column in rows.columns
        if column not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates).select(*rows.columns)
