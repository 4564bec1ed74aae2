"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def accepts_column_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a Column function to also accept a column name, memoizing calls made by name.

    Expressions are immutable and session-independent, so they are safe to cache. Building one takes dozens of JVM calls.
    """

    @cache
    def build_from_name(name: str, *args: object, **kwargs: object) -> Column:
        return build(F.col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args: object, **kwargs: object) -> Column:
        return (build_from_name if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper
