"""Row counts and content checksums for tables.

The checksum is the sum of the row hashes, so it is independent of row order and file layout. It can be updated
incrementally by addition and subtraction, without scanning unchanged rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from schoolmark.operators.reshape import quote_identifier


@dataclass(frozen=True)
class Tally:
    rows: int = 0
    checksum: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> "Tally":
        return _as_tally(df.agg(_row_count(), _checksum(df)).first().asDict())

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(self.rows + other.rows, self.checksum + other.checksum)

    def __sub__(self, other: "Tally") -> "Tally":
        return Tally(self.rows - other.rows, self.checksum - other.checksum)


def observe_tally(
    df: DataFrame, values: bool = True
) -> tuple[DataFrame, Callable[[], Tally]]:
    """Return `df` with an observation attached, and a function that returns its tally after the write.

    If `values` is false, skip the checksum and only count rows.
    """
    observation = Observation()
    metrics = [_row_count(), _checksum(df)] if values else [_row_count()]
    return df.observe(observation, *metrics), lambda: _as_tally(observation.get)


def _row_count() -> Column:
    return F.count("*").alias("rows")


def _checksum(df: DataFrame) -> Column:
    """Build an aggregate expression that sums the row hashes.

    Spark cannot hash maps, so they are serialized to JSON. Its hash also skips nulls, so null flags are included to
    detect a value moving into a previously null column.
    """
    value_exprs = [
        (
            f"to_json({quote_identifier(name)})"
            if "map<" in dtype
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    ]
    null_flags = [f"{quote_identifier(name)} IS NULL" for name in df.columns]
    return F.sum(
        F.expr(f"xxhash64({', '.join(value_exprs + null_flags)})").cast("decimal(38,0)")
    ).alias("checksum")


def _as_tally(metrics: dict) -> Tally:
    return Tally(metrics["rows"], int(metrics.get("checksum") or 0))
