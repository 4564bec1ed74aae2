"""Table file layouts: bucketing for shuffle-free joins and range partitioning for data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

MIN_BUCKETS, MAX_BUCKETS = 4, 1 << 16


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing on a column. Identically bucketed tables can be joined and grouped on it without a shuffle.

    Each bucket is read by a single task, so the column must not have hot keys.
    """

    column: str
    count: int

    @classmethod
    def sized_for(cls, column: str, n_rows: int, rows_per_bucket: int) -> "Buckets":
        """Choose a power-of-two bucket count, so that for any two loads one count is a multiple of the other."""
        return cls(
            column,
            min(
                max(1 << (n_rows // rows_per_bucket).bit_length(), MIN_BUCKETS),
                MAX_BUCKETS,
            ),
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task; otherwise every task would write a file for every bucket."""
        return df.repartition(self.count, self.column)

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.bucketBy(self.count, self.column).sortBy(self.column)


@dataclass(frozen=True)
class Ranges:
    """Range partitioning and sorting by `order`, so Parquet statistics enable data skipping on its leading columns.

    Other columns are not clustered, so those listed in `searched` get a Bloom filter in each row group.
    If `order` is a unique key, rows with a hot leading value can be split across as many files as needed.
    """

    order: Sequence[str]
    searched: Sequence[str] = ()
    rows_per_group: int = 100_000

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.order).sortWithinPartitions(*self.order)

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        options = {"parquet.block.row.count.limit": self.rows_per_group}
        for column in self.searched:
            options |= {
                f"parquet.bloom.filter.enabled#{column}": True,
                f"parquet.bloom.filter.expected.ndv#{column}": self.rows_per_group,
                # Parquet omits the Bloom filter for dictionary-encoded columns, and the filter is much cheaper to read.
                f"parquet.enable.dictionary#{column}": False,
            }
        return writer.options(**options)


FileLayout = Buckets | Ranges
