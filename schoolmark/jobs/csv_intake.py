"""Ingest a CSV export that may contain malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolmark.operators.filters import columns_equal
from schoolmark.operators.reshape import literal_column, union_all
from schoolmark.sources.csv_files import STATUS_OK, validate_csv
from schoolmark.sources.warehouse import Warehouse, WarehouseError


def load_export(
    path: str, schema: StructType | str, warehouse: Warehouse, name: str
) -> DataFrame:
    """Write an export's valid records to the table `name` and quarantine the rest under the same name.

    Raises `WarehouseError` if the two read-back counts do not sum to the input count. Returns one row per written
    record with its first field, its `record_status` and, for valid records, the remaining fields.
    """
    records = validate_csv(warehouse.spark, path, schema)
    is_valid = columns_equal(record_status=STATUS_OK)
    warehouse.tables.replace(name, records.where(is_valid).select("record.*"))
    warehouse.quarantine.replace(name, records.where(~is_valid))

    n_read = records.count()
    n_valid = warehouse.tables.verify(name)
    n_malformed = warehouse.quarantine.verify(name)
    if n_valid + n_malformed != n_read:
        raise WarehouseError(
            f"{path} has {n_read} records, but {n_valid} were stored and {n_malformed} quarantined"
        )

    valid_df = warehouse.tables.read(name)
    first_col, *other_cols = valid_df.columns
    return union_all(
        [
            valid_df.select(
                literal_column(first_col),
                F.lit(STATUS_OK).alias("record_status"),
                *map(literal_column, other_cols),
            ),
            warehouse.quarantine.read(name).select(
                F.col("record")[first_col].alias(first_col), "record_status"
            ),
        ]
    )
