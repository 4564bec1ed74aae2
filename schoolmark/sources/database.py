"""Register a folder as a database in the Spark session catalog.

Tables are external, so registering or dropping one never modifies its files. All metadata can be rebuilt from the
folder, so no persistent metastore is required.
"""

import hashlib
import uuid
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from schoolmark.functions.sql import to_sql_literal
from schoolmark.sources.file_layouts import Buckets
from schoolmark.sources.files import Folder

# Spark's IF NOT EXISTS and OR REPLACE are not atomic.
_DDL_LOCK = Lock()


class Database:
    """A catalog database named from a hash of the folder URI, so every session resolves the same name."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._spark = spark
        self._folder = folder
        self._entered: set[str] = set()

    @cached_property
    def name(self) -> str:
        return (
            f"schoolmark_{hashlib.sha256(self._folder.uri.encode()).hexdigest()[:16]}"
        )

    def holds(self, name: str) -> bool:
        return self._spark.catalog.tableExists(f"{self.name}.{name}")

    def enter_table(
        self,
        table: str,
        directory: str,
        schema: StructType,
        partition_by: str | None,
        buckets: Buckets | None,
    ) -> str:
        """Register a Parquet subdirectory as an external table and return its qualified name."""
        full_name = f"{self.name}.{table}"
        if table not in self._entered:
            clauses = [f"PARTITIONED BY ({partition_by})"] if partition_by else []
            if buckets:
                clauses.append(
                    "CLUSTERED BY ({0.column}) SORTED BY ({0.column}) INTO {0.count} BUCKETS".format(
                        buckets
                    )
                )
            clauses.append(
                f"LOCATION {to_sql_literal(f'{self._folder.uri}/{directory}')}"
            )
            self._define(
                f"CREATE TABLE IF NOT EXISTS {full_name} ({schema.toDDL()}) USING parquet {' '.join(clauses)}"
            )
            if partition_by:
                self._spark.catalog.recoverPartitions(full_name)
            self._entered.add(table)
        return full_name

    def drop_table(self, table: str) -> None:
        if self.holds(table):
            self._define(f"DROP TABLE IF EXISTS {self.name}.{table}")
        self._entered.discard(table)

    def replace_view(self, view: str, query: str) -> None:
        self._define(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {query}")

    def write_buckets(self, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed files through a temporarily registered table, since bucketing requires `saveAsTable`."""
        temp_table = f"writing_{uuid.uuid4().hex}"
        self._create()
        writer.saveAsTable(
            f"{self.name}.{temp_table}", "parquet", path=Folder(self._spark, path).uri
        )
        self.drop_table(temp_table)

    def _define(self, statement: str) -> None:
        self._create()
        with _DDL_LOCK:
            self._spark.sql(statement)

    def _create(self) -> None:
        """Create the database if needed. Its location stays empty, so dropping it cannot delete data."""
        with _DDL_LOCK:
            if not self._spark.catalog.databaseExists(self.name):
                self._spark.sql(
                    f"CREATE DATABASE {self.name} LOCATION {to_sql_literal(f'{self._folder.uri}/_database')}"
                )
