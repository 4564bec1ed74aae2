"""Shared query helpers for resolving the star schema, creating scratch warehouses and loading SQL definitions."""

import re
from importlib import resources

from pyspark.sql import SparkSession

from schoolmark.jobs.ingest import open_scored_star
from schoolmark.plans.star import SheetStar, Star
from schoolmark.rules import Rules
from schoolmark.session import new_scratch_path
from schoolmark.sources.warehouse import Warehouse

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def resolve_star(spark: SparkSession, folder: str, rules: Rules) -> Star:
    """Open the stored star schema if `folder` is a warehouse; otherwise build it from the folder's raw inputs."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.status("ingest"):
        return SheetStar.open(spark, folder, rules)
    return open_scored_star(warehouse, rules)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a new, empty warehouse under the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def sql_definition(name: str) -> str:
    """Build a single DuckDB statement over the raw inputs from `<name>.sql`.

    Each file declares its dependencies in a `-- Uses: a, b` line. They are prepended as CTEs in dependency order.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _read_sql(cte_name)
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _read_sql(name: str) -> str:
    for entry in resources.files(__package__).iterdir():
        if entry.is_dir() and (sql_file := entry / f"{name}.sql").is_file():
            return sql_file.read_text(encoding="utf-8")
    raise FileNotFoundError(f"There is no SQL definition of {name}")
