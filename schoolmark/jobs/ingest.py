"""Load the four raw sheets into the star schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from schoolmark.jobs import views
from schoolmark.jobs.run import Run
from schoolmark.operators.reshape import empty_frame, table_sizes
from schoolmark.plans.anomalies import FACT_ANOMALY_SCHEMA
from schoolmark.plans.star import (
    FACT_ANOMALY,
    RATED_TABLES,
    SHEET_TABLES,
    LoadingStar,
    ScoredStar,
    StoredStar,
)
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import run_concurrently
from schoolmark.sources.file_layouts import Buckets
from schoolmark.sources.inputs import SHEET_NAMES, Sheets
from schoolmark.sources.warehouse import Warehouse, WarehouseError
from schoolmark.views import RULE_VIEWS, analyst_views, export_views

AUDITED_TABLES = (
    "dim_district",
    "dim_school",
    "fact_performance",
    "fact_subgroup",
    "fact_ratings_over_time",
)

# These tables have few rows per school, so they are bucketed identically and join without a shuffle.
# The rating history is excluded because it can have any number of rows per code.
BUCKETED_TABLES = (
    "dim_school",
    "fact_performance",
    "fact_performance_repaired",
    "fact_subgroup",
)
DETAIL_ROWS_PER_BUCKET = 1 << 21


def load_star(
    sheets: Sheets,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    run: Run | None = None,
) -> StoredStar:
    """Overwrite the seven tables and save the view definitions. The anomaly table is left empty for the analysis job.

    All sheets are opened before anything is written, so a missing column leaves the warehouse unchanged. The load
    is marked finished only after each table's row count is verified against the number of rows written.
    """
    run = run or Run()
    star = LoadingStar(sheets, rules)
    table_names = (*SHEET_TABLES, *RATED_TABLES)
    run_concurrently(warehouse.spark, partial(getattr, sheets), SHEET_NAMES)
    buckets = Buckets.sized_for(
        "school_code", sheets.detail.count(), DETAIL_ROWS_PER_BUCKET
    )

    warehouse.set_status("ingest", finished=False)
    outputs = {name: partial(getattr, star, name) for name in table_names}
    run.write(warehouse.tables, outputs, **dict.fromkeys(BUCKETED_TABLES, buckets))
    if not run.has_written(warehouse.tables, FACT_ANOMALY):
        warehouse.tables.replace(
            FACT_ANOMALY, empty_frame(warehouse.spark, FACT_ANOMALY_SCHEMA)
        )
    run_concurrently(warehouse.spark, warehouse.tables.verify, table_names)
    views.keep_definitions(warehouse, [*table_names, FACT_ANOMALY], rules)
    warehouse.set_status(
        "ingest",
        finished=True,
        tables=[*table_names, FACT_ANOMALY],
        rules=serialize_ingest_rules(rules),
    )
    return open_star(warehouse, rules)


def open_star(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> StoredStar:
    """Open the stored star schema. The ingest and any reissue must have finished with the same rules."""
    return _open_ingested_star(warehouse, warehouse.finished_load(), rules)


def open_scored_star(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> ScoredStar:
    """Open the stored star schema with its anomalies, whether or not the analysis job has persisted them."""
    return ScoredStar(warehouse.tables, open_star(warehouse, rules).names, rules)


@contextmanager
def open_for_reissue(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> Iterator[StoredStar]:
    """Open the star schema for a multi-table update. Readers are rejected until a reissue block exits successfully."""
    status = warehouse.finished_load(allow_reissue=True)
    star = _open_ingested_star(warehouse, status, rules)
    warehouse.set_status("ingest", **status | {"under_reissue": True})
    yield star
    warehouse.set_status("ingest", **status | {"under_reissue": False})


def _open_ingested_star(warehouse: Warehouse, status: dict, rules: Rules) -> StoredStar:
    if not set(RATED_TABLES) <= set(status["tables"]):
        raise WarehouseError(
            f"{warehouse.folder} was loaded by an earlier version of this library; ingest it again"
        )
    if status["rules"] != serialize_ingest_rules(rules):
        raise WarehouseError(f"{warehouse.folder} was loaded with {status['rules']}")
    return StoredStar(warehouse.tables, status["tables"], rules)


def ingest(
    sheets: Sheets, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the star schema, publish it with the export views, and return the stored tables' row counts."""
    star = load_star(sheets, warehouse, rules)
    views.publish(warehouse, star.names, export_views(rules))
    return table_sizes(
        {name: getattr(star, name) for name in AUDITED_TABLES}, "table_name"
    ).drop("column_count")


def publish_rule_views(
    sheets: Sheets, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the star schema, publish it with the analyst views, and return the sizes of the six rule views."""
    views.publish(
        warehouse, load_star(sheets, warehouse, rules).names, analyst_views(rules)
    )
    return table_sizes(
        {name: warehouse.spark.sql(f"SELECT * FROM {name}") for name in RULE_VIEWS},
        "view_name",
    )


def serialize_ingest_rules(rules: Rules) -> str:
    """Serialize the rules that affect the stored tables. All other rules apply only at read time."""
    fields = (
        "year",
        "first_rated_year",
        "first_scored_year",
        "min_group_size",
        "repair",
    )
    return ", ".join(f"{field}={getattr(rules, field)}" for field in fields)
