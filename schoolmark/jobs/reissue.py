"""Apply a reissued detail sheet to a stored star schema, without rebuilding it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs import views
from schoolmark.jobs.ingest import open_star, open_for_reissue
from schoolmark.jobs.merge import ACTION_COLUMN, insert_ignore, upsert
from schoolmark.operators.reshape import union_all
from schoolmark.plans.errata import errata
from schoolmark.plans.facts import PERFORMANCE_KEY, SUBGROUP_KEY
from schoolmark.plans.star import STAR_TABLES, LoadingStar
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import run_concurrently
from schoolmark.sources.inputs import Sheets
from schoolmark.sources.warehouse import Warehouse

# Each table's merge strategy matches how it deduplicates rows within a sheet (keep first or keep last).
_MERGE_STRATEGIES = {
    "dim_district": (insert_ignore, ["district_code"]),
    "dim_school": (insert_ignore, ["school_code"]),
    "fact_subgroup": (insert_ignore, SUBGROUP_KEY),
    "fact_performance": (upsert, PERFORMANCE_KEY),
    "fact_performance_repaired": (upsert, PERFORMANCE_KEY),
}


def apply_reissue(
    sheets: Sheets, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the reissued detail sheet in `sheets` into every stored table derived from it.

    Returns row counts by star table and merge action. Rerun the analysis to refresh the exports. If the job is
    interrupted, the tables are left inconsistent and other jobs cannot read them until it is rerun.
    It succeeds only if each table's row count matches the total expected from the load and all later merges.
    """
    reissued_star = LoadingStar(sheets, rules)
    batches = {name: getattr(reissued_star, name) for name in _MERGE_STRATEGIES}

    def merge_table(name: str) -> DataFrame:
        merge_fn, keys = _MERGE_STRATEGIES[name]
        return merge_fn(warehouse.tables, name, batches[name], keys).select(
            F.lit(name).alias("table_name"), ACTION_COLUMN
        )

    with open_for_reissue(warehouse, rules) as stored_star:
        merged = dict(
            zip(
                batches,
                run_concurrently(warehouse.spark, merge_table, batches),
                strict=True,
            )
        )
        run_concurrently(warehouse.spark, warehouse.tables.verify, batches)
    views.publish(warehouse, stored_star.names)
    actions = union_all(merged[name] for name in merged if name in STAR_TABLES)
    return actions.groupBy("table_name", ACTION_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def compare_loads(
    spark: SparkSession, before: str, after: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the differences (errata) between the star tables of two warehouses, without modifying either."""
    return errata(
        *(open_star(Warehouse(spark, folder), rules) for folder in (before, after))
    )
