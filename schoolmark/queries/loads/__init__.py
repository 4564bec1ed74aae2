"""Queries that run the batch jobs end to end."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from schoolmark.jobs import ingest, merge, routing
from schoolmark.jobs.analysis import analyze, export_charts, score_anomalies
from schoolmark.jobs.audit import validate_warehouse
from schoolmark.jobs.dashboard import publish_dashboard
from schoolmark.jobs.lookup import look_up, store_lookup
from schoolmark.jobs.rebuild import rebuild
from schoolmark.jobs.reconciliation import load_and_reconcile
from schoolmark.jobs.reissue import apply_reissue, compare_loads
from schoolmark.jobs.run import RunPaused
from schoolmark.plans import facts
from schoolmark.plans.star import STAR_TABLES, SheetStar
from schoolmark.queries.support import scratch_warehouse
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import run_concurrently, clone_session
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder, ReissueFolder
from schoolmark.sources.warehouse import Warehouse
from schoolmark.views import BRIEFING_VIEW


def ingest_star_schema(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the star schema and its views from the raw sheets, and return the stored row counts."""
    return ingest.ingest(
        InputFolder(spark, folder, rules), scratch_warehouse(spark), rules
    )


def analysis_run(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the yearly analysis on a stored star schema and return the row counts of its nine exports."""
    return analyze(_load_warehouse(spark, folder, rules), rules)


def publish_rule_views(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the six business-rule views for use in SQL and return their row counts."""
    return ingest.publish_rule_views(
        InputFolder(spark, folder, rules), scratch_warehouse(spark), rules
    )


def full_rebuild_restart(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a full rebuild that pauses halfway through ingestion, then resume it in a second run."""
    target_folder = scratch_warehouse(spark).folder
    with suppress(RunPaused):
        rebuild(spark, folder, target_folder, rules, max_outputs=len(STAR_TABLES) // 2)
    return rebuild(spark, folder, target_folder, rules)


def performance_upsert(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert a reissued detail sheet into the stored school fact table, replacing rows with matching keys."""
    store = scratch_warehouse(spark).tables
    store.replace(
        "fact_performance", SheetStar.open(spark, folder, rules).fact_performance
    )
    batch_df = SheetStar(ReissueFolder(spark, folder, rules), rules).fact_performance
    return merge.upsert(
        store, "fact_performance", batch_df, facts.PERFORMANCE_KEY
    ).select(
        *facts.PERFORMANCE_KEY,
        "district_code",
        "ach_pct_pts_earned",
        "ach_mean_ss",
        "ach_percentile",
        "ach_n_valid",
        "gro_median_sgp",
        "gro_n_valid",
        "pct_pts_earned_wtd",
        "n_size_flag",
        merge.ACTION_COLUMN,
    )


def subgroup_insert_ignore(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Insert new rows from a reissued detail sheet into the subgroup fact table, never overwriting existing rows."""
    inputs = InputFolder(spark, folder, rules)
    store = scratch_warehouse(spark).tables
    store.replace("fact_subgroup", facts.fact_subgroup(inputs.detail, rules))
    batch_df = facts.fact_subgroup(inputs.table(layouts.REISSUE), rules)
    return merge.insert_ignore(store, "fact_subgroup", batch_df, facts.SUBGROUP_KEY)


def split_by_level(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Route indicator sheet rows to school and district outputs, and reconcile the row counts."""
    return routing.split_by_level(
        InputFolder(spark, folder, rules), scratch_warehouse(spark)
    )


def ingest_rejects(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine and return the raw rows that cannot be matched to a school or district."""
    return routing.quarantine_rejects(
        InputFolder(spark, folder, rules), scratch_warehouse(spark)
    )


def chart_exports(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the chart datasets from a stored star schema and return their row counts."""
    return export_charts(_load_warehouse(spark, folder, rules), rules)


def reissue_load(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply a reissued detail sheet, including new schools, to a whole stored star schema and count the changes."""
    return apply_reissue(
        ReissueFolder(spark, folder, rules),
        _load_warehouse(spark, folder, rules),
        rules,
    )


def reissue_errata(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every published school value that the reissued detail sheet adds, removes or updates."""
    baseline_warehouse, updated_warehouse = run_concurrently(
        spark, lambda _: _load_warehouse(spark, folder, rules), ["before", "after"]
    )
    apply_reissue(ReissueFolder(spark, folder, rules), updated_warehouse, rules)
    return compare_loads(
        spark, baseline_warehouse.folder, updated_warehouse.folder, rules
    )


def dashboard_run(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the dashboard pages for all years from a stored star schema and summarize them by district."""
    warehouse = _load_warehouse(spark, folder, rules)
    score_anomalies(ingest.open_star(warehouse, rules), warehouse)
    return publish_dashboard(
        spark, warehouse.folder, scratch_warehouse(spark).folder, rules=rules
    )


def school_lookup(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write each school's yearly ratings, results and anomaly flags for the slicers, then look up all districts."""
    warehouse = _load_warehouse(spark, folder, rules)
    return look_up(
        spark,
        warehouse.folder,
        districts=store_lookup(warehouse, rules).select("district_code"),
    )


def load_reconciliation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the star schema and reconcile each table's input rows: out of scope, missing a code, duplicate or stored."""
    return load_and_reconcile(
        InputFolder(spark, folder, rules), scratch_warehouse(spark), rules
    )


def warehouse_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate warehouse rows and values after a load and a reissue, and return counts per star schema table."""
    warehouse = _load_warehouse(spark, folder, rules)
    apply_reissue(ReissueFolder(spark, folder, rules), warehouse, rules)
    audit_df = validate_warehouse(warehouse, values=True)
    return audit_df.where(audit_df.dataset.isin(*STAR_TABLES))


def _load_warehouse(spark: SparkSession, folder: str, rules: Rules) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    ingest.load_star(InputFolder(spark, folder, rules), warehouse, rules)
    return warehouse
