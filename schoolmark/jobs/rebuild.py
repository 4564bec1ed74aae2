"""Run ingest and analysis as a single resumable job."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs import views
from schoolmark.jobs.analysis import analyze
from schoolmark.jobs.ingest import load_star
from schoolmark.jobs.run import Run
from schoolmark.plans.star import STAR_TABLES
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.files import fingerprint
from schoolmark.sources.inputs import InputFolder
from schoolmark.sources.warehouse import Warehouse
from schoolmark.views import export_views


def rebuild(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules = DEFAULT_RULES,
    max_outputs: int | None = None,
) -> DataFrame:
    """Rebuild all tables and exports in `target` from the sheets in `source`, and return their row counts.

    If the last rebuild was interrupted and neither the input files nor the rules have changed, its
    completed outputs are skipped. Otherwise everything is rewritten. The job raises `RunPaused` after
    writing `max_outputs` outputs, so a long rebuild can span several maintenance windows.
    """
    inputs = InputFolder(spark, source, rules)
    warehouse = Warehouse(spark, target)
    sheet_paths = [inputs.path(name) for name in layouts.sheet_layouts(rules)]
    task_key = f"{fingerprint(spark, sheet_paths)} {rules}"

    last_status = warehouse.status("rebuild")
    run = Run(
        (
            last_status["run_id"]
            if last_status.get("unfinished_task") == task_key
            else uuid.uuid4().hex
        ),
        max_outputs,
    )
    warehouse.set_status("rebuild", run_id=run.id, unfinished_task=task_key)
    views.publish(
        warehouse, load_star(inputs, warehouse, rules, run).names, export_views(rules)
    )
    export_counts = analyze(warehouse, rules, run)
    warehouse.set_status("rebuild", run_id=run.id)

    table_counts = warehouse.tables.sizes(STAR_TABLES, "output_name")
    return table_counts.select(
        F.lit("table").alias("output_kind"), "output_name", "row_count"
    ).union(export_counts.select(F.lit("export"), "export_name", "row_count"))
