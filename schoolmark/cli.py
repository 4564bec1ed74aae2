"""Run the accountability jobs from the command line."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from schoolmark.jobs import analysis, feeds, ingest, lineage, routing, views
from schoolmark.jobs.audit import validate_warehouse
from schoolmark.jobs.csv_intake import load_export
from schoolmark.jobs.dashboard import publish_dashboard
from schoolmark.jobs.intake import stage_workbooks
from schoolmark.jobs.lookup import look_up, store_lookup
from schoolmark.jobs.rebuild import rebuild
from schoolmark.jobs.reconciliation import reconcile
from schoolmark.jobs.refresh import refresh_inbox
from schoolmark.jobs.reissue import apply_reissue, compare_loads
from schoolmark.jobs.run import RunPaused
from schoolmark.jobs.yearly_facts import build_yearly_facts
from schoolmark.operators.cleaning import MissingColumnError
from schoolmark.queries.catalog import all_queries
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import build_session
from schoolmark.sources import layouts
from schoolmark.sources.csv_files import write_csv
from schoolmark.sources.inputs import InputFolder, ReissueFolder
from schoolmark.sources.warehouse import Warehouse, WarehouseError
from schoolmark.sources.workbook_source import BY_NAME, ORDERS
from schoolmark.sources.workbooks import Inbox
from schoolmark.streaming.history import AchievementChangeStream, TierDistributionStream
from schoolmark.streaming.indicators import (
    DistrictTotalsStream,
    EquityAlertStream,
    PerformanceStream,
)
from schoolmark.streaming.intake import InboxIntakeStream, WorkbookIntakeStream

STREAMS = {
    "workbook-intake": WorkbookIntakeStream,
    "inbox-intake": InboxIntakeStream,
    "performance": PerformanceStream,
    "district-totals": DistrictTotalsStream,
    "equity-alerts": EquityAlertStream,
    "tier-distribution": TierDistributionStream,
    "achievement-changes": AchievementChangeStream,
}

_LOCATIONS = {
    "source": "folder with the raw inputs as <name>.parquet",
    "inbox": "folder in which files arrive",
    "export": "file or folder of CSV files with a header each",
    "target": "folder that holds the job's tables and exports",
    "warehouse": "target folder of an earlier ingest, which is only read",
    "before": "warehouse with the earlier load",
    "after": "warehouse with the later load",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to a new folder."""
    options = _parser().parse_args(argv)
    spark = build_session(dict(setting.partition("=")[::2] for setting in options.conf))
    try:
        result = options.run(
            spark, options, Rules(year=options.year, repair=options.repair)
        )
    except (MissingColumnError, WarehouseError, RunPaused) as error:
        raise SystemExit(f"schoolmark: {error}") from error

    if options.output is None:
        result.show(options.show, truncate=60)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)


def _ingest(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Load the raw sheets, from Parquet or from XLSX workbooks, into the star schema."""
    warehouse = Warehouse(spark, options.target)
    if options.workbooks:
        sheets = stage_workbooks(Inbox(spark, options.source), warehouse, rules)
    else:
        sheets = InputFolder(spark, options.source, rules)
    return ingest.ingest(sheets, warehouse, rules)


def _load_inbox(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Load a folder of workbooks, record row-level lineage, and show a per-file summary."""
    return lineage.load_inbox(
        spark, options.inbox, options.target, rules, options.order
    )


def _refresh_inbox(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Run load-inbox incrementally, parsing only workbooks added or modified since the last refresh."""
    return refresh_inbox(spark, options.inbox, options.target, rules, options.order)


def _trace(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Show the source file, sheet and row for each row of a table loaded by load-inbox."""
    return lineage.trace(Warehouse(spark, options.target), options.table).where(
        options.where
    )


def _reconcile(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Reconcile the stored star schema with its raw sheets, and fail if rows are missing."""
    return reconcile(
        InputFolder(spark, options.source, rules),
        Warehouse(spark, options.target),
        rules,
    )


def _audit(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Validate every stored dataset against its recorded row count, and fail if any is corrupt."""
    return validate_warehouse(Warehouse(spark, options.warehouse), options.values)


def _load_csv(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Load the valid records of a CSV export, quarantine the malformed ones, and count records by status."""
    records = load_export(
        options.export, options.schema, Warehouse(spark, options.target), options.name
    )
    return records.groupBy("record_status").count()


def _store_lookup(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Write every school's yearly records, sorted for lookups."""
    return store_lookup(Warehouse(spark, options.target), rules)


def _lookup(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Show the yearly ratings, results and anomaly flags for the given districts or schools."""
    return look_up(spark, options.target, options.districts, options.schools)


def _analyze(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Score anomalies on the stored star schema and write the nine CSV exports."""
    return analysis.analyze(Warehouse(spark, options.target), rules)


def _charts(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Export the tables behind the trend, anomaly and equity charts."""
    return analysis.export_charts(Warehouse(spark, options.target), rules)


def _rebuild(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Run ingest and analyze as one job, resuming any interrupted run."""
    return rebuild(spark, options.source, options.target, rules, options.max_outputs)


def _reissue(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Merge a reissued detail sheet into the stored star schema."""
    return apply_reissue(
        ReissueFolder(spark, options.source, rules),
        Warehouse(spark, options.target),
        rules,
    )


def _errata(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """List the published school metrics that differ between two stored loads."""
    return compare_loads(spark, options.before, options.after, rules)


def _dashboard(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Publish the dashboard's three page tables from a stored star schema."""
    return publish_dashboard(
        spark, options.warehouse, options.target, options.years, rules
    )


def _quarantine(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Quarantine raw rows with a missing school or district code."""
    return routing.quarantine_rejects(
        InputFolder(spark, options.source, rules), Warehouse(spark, options.target)
    )


def _split(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Route the indicator sheets' rows to school and district outputs."""
    return routing.split_by_level(
        InputFolder(spark, options.source, rules), Warehouse(spark, options.target)
    )


def _load_feeds(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Load the directory tables and yearly feeds, enforcing their constraints."""
    return feeds.load_feeds(
        InputFolder(spark, options.source, rules), Warehouse(spark, options.target)
    )


def _yearly_facts(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Build the yearly school, district, student group and anomaly fact tables from the loaded feeds."""
    ratings = InputFolder(spark, options.source, rules).district_ratings
    return build_yearly_facts(ratings, Warehouse(spark, options.target), rules)


def _school_years(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Load the yearly feed as originally reported, or overwrite one year with its corrected rows."""
    feed = InputFolder(spark, options.source, rules).table(layouts.SCHOOL_INDICATORS)
    warehouse = Warehouse(spark, options.target)
    if options.refresh is None:
        return feeds.store_school_years(feed, warehouse)
    return feeds.refresh_year(feed, warehouse, options.refresh)


def _sql(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Query the stored tables and their views in Spark SQL, with the cleaning and tier rules as functions."""
    views.attach(spark, options.target)
    return spark.sql(options.statement)


def _stream(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Run a streaming job over an inbox of Parquet files (XLSX files for inbox-intake)."""
    job = STREAMS[options.name](spark, options.inbox, options.target, rules)
    job.start(options.interval, options.files_per_batch).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: Namespace, rules: Rules) -> DataFrame:
    """Run a named query on the raw inputs, or on a warehouse if the query uses the star schema."""
    return all_queries()[options.name](spark, options.source, rules)


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--year", type=int, default=DEFAULT_RULES.year, help="the reporting year"
    )
    common.add_argument(
        "--repair", action="store_true", help="repair the known defects of the load"
    )
    common.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="format of the output",
    )
    common.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to show"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="schoolmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., DataFrame], *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        return subparser

    ingest_cmd = add_command("ingest", _ingest, "source", "target")
    ingest_cmd.add_argument(
        "--workbooks", action="store_true", help="the source holds XLSX files"
    )
    for name, handler in {
        "load-inbox": _load_inbox,
        "refresh-inbox": _refresh_inbox,
    }.items():
        inbox_cmd = add_command(name, handler, "inbox", "target")
        inbox_cmd.add_argument(
            "--order",
            choices=ORDERS,
            default=BY_NAME,
            help="what makes a file later than another",
        )
    trace_cmd = add_command("trace", _trace, "target")
    trace_cmd.add_argument("table", choices=lineage.LINEAGE_COUNT_COLUMNS)
    trace_cmd.add_argument(
        "--where", default="true", help="a SQL condition on the table's key"
    )
    add_command("reconcile", _reconcile, "source", "target")
    audit_cmd = add_command("audit", _audit, "warehouse")
    audit_cmd.add_argument(
        "--values",
        action="store_true",
        help="also read all Parquet values and compare checksums",
    )
    csv_cmd = add_command("load-csv", _load_csv, "export", "target")
    csv_cmd.add_argument("name", help="the table to replace")
    csv_cmd.add_argument(
        "--schema",
        required=True,
        help="the export's columns, as in 'code string, score int'",
    )
    add_command("store-lookup", _store_lookup, "target")
    lookup_group = add_command(
        "lookup", _lookup, "target"
    ).add_mutually_exclusive_group(required=True)
    for flag in ("--districts", "--schools"):
        lookup_group.add_argument(flag, nargs="+", metavar="CODE")
    add_command("analyze", _analyze, "target")
    add_command("charts", _charts, "target")
    rebuild_cmd = add_command("rebuild", _rebuild, "source", "target")
    rebuild_cmd.add_argument(
        "--max-outputs", type=int, help="pause after writing this many outputs"
    )
    add_command("reissue", _reissue, "source", "target")
    add_command("errata", _errata, "before", "after")
    dashboard_cmd = add_command("dashboard", _dashboard, "warehouse", "target")
    dashboard_cmd.add_argument(
        "--years", type=int, nargs="+", help="the years to replace, by default all"
    )
    add_command("quarantine", _quarantine, "source", "target")
    add_command("split", _split, "source", "target")
    add_command("load-feeds", _load_feeds, "source", "target")
    add_command("yearly-facts", _yearly_facts, "source", "target")
    school_years_cmd = add_command("school-years", _school_years, "source", "target")
    school_years_cmd.add_argument(
        "--refresh", type=int, metavar="YEAR", help="the year to replace"
    )
    add_command("sql", _sql, "target").add_argument("statement")
    stream_cmd = add_command("stream", _stream, "inbox", "target")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--interval", help="keep running, with a batch every, say, '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch reads"
    )
    names = sorted(all_queries())
    add_command("query", _query, "source").add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    return parser
