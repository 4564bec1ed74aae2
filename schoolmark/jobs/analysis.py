"""The yearly analysis: score anomalies, write them back, and export the dashboard's tables as CSV."""

from functools import partial

from pyspark.sql import DataFrame

from schoolmark.jobs import views
from schoolmark.jobs.ingest import open_star
from schoolmark.jobs.run import Run
from schoolmark.operators.filters import filter_year
from schoolmark.plans import anomalies, equity, reports, trends
from schoolmark.plans.star import FACT_ANOMALY, StoredStar, scored_changes
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage, persisted
from schoolmark.sources.warehouse import Warehouse

# Maps each report to the export name the dashboard expects.
_EXPORT_NAMES = {
    "tier_distribution": "trend_rating_distribution",
    "equity_analysis": "equity_gaps",
    "school_report": "schools_{year}",
    "district_report": "districts_{year}",
    "ratings_report": "ratings_over_time",
    "anomaly_report": "anomaly_flags",
    "equity_report": "equity_gaps_export",
    "quality_report": "data_quality",
    "summary_stats": "summary_stats",
}
SUMMARY_HEADER = ("Metric", "Value")


def export_names(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return the export name for each report."""
    return {
        report: name.format(year=rules.year) for report, name in _EXPORT_NAMES.items()
    }


def score_anomalies(
    star: StoredStar, warehouse: Warehouse, run: Run | None = None
) -> None:
    """Score the changes in the star schema's history and overwrite the anomaly fact table."""
    (run or Run()).write(
        warehouse.tables, {FACT_ANOMALY: partial(scored_changes, star)}
    )
    views.publish(warehouse, [FACT_ANOMALY])


def analyze(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES, run: Run | None = None
) -> DataFrame:
    """Overwrite the anomaly table and the nine exports, then read the exports back and return their sizes."""
    run = run or Run()
    star = open_star(warehouse, rules)
    names = export_names(rules)
    score_anomalies(star, warehouse, run)

    anomalies_df = reports.anomaly_report(star)
    with persisted(reports.school_report(star)) as schools, persisted(
        reports.equity_report(star)
    ) as gaps:
        outputs = {
            "school_report": schools,
            "equity_report": gaps,
            "tier_distribution": partial(
                trends.tier_distribution, star.school_history, rules
            ),
            "district_report": partial(reports.district_report, star),
            "ratings_report": partial(reports.ratings_report, star),
            "anomaly_report": anomalies_df,
            "quality_report": partial(reports.quality_report, star),
            "equity_analysis": partial(reports.equity_analysis, gaps),
            "summary_stats": lambda: reports.summary_stats(
                schools, anomalies_df, gaps, rules
            ).toDF(*SUMMARY_HEADER),
        }
        run.write(
            warehouse.exports,
            {names[report]: output for report, output in outputs.items()},
        )
    return warehouse.exports.sizes(names.values(), "export_name")


def export_charts(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export the tables behind the trend, anomaly and equity charts, and return their sizes."""
    star = open_star(warehouse, rules)
    changes = cut_lineage(
        filter_year(anomalies.score_changes(star.school_history, rules), rules.year)
    )
    gaps = equity.school_gaps(star)
    charts = {
        "chart_tier_share": trends.tier_share(star.school_history, rules),
        "chart_concern_trend": trends.concern_trend(star.school_history, rules),
        "chart_anomaly_points": partial(anomalies.anomaly_points, changes, rules),
        "chart_change_histogram": partial(anomalies.change_histogram, changes, rules),
        "chart_sigma_band": anomalies.sigma_band(changes, rules),
        "chart_subgroup_means": equity.subgroup_means(gaps, rules),
        "chart_gap_points": equity.gap_points(gaps, rules.gap_groups[0]),
    }
    Run().write(warehouse.exports, charts)
    return warehouse.exports.sizes(charts, "export_name")
