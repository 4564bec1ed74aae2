"""Publish the tables behind the dashboard's three pages from a stored star schema."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.jobs.ingest import open_scored_star
from schoolmark.operators.filters import columns_equal
from schoolmark.plans import dashboard
from schoolmark.plans.reports import school_report
from schoolmark.plans.scorecards import DISTRICT_YEAR_KEY
from schoolmark.plans.star import Star
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import run_concurrently
from schoolmark.sources.warehouse import Warehouse

OVERVIEW, HIGH_RISK, WATCHLIST = PAGES = (
    "page_district_overview",
    "page_high_risk_schools",
    "page_watchlist",
)


def publish_dashboard(
    spark: SparkSession,
    source: str,
    target: str,
    years: Collection[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the partitions for `years` (default: all years in the history) in the page tables under `target`.

    The `source` warehouse is read-only; if it has not been analyzed, anomalies are scored on the fly. Other partitions
    are left unchanged. Returns a summary of the stored page tables with one row per year and district.
    """
    star = open_scored_star(Warehouse(spark, source), rules)
    tables = Warehouse(spark, target).tables
    if years is None:
        years = star.fact_ratings_over_time.agg(F.collect_set("academic_year")).first()[
            0
        ]
    page_builders = {
        OVERVIEW: partial(dashboard.district_overview, star),
        HIGH_RISK: partial(_get_high_risk_schools, star),
        WATCHLIST: partial(dashboard.yearly_watchlist, star),
    }

    def publish_page(name: str) -> None:
        page_df = page_builders[name]().where(F.col("academic_year").isin(list(years)))
        if tables.holds(name):
            tables.replace_partitions(name, page_df, emptied=years)
        else:
            tables.replace(name, page_df)

    run_concurrently(spark, publish_page, page_builders)
    return _build_summary(*map(tables.read, PAGES))


def _get_high_risk_schools(star: Star) -> DataFrame:
    """Return high-risk schools for the reporting year only, as the star schema's school facts cover no other year."""
    return dashboard.high_risk_schools(school_report(star)).withColumn(
        "academic_year", F.lit(star.rules.year)
    )


def _build_summary(
    overview: DataFrame, high_risk: DataFrame, watchlist: DataFrame
) -> DataFrame:
    keys = list(reversed(DISTRICT_YEAR_KEY))
    worst_school = F.max(F.when(columns_equal(risk_rank=1), F.col("school_code")))
    risk_stats = high_risk.groupBy(*keys).agg(
        F.count("*").alias("n_high_risk"), worst_school.alias("worst_school_code")
    )
    anomaly_counts = watchlist.groupBy(*keys).agg(
        F.count("*").alias("n_anomalies"),
        F.count_if(F.col("n_large_gaps") > 0).alias("n_anomalies_with_gap"),
    )
    return (
        overview.select(*keys, "n_schools", "avg_score")
        .join(risk_stats, keys, "full")
        .join(anomaly_counts, keys, "full")
        .fillna(0, ["n_schools", "n_high_risk", "n_anomalies", "n_anomalies_with_gap"])
    )
