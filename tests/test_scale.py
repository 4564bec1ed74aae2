"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from schoolmark.jobs.analysis import analyze
from schoolmark.jobs.ingest import load_star
from schoolmark.operators.cleaning import (
    clean_count,
    clean_number,
    clean_percent,
    rescale_fraction,
)
from schoolmark.operators.dedup import keep_first
from schoolmark.operators.joins import salted_left_join, lookup
from schoolmark.operators.ordered import with_row_numbers
from schoolmark.plans.trends import school_trend
from schoolmark.queries import (
    anomalies,
    dashboard,
    equity,
    feeds,
    reports,
    scorecards,
    star,
    trends,
    workbooks,
)
from schoolmark.session import new_scratch_path, get_checkpoint_dir
from tests.helpers import (
    NO_BROADCASTS,
    NO_COALESCING,
    assert_same_rows,
    create_df,
    max_partition_share,
    rows_of,
)

DIGITS = "0123456789"


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    scans = [
        line
        for line in plan_of(equity.gap_counts(spark, small)).splitlines()
        if "FileScan" in line
    ]
    score_scan = next(scan for scan in scans if "pct_pts_earn" in scan)

    assert "EqualTo(indicator,ACH)" in score_scan and "In(subcategory" in score_scan
    assert not re.search("sch_name|ach_mean_ss|rating_final|pwr_rate", "".join(scans))


def test_fact_performance_shuffles_each_sheet_once(spark, small, plan_of, configure):
    configure(NO_BROADCASTS)
    plan = plan_of(star.fact_performance(spark, small))

    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (equity.gap_counts, 1),
        (reports.summary_stats, 2),
        (dashboard.anomaly_equity_watchlist, 2),
    ],
)
def test_queries_without_name_columns_skip_dimension_scans(
    spark, small, plan_of, monkeypatch, query, scans
):
    monkeypatch.setattr(reports, "_exported", lambda report, df, *_: df)

    assert plan_of(query(spark, small)).count("indicator_detail.parquet") == scans


def test_scorecard_scans_ratings_once(spark, small, plan_of, configure):
    configure(NO_BROADCASTS)
    scorecard_df = scorecards.school_performance(spark, small)
    scorecard_df.collect()

    final_plan, _ = plan_of(scorecard_df).split("== Initial Plan ==")

    assert final_plan.count("school_ratings_wide.parquet") == 1


def test_constraint_audit_avoids_redundant_scans(spark, small, plan_of):
    assert plan_of(feeds.constraint_audit(spark, small)).count("FileScan") == 12


def test_packed_keep_first_preserves_nulls(spark):
    rows = [
        (2, "a", "late", 1.0),
        (1, "a", None, None),
        (4, None, "late", 2.0),
        (3, None, "first", None),
    ]
    df = create_df(
        spark, "row_order bigint, key string, name string, score double", rows * 2
    )

    assert rows_of(keep_first(df, ["key"], packed=True)) == [rows[1], rows[3]]


@pytest.mark.parametrize(
    ("clean", "cell", "value"),
    [
        (clean_number, "text", 0.5),
        (clean_count, "text", 0),
        (clean_percent, "struct(text, 'text' AS kind)", 50),
        (rescale_fraction, "struct(text, 'float' AS kind)", 50),
    ],
)
def test_cleaning_evaluates_regex_once_per_cell(spark, plan_of, clean, cell, value):
    raw_df = create_df(spark, "text string", [(" 0.5\n",), ("1e999",), ("-",), (None,)])
    cleaned_df = clean(raw_df.selectExpr(f"{cell} AS cell").localCheckpoint(), ["cell"])

    assert plan_of(cleaned_df).count("[eE]") == 1
    assert rows_of(cleaned_df) == [(None,), (None,), (None,), (value,)]


@pytest.mark.parametrize(
    "query",
    [scorecards.school_performance, scorecards.district_summary, equity.equity_gaps],
)
def test_scorecards_avoid_windows_nested_loop_joins_and_python_udfs(
    spark, small, plan_of, query
):
    assert not re.search(
        "Window|NestedLoop|Cartesian|Python|Arrow", plan_of(query(spark, small))
    )


def test_anomaly_scoring_does_not_shuffle_by_year(spark, small, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        anomalies.anomaly_scores(spark, small)
    )


def test_workbook_cells_are_never_shuffled(spark, small, plan_of):
    downstream_plan, _ = plan_of(workbooks.workbook_scan(spark, small)).split(
        "MapInArrow"
    )

    assert "Exchange" not in downstream_plan


def test_lookup_against_aggregated_table_uses_aqe_skew_join(spark, plan_of, configure):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": 64,
    }
    configure(NO_BROADCASTS | skew_conf)
    skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000)
    schools_df = spark.range(200_000, numPartitions=16).withColumn(
        "district", skewed_key
    )

    joined_df = lookup(
        schools_df, schools_df.groupBy("district").count(), ["district"]
    ).agg(F.sum("id"), F.max("count"))
    joined_df.collect()

    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_high_fanout_key_across_partitions(spark, configure):
    configure(NO_BROADCASTS | NO_COALESCING)
    schools_df = spark.range(3).toDF("school")
    ratings_df = spark.range(30_001).select(
        F.least("id", F.lit(1)).alias("school"), "id", F.col("id").alias("score")
    )

    joined_df = salted_left_join(schools_df, ratings_df, ["school"], spread_by="id")

    assert_same_rows(
        joined_df, schools_df.join(ratings_df.drop("id"), "school", "left")
    )
    assert max_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("pattern", "digits"),
    [("%08d", DIGITS), ("801%05d", DIGITS), ("north-%05d", "abcdefghij")],
)
def test_school_trend_distributes_skewed_school_code_across_partitions(
    spark, configure, pattern, digits
):
    configure(NO_COALESCING)
    history_df = spark.range(60_000).select(
        F.lit("0000").alias("school_code"),
        F.translate(F.format_string(pattern, "id"), DIGITS, digits).alias(
            "district_code"
        ),
        F.lit(2024).alias("academic_year"),
        F.lit("name").alias("entity_name"),
        F.lit("rating").alias("final_rating"),
        F.col("id").cast("double").alias("pct_pts_earned"),
    )

    trend_df = school_trend(history_df).where("yoy_pct_change = 1")

    assert trend_df.count() == 59_999
    assert max_partition_share(trend_df) < 0.2


def test_school_trend_uses_single_window_without_skew(spark, medium, plan_of):
    assert plan_of(trends.school_trend(spark, medium)).count("Window [") == 1


def test_ranking_distributes_large_group_across_partitions(spark, configure):
    configure(NO_COALESCING | {"spark.sql.shuffle.partitions": 32})

    ranked_df = with_row_numbers(
        spark.range(60_000).withColumn("district", F.lit(7)),
        ["district"],
        ["id"],
        "rank",
    )

    assert max_partition_share(ranked_df.where("rank = id + 1")) < 0.2


def test_workbook_scan_preserves_input_split_parallelism(spark, medium, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    n_splits = spark.read.parquet(
        f"{medium}/workbook_files.parquet"
    ).rdd.getNumPartitions()

    assert n_splits > 50
    assert workbooks.workbook_scan(spark, medium).rdd.getNumPartitions() >= n_splits


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
