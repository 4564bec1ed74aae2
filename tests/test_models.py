"""Tests for approximate aggregates and ML models against exact results and holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from schoolmark.plans import feeds
from schoolmark.plans.models import (
    concern_risk,
    district_peer_groups,
    rating_cut_points,
)
from schoolmark.plans.quality import coverage_counts
from schoolmark.queries import anomalies, models, quality
from schoolmark.queries.support import sql_definition
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder
from tests.helpers import (
    assert_same_rows,
    reference_sigma_clip,
    connect_duckdb,
    create_df,
    rows_of,
    sheet,
)
from tests.hostile import write_adversarial_inputs

FRACTION_COLUMNS = list(layouts.DEMOGRAPHICS)


@pytest.fixture(scope="module", params=["sample", "hostile"])
def folder(request, medium, tmp_path_factory):
    return (
        medium
        if request.param == "sample"
        else write_adversarial_inputs(tmp_path_factory.mktemp("hostile"), seed=2)
    )


def query_reference_df(input_dir, query_name):
    return connect_duckdb(input_dir).execute(sql_definition(query_name)).df()


def districts_with_valid_demographics(input_dir):
    districts = query_reference_df(input_dir, "fact_district_performance")
    return districts[
        districts[FRACTION_COLUMNS]
        .apply(lambda column: column.between(0, 1))
        .all(axis=1)
    ]


def area_under_roc(scores, labels):
    n_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    changes = (
        query_reference_df(folder, "anomaly_scores")
        .groupby("academic_year")
        .yoy_pct_change
    )
    quantiles = rows_of(anomalies.approx_change_quantiles(spark, folder))

    assert [row[:2] for row in quantiles] == [
        (year, pct) for year, _ in changes for pct in (5, 25, 50, 75, 95)
    ]
    for year, pct, n, value in quantiles:
        values = changes.get_group(year).to_numpy()
        assert n == len(values) and value in values
        assert (values < value).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_coverage_counts_are_within_tolerance(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    counts = connect_duckdb(input_dir).execute("""
        SELECT indicator, subcategory, count(*), count(DISTINCT sch_number), count(DISTINCT dist_number)
        FROM indicator_detail
        WHERE sch_number <> 'ALL' AND indicator IS NOT NULL AND subcategory IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """)

    for estimate, exact in zip(
        rows_of(quality.approx_coverage_counts(spark, input_dir)),
        counts.fetchall(),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.02)


def test_coverage_counts_empty_codes_but_not_nulls(spark):
    rows = [
        {"sch_number": code, "indicator": "ach", "subcategory": ""}
        for code in ("", "1", "01", "1", "ALL", None)
    ]

    assert rows_of(coverage_counts(sheet(spark, layouts.DETAIL, rows))) == [
        ("ach", "", 4, 3, 0)
    ]


def test_clipped_anomaly_scores_match_reference(spark, folder):
    expected = [
        (row.school_code, row.district_code, year, row.yoy_pct_change, row.is_anomaly)
        + (clip_iteration, z, int(round(abs(z or 0), 9) >= 2))
        for year, scores in query_reference_df(folder, "anomaly_scores").groupby(
            "academic_year"
        )
        for row, (clip_iteration, z) in zip(
            scores.itertuples(),
            reference_sigma_clip(list(scores.yoy_pct_change)),
            strict=True,
        )
    ]

    assert_same_rows(anomalies.clipped_anomaly_scores(spark, folder), expected)


def test_cut_points_minimize_misclassifications(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(4)
    ranks = rng.integers(1, 5, 300)
    scores = (ranks * 10 + rng.integers(-12, 13, 300)).astype(float)
    tiers = ["Turnaround", "Priority Improvement", "Improvement", "Performance"]
    rows = [
        (2024, tiers[rank - 1], score)
        for rank, score in zip(ranks, scores, strict=True)
    ]
    rows += [(2024, "Closed", 1.0), (2024, "Performance", None)]
    expected = []
    for upper_rank in (2, 3, 4):
        n_errors, cutoff = min(
            (((scores >= cutoff) != (ranks >= upper_rank)).sum(), cutoff)
            for cutoff in scores
        )
        expected.append((2024, upper_rank, cutoff, 300, n_errors))

    history_df = create_df(
        spark, "academic_year int, final_rating string, pct_pts_earned double", rows
    )

    assert rows_of(rating_cut_points(history_df)) == expected


def test_expected_scores_match_least_squares_fit(spark, folder):
    districts = districts_with_valid_demographics(folder).query(
        "0 <= pct_pts_earned_wtd <= 100"
    )
    design_matrix = np.column_stack(
        [np.ones(len(districts)), districts[FRACTION_COLUMNS]]
    )
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, districts.pct_pts_earned_wtd)[0]
    )

    expected = zip(
        districts.district_code, districts.pct_pts_earned_wtd, fitted, strict=True
    )

    assert_same_rows(models.expected_district_score(spark, folder), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_have_low_within_cluster_variance(spark, data_root, scale):
    input_dir = str(data_root / scale)
    clusters = pd.DataFrame(
        row.asDict() for row in models.district_peer_groups(spark, input_dir).collect()
    )
    districts = districts_with_valid_demographics(input_dir).merge(
        clusters, on="district_code", how="outer", validate="1:1"
    )
    features = (
        districts[FRACTION_COLUMNS] - districts[FRACTION_COLUMNS].mean()
    ) / districts[FRACTION_COLUMNS].std(ddof=0)
    centroids = features.groupby(districts.peer_group).mean()
    nearest_cluster = (
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == list(range(1, 9))
    assert (nearest_cluster == districts.peer_group).mean() >= 0.97
    assert compute_inertia(districts.peer_group) < compute_inertia(
        pd.qcut(features.pct_frl.rank(method="first"), 8, labels=False)
    )
    scores = districts.groupby("peer_group").pct_pts_earned_wtd
    assert list(districts.peer_count) == list(scores.transform("size"))
    assert list(districts.peer_mean_score) == pytest.approx(
        list(scores.transform("mean"))
    )


def test_peer_groups_with_fewer_districts_than_clusters(spark):
    schema = "district_code string, pct_pts_earned_wtd double, " + ", ".join(
        f"{name} double" for name in FRACTION_COLUMNS
    )
    rows = [
        ("a", 10, 0.9, 0, 0, 0),
        ("b", None, 0.9, 0, 0, 0),
        ("c", None, 0.1, 0, 0, 0),
        ("d", 5, 1.1, 0, 0, 0),
    ]

    assert rows_of(district_peer_groups(create_df(spark, schema, rows))) == [
        ("a", 10, 2, 2, 10),
        ("b", None, 2, 2, 10),
        ("c", None, 1, 1, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_outperforms_achievement_baseline_on_holdout_year(
    spark, data_root, scale
):
    input_dir = str(data_root / scale)
    predictions = pd.DataFrame(
        row.asDict() for row in models.concern_risk_model(spark, input_dir).collect()
    )
    prior_year = query_reference_df(input_dir, "school_years").query(
        "academic_year == 2023"
    )
    holdout = predictions.merge(prior_year, on="school_code").dropna(
        subset=["actual_concern", "achievement_pts"]
    )

    assert sorted(predictions.school_code) == sorted(prior_year.school_code)
    assert predictions.risk.between(0, 1).all()
    baseline_auc = area_under_roc(-holdout.achievement_pts, holdout.actual_concern)
    assert area_under_roc(holdout.risk, holdout.actual_concern) > baseline_auc
    assert holdout.risk.mean() == pytest.approx(holdout.actual_concern.mean(), abs=0.03)


def test_risk_scoring_works_after_table_write_in_same_session(spark, small, warehouse):
    warehouse.tables.replace("anything", spark.range(1))

    assert all(
        0 < risk < 1
        for (risk,) in rows_of(models.concern_risk_model(spark, small), "risk")
    )


def test_reporting_year_does_not_leak_into_risk_model(spark, small):
    feed_df = InputFolder(spark, small).table(layouts.SCHOOL_INDICATORS)
    tier = F.when(F.col("academic_year") > 2023, "Turnaround").otherwise(
        F.col("performance_tier")
    )

    risk_dfs = [
        concern_risk(feeds.corrected_school_years(df)).select("school_code", "risk")
        for df in (
            feed_df,
            feed_df.withColumn("performance_tier", tier),
            feed_df.where("academic_year <= 2023"),
        )
    ]

    assert_same_rows(risk_dfs[1], risk_dfs[0])
    assert_same_rows(risk_dfs[2], risk_dfs[0])


@pytest.mark.parametrize(
    ("tier", "risk"), [(None, 1 / 2), ("Performance", 1 / 3), ("Turnaround", 2 / 3)]
)
def test_risk_model_with_insufficient_training_data(spark, tier, risk):
    school = {
        "school_code": "s",
        "district_code": "d",
        "achievement_pts": math.nan,
        "performance_tier": tier,
    }
    feed_df = sheet(
        spark,
        layouts.SCHOOL_INDICATORS,
        [school | {"academic_year": year} for year in (2022, 2023)],
    )

    assert_same_rows(
        concern_risk(feeds.corrected_school_years(feed_df)), [("s", "d", risk, None)]
    )
