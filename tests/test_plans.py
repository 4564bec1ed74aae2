"""Tests for the accountability rules against manually computed results."""

import pytest

from schoolmark import DEFAULT_RULES, Rules, labels
from schoolmark.plans import (
    anomalies,
    equity,
    facts,
    feeds,
    history,
    reports,
    scorecards,
    trends,
)
from schoolmark.plans.star import SheetStar
from schoolmark.rules import REPAIRED_RULES, GapGroup, Weights
from schoolmark.sources import layouts
from tests.helpers import (
    assert_same_rows,
    cell,
    create_df,
    rows_of,
    sheet,
    write_inputs,
)


@pytest.fixture
def star_of(spark, tmp_path):
    def build_star(rules=DEFAULT_RULES, **tables):
        return SheetStar.open(spark, write_inputs(tmp_path, rules, **tables), rules)

    return build_star


def detail(
    school="s", indicator="ACH", group=labels.ALL_STUDENTS, score=None, **overrides
):
    key_fields = {
        "dist_number": "d",
        "sch_number": school,
        "indicator": indicator,
        "subcategory": group,
    }
    return key_fields | {"pct_pts_earn": cell(score)} | overrides


def total(school="s", score=None, **overrides):
    key_fields = {"dist_number": "d", "sch_number": school, "subindicator": "TOTAL"}
    return key_fields | {"pct_pts_earn_weighted": cell(score)} | overrides


def make_rating_row(ratings_by_year, school="s", district="d"):
    row = {"school_number": school, "district_number": district}
    for year, (rating, score) in ratings_by_year.items():
        row[layouts.rating_column(year)] = rating
        if score is not None:
            row[layouts.score_column(year)] = cell(score)
    return row


def test_scorecard_keeps_last_duplicate_and_equity_keeps_first(star_of):
    star = star_of(
        indicator_detail=[
            detail(score=60, row_order=9),
            detail(score=40),
            detail("growth only", "GRO"),
        ]
    )

    assert rows_of(star.fact_performance, "school_code", "ach_pct_pts_earned") == [
        ("s", 60)
    ]
    assert rows_of(equity.equity_gaps(star), "school_code", "ach_all") == [("s", 40)]


def test_totals_select_first_non_null_cell_before_parsing(spark):
    rows = [total("a"), total("a", 60), total("a", 70), total("b", "-"), total("b", 60)]
    rows += [total("c", pts_earn_weighted=points) for points in ("2.5", "2.5", "n/a")]

    result_df = facts.school_totals(sheet(spark, layouts.TOTALS, rows))

    assert rows_of(result_df) == [
        ("a", None, 60, 0, 0),
        ("b", None, None, 0, 0),
        ("c", None, None, 5, 0),
    ]


@pytest.mark.parametrize(
    ("rules", "fact", "growth_flag", "growth", "school_rows", "districts"),
    [
        (
            DEFAULT_RULES,
            (100, None, None),
            1,
            None,
            2,
            [("Accredited", None), ("Revised", None)],
        ),
        (REPAIRED_RULES, (1, 90, "Improvement Plan"), 0, 48, 1, [("Accredited", 55)]),
    ],
)
def test_results_under_default_and_repaired_rules(
    star_of, rules, fact, growth_flag, growth, school_rows, districts
):
    star = star_of(
        rules,
        indicator_detail=[
            detail(score="1%"),
            detail(indicator="GRO", gro_n_valid="50", gro_median_sgp="48"),
            detail(indicator="PWR", group="4 YEAR", pwr_grad_rate_4yr=cell("90%")),
        ],
        indicator_totals=[total("ALL", 55)],
        school_ratings_wide=[
            make_rating_row({2024: ("Closed", None)}, district="other"),
            make_rating_row({2024: ("Improvement Plan", None)}),
        ],
        district_ratings_wide=[
            {"district_number": "d", "y2024_final_rating": rating}
            for rating in ("Accredited", "Revised")
        ],
    )

    assert rows_of(
        star.fact_performance, "ach_pct_pts_earned", "grad_rate_4yr", "rating_final"
    ) == [fact]
    assert rows_of(
        star.fact_subgroup.where("indicator = 'GRO'"), "n_valid", "n_size_flag"
    ) == [(50, growth_flag)]
    assert rows_of(equity.equity_gaps(star), "mgp_all") == [(growth,)]
    assert reports.school_report(star).count() == school_rows
    assert (
        rows_of(reports.district_report(star), "district_rating", "composite_score")
        == districts
    )


def test_later_duplicate_row_fills_only_unrated_years(spark):
    rows = [
        make_rating_row({2022: ("first", None), 2023: (None, 0.9)}),
        make_rating_row({2022: ("second", 0.1), 2023: ("second", 0.5)}),
    ]

    result_df = history.school_history(sheet(spark, layouts.SCHOOL_RATINGS, rows))

    assert [(row[3], *row[5:]) for row in rows_of(result_df)] == [
        (2022, "first", None),
        (2023, "second", 50),
    ]


def test_yoy_change_skips_missing_year_but_not_null_score(star_of):
    ratings = {2022: ("r", 50), 2024: ("r", 70)}
    star = star_of(
        school_ratings_wide=[
            make_rating_row(ratings, "gap"),
            make_rating_row(ratings | {2023: ("r", None)}, "unscored"),
        ]
    )

    trend_df = trends.school_trend(star.school_history).where("academic_year = 2024")

    assert rows_of(trend_df, "school_code", "yoy_pct_change") == [
        ("gap", 20),
        ("unscored", None),
    ]


def test_concern_streak_ends_on_unrated_or_non_concern_year(star_of):
    rating_labels = [
        "Turnaround",
        "Priority Improvement",
        None,
        "Turnaround",
        "Improvement",
        "turnaround",
    ]
    ratings = dict(enumerate(rating_labels, start=2019))
    star = star_of(
        school_ratings_wide=[
            make_rating_row({year: (rating, None) for year, rating in ratings.items()})
        ]
    )

    assert rows_of(trends.concern_streaks(star.school_history)) == [
        ("s", 2019, 2020, 2, 1, 0),
        ("s", 2022, 2022, 1, 1, 0),
        ("s", 2024, 2024, 1, 1, 1),
    ]


def test_tier_tables_are_sorted_and_zero_filled(star_of):
    schools = [
        make_rating_row({2023: ("Closed", None), 2024: ("Performance", None)}),
        make_rating_row({2024: ("-", None)}, "t"),
    ]
    star = star_of(school_ratings_wide=schools)

    assert list(
        map(tuple, trends.tier_distribution(star.school_history).collect())
    ) == [
        (2023, "Other/Insufficient", 1),
        (2024, "Other/Insufficient", 1),
        (2024, "Performance", 1),
    ]
    assert list(map(tuple, trends.tier_share(star.school_history).collect())) == [
        (2023, "Performance", 1, 0, 0),
        (2023, "Other/Insufficient", 5, 1, 100),
        (2024, "Performance", 1, 1, 50),
        (2024, "Other/Insufficient", 5, 1, 50),
    ]


def test_zscores_use_population_stddev_and_sigma_band_uses_sample_stddev(star_of):
    schools = [
        make_rating_row({2023: ("r", 50), 2024: ("r", score)}, str(n))
        for n, score in enumerate([70, 70, 70, 70, 60])
    ]
    changes_df = anomalies.score_changes(
        star_of(school_ratings_wide=schools).school_history
    )

    scores_df = anomalies.anomaly_scores(changes_df).select(
        "zscore", "is_anomaly", "anomaly_direction"
    )

    assert_same_rows(scores_df, [(-2.0, 1, "spike")] + [(0.5, 0, "")] * 4)
    assert_same_rows(
        anomalies.sigma_band(changes_df),
        [(2024, 5, 18, 20**0.5, 18 - 80**0.5, 18 + 80**0.5)],
    )


def test_equity_gaps_are_flagged_only_above_threshold(star_of):
    scores = {
        "at": (70, 50, 45),
        "over": (70, 49, 44),
        "ahead": (70, 95, None),
        "no baseline score": (None, 1, 1),
    }
    groups = [labels.ALL_STUDENTS, labels.LOW_INCOME, labels.DISABILITIES]
    rows = [
        detail(school, group=group, score=score)
        for school, values in scores.items()
        for group, score in zip(groups, values, strict=True)
    ]
    star = star_of(
        indicator_detail=[
            *rows,
            detail("no baseline row", group=labels.LOW_INCOME, score=5),
        ]
    )

    assert rows_of(
        equity.equity_gaps(star),
        "school_code",
        "ach_gap_frl",
        "large_gap_frl",
        "large_gap_iep",
    ) == [
        ("ahead", -25, 0, 0),
        ("at", 20, 0, 0),
        ("no baseline score", None, 0, 0),
        ("over", 21, 1, 1),
    ]
    assert reports.equity_analysis(reports.equity_report(star)).count() == 3


def test_district_with_only_small_schools_has_zero_counts_and_null_means(star_of):
    star = star_of(
        indicator_detail=[detail(score=50, ach_n_valid="19")],
        indicator_totals=[total("ALL")],
    )

    summary_df = scorecards.district_summary(star)

    assert rows_of(summary_df, "total_schools", "n_performance") == [(0, 0)]
    assert rows_of(summary_df, "avg_ach_pct", "pct_schools_at_performance") == [
        (None, None)
    ]


def test_summary_means_use_half_even_rounding(spark):
    schema = "district_code string, performance_tier string, composite_score double, gro_median_sgp double"
    schools_df = create_df(
        spark,
        schema,
        [("01", "Performance", 58.0, 1234.75), ("1", "Other", 58.5, None)],
    )
    gaps_df = create_df(
        spark, "large_gap_frl int, large_gap_ell int, large_gap_iep int", [(1, 0, 1)]
    )

    metric_values = [
        value
        for _, value in reports.summary_stats(
            schools_df, spark.range(3), gaps_df
        ).collect()
    ]

    assert metric_values == [
        "2",
        "2",
        "1",
        "0",
        "0",
        "0",
        "58.2%",
        "1234.8",
        "3",
        "1",
        "0",
        "1",
    ]


def test_composite_score_inverts_dropout_rate(spark):
    values = dict(
        zip(
            layouts.FEED_INDICATORS.values(), [50.0, 60.0, 90.0, 4.0, 70.0], strict=True
        )
    )
    school_year = {"school_code": "s", "district_code": "d", "academic_year": 2024}
    feed_df = sheet(spark, layouts.SCHOOL_INDICATORS, [school_year | values])
    school_years_df = feeds.corrected_school_years(feed_df)
    dropout_only = Rules(weights=Weights(0, 0, 0, 1, 0))

    assert_same_rows(
        feeds.weighted_composite(school_years_df).select("composite_score"), [(67.6,)]
    )
    assert_same_rows(
        feeds.weighted_composite(school_years_df, dropout_only).select(
            "composite_score"
        ),
        [(96.0,)],
    )


def test_custom_reporting_year_and_gap_groups(star_of):
    rules = Rules(
        year=2025, gap_groups=(GapGroup("MIN", labels.MINORITY, "Minority", 5),)
    )
    star = star_of(
        rules,
        indicator_detail=[detail(score=50), detail(group=labels.MINORITY, score=44)],
        indicator_totals=[total("ALL", pct_frl_2025="0.25")],
        school_ratings_wide=[
            make_rating_row({2024: ("Turnaround", 30), 2025: ("Performance", 80)})
        ],
    )

    assert rows_of(reports.school_report(star), "performance_tier") == [
        ("Performance",)
    ]
    assert rows_of(reports.district_report(star), "pct_frl") == [(25,)]
    assert rows_of(
        reports.equity_report(star), "academic_year", "ach_gap_min", "large_gap_min"
    ) == [(2025, 6, 1)]
