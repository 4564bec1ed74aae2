"""Compute gaps between a school's all-students and subgroup scores. A positive gap means the subgroup scores lower."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.columns import alias_columns
from schoolmark.functions.flags import small_n_flag
from schoolmark.functions.numeric import flag, percent_of
from schoolmark.operators.filters import drop_missing, columns_equal, filter_indicator
from schoolmark.operators.reshape import explode_records
from schoolmark.plans.scorecards import (
    DISTRICT_YEAR_KEY,
    join_dimensions,
    with_district_name_unskewed,
)
from schoolmark.plans.star import Star
from schoolmark.rules import DEFAULT_RULES, GapGroup, Rules


def align_subgroups(
    fact_subgroup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot subgroup scores to one row per school and year, keeping those with an all-students achievement row.

    When `rules.repair` is disabled, `mgp_all` comes from that achievement row, where it is usually null.
    """

    def pivot_value(
        column: str, subgroup: str, indicator: str = labels.ACHIEVEMENT
    ) -> Column:
        return F.max(
            F.when(columns_equal(indicator=indicator, subgroup=subgroup), F.col(column))
        )

    mgp_indicator = labels.GROWTH if rules.repair else labels.ACHIEVEMENT
    subgroups = [
        labels.ALL_STUDENTS,
        *[group.subcategory for group in rules.gap_groups],
    ]
    return (
        fact_subgroup.where(F.col("indicator").isin(labels.ACHIEVEMENT, mgp_indicator))
        .where(F.col("subgroup").isin(subgroups))
        .groupBy("school_code", "academic_year")
        .agg(
            F.bool_or(
                columns_equal(
                    indicator=labels.ACHIEVEMENT, subgroup=labels.ALL_STUDENTS
                )
            ).alias("has_baseline"),
            pivot_value("district_code", labels.ALL_STUDENTS).alias("district_code"),
            pivot_value("ach_pct_pts", labels.ALL_STUDENTS).alias("ach_all"),
            pivot_value("gro_median_sgp", labels.ALL_STUDENTS, mgp_indicator).alias(
                "mgp_all"
            ),
            *[
                pivot_value("ach_pct_pts", group.subcategory).alias(group.score_column)
                for group in rules.gap_groups
            ],
        )
        .where("has_baseline")
        .drop("has_baseline")
    )


def with_gap_flags(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each subgroup's gap and flag gaps strictly above the subgroup's threshold."""
    columns = {}
    for group in rules.gap_groups:
        gap = F.col("ach_all") - F.col(group.score_column)
        columns |= {
            group.gap_column: gap,
            group.flag_column: flag(gap > group.gap_limit),
        }
    return scores.withColumns(columns)


def school_gaps(star: Star) -> DataFrame:
    """Return the `equity_gaps` rows without school and district names, for outputs that do not need them."""
    return with_gap_flags(
        star.of_known_schools(align_subgroups(star.subgroups_by_school, star.rules)),
        star.rules,
    )


def equity_gaps(star: Star) -> DataFrame:
    """Return each school's achievement gaps and large-gap flags, with school and district names."""
    groups = star.rules.gap_groups
    scores = join_dimensions(
        align_subgroups(star.subgroups_by_school, star.rules), star
    )
    return with_gap_flags(scores, star.rules).select(
        "school_code",
        "school_name",
        "district_name",
        "academic_year",
        "ach_all",
        "mgp_all",
        *[
            column
            for group in groups
            for column in (group.score_column, group.gap_column)
        ],
        *[group.flag_column for group in groups],
    )


def district_equity_gaps(star: Star) -> DataFrame:
    """Aggregate non-null school gaps by district, year and subgroup into mean, maximum and large-gap frequency."""
    gap_records = explode_records(
        {
            "subgroup": group.code,
            "gap": F.col(group.gap_column),
            "is_large": F.col(group.flag_column),
        }
        for group in star.rules.gap_groups
    )
    gaps = with_gap_flags(
        align_subgroups(star.subgroups_by_school, star.rules), star.rules
    ).select(*DISTRICT_YEAR_KEY, gap_records)
    measures = {
        "n_schools": F.count("*"),
        "avg_gap": F.avg("gap"),
        "max_gap": F.max("gap"),
        "n_large": F.sum("is_large"),
        "pct_large": percent_of(F.sum("is_large"), F.count("*")),
    }
    district_stats = (
        drop_missing(gaps, ["gap"])
        .groupBy(*DISTRICT_YEAR_KEY, "subgroup")
        .agg(*alias_columns(measures))
    )
    return with_district_name_unskewed(district_stats, star).select(
        "district_code", "district_name", "academic_year", "subgroup", *measures
    )


def gap_counts(gaps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row counting schools with an all-students score and, per subgroup, those with a large gap."""
    return drop_missing(gaps, ["ach_all"]).agg(
        F.count("*").alias("n_schools"),
        *[
            F.count_if(F.col(group.flag_column) == 1).alias(
                f"n_large_{group.code.lower()}"
            )
            for group in rules.gap_groups
        ],
    )


def subgroup_means(gaps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute mean achievement for all students and each subgroup across schools with an all-students score."""
    columns = {"All students": "ach_all"} | {
        group.chart_label: group.score_column for group in rules.gap_groups
    }
    means = drop_missing(gaps, ["ach_all"]).agg(
        *[
            F.struct(F.count(name).alias("n"), F.avg(name).alias("mean")).alias(name)
            for name in columns.values()
        ]
    )
    return means.select(
        explode_records(
            {
                "subgroup": label,
                "n_schools": F.col(name)["n"],
                "mean_achievement": F.col(name)["mean"],
            }
            for label, name in columns.items()
        )
    )


def gap_points(
    gaps: DataFrame, group: GapGroup = DEFAULT_RULES.gap_groups[0]
) -> DataFrame:
    """Return each school's overall achievement and the given subgroup's gap, where both are non-null."""
    return drop_missing(gaps, [group.gap_column]).select(
        "school_code", "ach_all", group.gap_column, group.flag_column
    )


def growth_gaps(fact_subgroup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare subgroup growth with the school baseline. The small-n flag uses the subgroup's growth count."""
    is_baseline = columns_equal(subgroup=labels.ALL_STUDENTS)
    # The fact table has one growth row per subgroup, so each window partition is small.
    school_window = Window.partitionBy("school_code", "academic_year")
    return (
        filter_indicator(fact_subgroup, indicator=labels.GROWTH)
        .withColumns(
            {
                "has_baseline": F.bool_or(is_baseline).over(school_window),
                "mgp_all": F.max(F.when(is_baseline, F.col("gro_median_sgp"))).over(
                    school_window
                ),
            }
        )
        .where(F.col("has_baseline") & ~is_baseline)
        .select(
            "school_code",
            "subgroup",
            "district_code",
            "mgp_all",
            F.col("gro_median_sgp").alias("mgp_subgroup"),
            (F.col("mgp_all") - F.col("gro_median_sgp")).alias("growth_gap"),
            "n_valid",
            small_n_flag("n_valid", rules).alias("n_size_flag"),
        )
    )


def suppression_profile(
    fact_subgroup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count schools with suppressed or small-n results by district, indicator and subgroup."""
    measure = F.when(
        columns_equal(indicator=labels.ACHIEVEMENT), F.col("ach_pct_pts")
    ).otherwise(F.col("gro_median_sgp"))
    return (
        drop_missing(fact_subgroup, ["district_code"])
        .groupBy("district_code", "indicator", "subgroup")
        .agg(
            F.count("*").alias("n_schools"),
            F.count_if(measure.isNull()).alias("n_missing"),
            F.sum(small_n_flag("n_valid", rules)).alias("n_small"),
        )
        .withColumn("pct_missing", percent_of(F.col("n_missing"), F.col("n_schools")))
    )
