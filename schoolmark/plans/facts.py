"""Build the reporting year's school, district and subgroup fact tables from the two indicator sheets.

Raw cells are deduplicated before parsing, so one cell is parsed per key instead of one per row. This order is
also a business rule: if the first value is '-', it is selected and parses to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.cells import read_number
from schoolmark.functions.columns import alias_columns
from schoolmark.functions.flags import count_for_indicator, small_n_flag
from schoolmark.functions.numeric import typed_null
from schoolmark.operators.cleaning import clean_count, clean_number, clean_percent
from schoolmark.operators.dedup import ROW_ORDER, earliest, keep_first, latest
from schoolmark.operators.filters import (
    district_rows,
    drop_missing,
    filter_subgroups,
    columns_equal,
    school_rows,
    filter_indicator,
)
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources.layouts import DEMOGRAPHICS, enrollment_column

COMPOSITE_PERCENT_COLUMNS = ("pct_pts_earned", "pct_pts_earned_wtd")
COMPOSITE_COLUMNS = (*COMPOSITE_PERCENT_COLUMNS, "pts_earned_wtd", "pts_eligible_wtd")

# Maps the school fact table's readiness columns to their source columns.
READINESS_COLUMNS = {
    "grad_rate_4yr": "pwr_grad_rate_4yr",
    "grad_rate_5yr": "pwr_grad_rate_5yr",
    "pwr_rate": "pwr_rate",
}

PERFORMANCE_KEY = ("school_code", "academic_year")
SUBGROUP_KEY = ("school_code", "academic_year", "indicator", "subgroup")


def school_totals(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each school's composite percentages and total weighted points."""
    return clean_percent(_total_cells(totals), COMPOSITE_PERCENT_COLUMNS, rules.repair)


def district_totals(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each district's composite totals, enrollment, demographics and `row_count`. Supports streaming input."""
    profile_columns = {"enrollment": enrollment_column(rules.year)}
    profile_columns |= {column: f"{column}_{rules.year}" for column in DEMOGRAPHICS}
    aggregated = (
        drop_missing(
            filter_indicator(district_rows(totals), subindicator=labels.TOTAL),
            ["dist_number"],
        )
        .groupBy(F.col("dist_number").alias("district_code"))
        .agg(
            F.count("*").alias("row_count"),
            *_composite_aggregates(),
            *[
                earliest(source, F.col(source).isNotNull()).alias(target)
                for target, source in profile_columns.items()
            ],
        )
    )
    return (
        aggregated.transform(clean_percent, COMPOSITE_PERCENT_COLUMNS, rules.repair)
        .transform(clean_number, DEMOGRAPHICS)
        .transform(clean_count, ["enrollment"])
    )


def school_measures(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot each school's latest achievement, growth and readiness rows into one row. Supports streaming input.

    Schools without an all-students achievement row are excluded. Readiness is null when `rules.repair` is disabled.
    """
    return _parse_measure_cells(_measure_cells(detail, rules), rules)


def fact_performance(
    detail: DataFrame, totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per tested school with its all-students measures and composite; `with_rating` adds the rating."""
    return parse_performance_cells(performance_cells(detail, totals, rules), rules)


def performance_cells(
    detail: DataFrame, totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the unparsed cells for each school's fact row. Enabling `rules.repair` only adds the readiness cells."""
    return _measure_cells(detail, rules).join(
        _total_cells(totals), "school_code", "left"
    )


def parse_performance_cells(
    cells: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the output of `performance_cells` into the school fact table.

    Cells selected with `rules.repair` enabled can also be parsed with it disabled.
    """
    return (
        _parse_measure_cells(cells, rules)
        .transform(clean_percent, COMPOSITE_PERCENT_COLUMNS, rules.repair)
        .select(
            *PERFORMANCE_KEY,
            "district_code",
            "ach_pct_pts_earned",
            "ach_mean_ss",
            "ach_percentile",
            "ach_n_valid",
            "gro_median_sgp",
            "gro_n_valid",
            *READINESS_COLUMNS,
            *COMPOSITE_COLUMNS,
            typed_null("string").alias("rating_final"),
            "n_size_flag",
        )
    )


def fact_district_performance(
    totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per district with its composite scores, enrollment and demographic fractions."""
    return district_totals(totals, rules).select(
        "district_code",
        F.lit(rules.year).alias("academic_year"),
        *COMPOSITE_COLUMNS,
        typed_null("string").alias("rating_final"),
        "enrollment",
        *DEMOGRAPHICS,
    )


def with_rating(fact: DataFrame, ratings: DataFrame, join_keys: list[str]) -> DataFrame:
    """Populate a fact table's `rating_final` from `ratings`, which must have one `final_rating` per join key."""
    rating_lookup = ratings.select(
        *join_keys, F.col("final_rating").alias("rating_final")
    )
    return (
        fact.drop("rating_final")
        .join(rating_lookup, join_keys, "left")
        .select(*fact.columns)
    )


def fact_subgroup(
    detail: DataFrame, rules: Rules = DEFAULT_RULES, packed: bool = False
) -> DataFrame:
    """Return the first achievement row and first growth row for each school and subgroup.

    When `rules.repair` is disabled, the small-n flag uses the achievement count even on growth rows.
    """
    candidates = filter_subgroups(
        school_rows(detail), labels.REPORTED_GROUPS, [labels.ACHIEVEMENT, labels.GROWTH]
    ).select(
        ROW_ORDER,
        F.col("sch_number").alias("school_code"),
        "indicator",
        F.col("subcategory").alias("subgroup"),
        F.col("dist_number").alias("district_code"),
        F.col("pct_pts_earn").alias("ach_pct_pts"),
        "ach_mean_ss",
        "ach_percentile",
        "gro_median_sgp",
        "ach_n_valid",
        count_for_indicator(
            F.col("indicator"), F.col("ach_n_valid"), F.col("gro_n_valid")
        ).alias("n_valid"),
        "rating_final",
    )
    student_count = F.col("n_valid") if rules.repair else read_number("ach_n_valid")
    return (
        keep_first(candidates, ["school_code", "indicator", "subgroup"], packed=packed)
        .transform(clean_percent, ["ach_pct_pts", "ach_percentile"], rules.repair)
        .transform(clean_number, ["ach_mean_ss", "gro_median_sgp"])
        .transform(clean_count, ["n_valid"])
        .select(
            "school_code",
            F.lit(rules.year).alias("academic_year"),
            "indicator",
            "subgroup",
            "district_code",
            "ach_pct_pts",
            "ach_mean_ss",
            "ach_percentile",
            "gro_median_sgp",
            "n_valid",
            "rating_final",
            small_n_flag(student_count, rules).alias("n_size_flag"),
        )
    )


def _measure_cells(detail: DataFrame, rules: Rules) -> DataFrame:
    is_achievement = columns_equal(
        indicator=labels.ACHIEVEMENT, subcategory=labels.ALL_STUDENTS
    )
    is_growth = columns_equal(indicator=labels.GROWTH, subcategory=labels.ALL_STUDENTS)
    row_filter = is_achievement | is_growth
    readiness_rates = {}
    if rules.repair:
        is_readiness = columns_equal(
            indicator=labels.READINESS, subcategory=labels.FOUR_YEAR_COHORT
        )
        row_filter |= is_readiness
        readiness_rates = {
            target: latest(source, is_readiness)
            for target, source in READINESS_COLUMNS.items()
        }

    return (
        school_rows(detail)
        .where(row_filter)
        .groupBy(F.col("sch_number").alias("school_code"))
        .agg(
            F.bool_or(is_achievement).alias("was_tested"),
            latest("dist_number", is_achievement).alias("district_code"),
            latest("pct_pts_earn", is_achievement).alias("ach_pct_pts_earned"),
            latest("ach_mean_ss", is_achievement).alias("ach_mean_ss"),
            latest("ach_percentile", is_achievement).alias("ach_percentile"),
            latest("ach_n_valid", is_achievement).alias("ach_n_valid"),
            latest("gro_median_sgp", is_growth).alias("gro_median_sgp"),
            latest("gro_n_valid", is_growth).alias("gro_n_valid"),
            *alias_columns(readiness_rates),
        )
        .where("was_tested")
        .drop("was_tested")
    )


def _parse_measure_cells(cells: DataFrame, rules: Rules) -> DataFrame:
    percent_columns = ["ach_pct_pts_earned", "ach_percentile"]
    if rules.repair:
        percent_columns += READINESS_COLUMNS
    else:
        cells = cells.withColumns(
            dict.fromkeys(READINESS_COLUMNS, typed_null("double"))
        )
    return (
        cells.transform(clean_percent, percent_columns, rules.repair)
        .transform(clean_number, ["ach_mean_ss", "gro_median_sgp"])
        .transform(clean_count, ["ach_n_valid", "gro_n_valid"])
        .withColumns(
            {
                "academic_year": F.lit(rules.year),
                "n_size_flag": small_n_flag("ach_n_valid", rules),
            }
        )
    )


def _total_cells(totals: DataFrame) -> DataFrame:
    return (
        filter_indicator(school_rows(totals), subindicator=labels.TOTAL)
        .groupBy(F.col("sch_number").alias("school_code"))
        .agg(*_composite_aggregates())
    )


def _composite_aggregates() -> list[Column]:
    def get_first_non_blank(column: str) -> Column:
        return earliest(column, F.col(column)["text"].isNotNull())

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(read_number(column)), F.lit(0.0))

    return [
        get_first_non_blank("pct_pts_earn").alias("pct_pts_earned"),
        get_first_non_blank("pct_pts_earn_weighted").alias("pct_pts_earned_wtd"),
        sum_or_zero("pts_earn_weighted").alias("pts_earned_wtd"),
        sum_or_zero("pts_elig_weighted").alias("pts_eligible_wtd"),
    ]
