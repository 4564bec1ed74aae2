"""Rating trends over time, per school and across all schools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions import tiers
from schoolmark.functions.numeric import flag, percent_of
from schoolmark.operators.filters import drop_missing, filter_period
from schoolmark.operators.ordered import range_blocks, with_previous
from schoolmark.operators.reshape import explode_records, pivot_counts
from schoolmark.rules import DEFAULT_RULES, Rules


def school_trend(school_history: DataFrame, nullable_rank: bool = False) -> DataFrame:
    """Return each school's ratings with the tier rank, score change and prior rating.

    Prior values come from the school's previous row, ordered by year and then district. That row may be several
    years earlier, or in the same year under another district, and it is not skipped if its score is null.
    """
    partition_by = ["school_code"]
    order_by = ["academic_year", "district_code"]
    lag_columns = {"prior_rating": "final_rating", "prior_score": "pct_pts_earned"}
    # Use range blocks to handle skew: a placeholder school code can occur under any number of districts.
    lagged_df = with_previous(
        school_history,
        partition_by,
        order_by,
        lag_columns,
        range_blocks(school_history, partition_by, order_by),
    )
    rank_fn = tiers.tier_rank_nullable if nullable_rank else tiers.tier_rank
    return lagged_df.select(
        "school_code",
        F.col("entity_name").alias("school_name"),
        "district_code",
        "academic_year",
        "final_rating",
        "pct_pts_earned",
        rank_fn("final_rating").alias("tier_numeric"),
        (F.col("pct_pts_earned") - F.col("prior_score")).alias("yoy_pct_change"),
        "prior_rating",
    )


def tier_counts(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count ratings per year and tier, returning the count in column `n`."""
    return (
        filter_period(history, since=rules.first_rated_year)
        .groupBy("academic_year", tiers.tier_bucket("final_rating").alias("tier"))
        .agg(F.count("*").alias("n"))
    )


def tier_distribution(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the tier counts, sorted by year and tier name."""
    return tier_counts(history, rules).orderBy("academic_year", "tier")


def concern_trend(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot the tier counts to one row per year and one column per tier."""
    return pivot_counts(
        tier_counts(history, rules), ["academic_year"], "tier", tiers.COUNT_COLUMNS
    )


def tier_share(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each tier's percentage per year, in display order. A tier present in any year is shown for all years."""
    counts_df = concern_trend(history, rules).select(
        "academic_year",
        sum(map(F.col, tiers.COUNT_COLUMNS.values())).alias("year_total"),
        explode_records(
            {"tier": tier, "n": F.col(column)}
            for tier, column in tiers.COUNT_COLUMNS.items()
        ),
    )
    return (
        counts_df.withColumn("tier_total", F.sum("n").over(Window.partitionBy("tier")))
        .where(F.col("tier_total") > 0)
        .select(
            "academic_year",
            "tier",
            tiers.tier_position("tier").alias("tier_position"),
            "n",
            percent_of(F.col("n"), F.col("year_total")).alias("pct_of_year"),
        )
        .orderBy("academic_year", "tier_position")
    )


def tier_transitions(trend_df: DataFrame) -> DataFrame:
    """Count school transitions between each pair of tiers, by the year of the later rating."""
    transitions_df = (
        drop_missing(trend_df, ["prior_rating"])
        .groupBy(
            "academic_year",
            tiers.tier_bucket("prior_rating").alias("from_tier"),
            tiers.tier_bucket("final_rating").alias("to_tier"),
        )
        .agg(F.count("*").alias("n"))
    )
    from_tier_total = F.sum("n").over(Window.partitionBy("academic_year", "from_tier"))
    return transitions_df.withColumn(
        "pct_of_from", percent_of(F.col("n"), from_tier_total)
    )


def concern_streaks(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each unbroken run of years in which a school had a Turnaround or Priority Improvement rating."""
    in_turnaround = tiers.contains_phrase("final_rating", labels.TURNAROUND)
    concern_years_df = (
        history.where(
            in_turnaround
            | tiers.contains_phrase("final_rating", labels.PRIORITY_IMPROVEMENT)
        )
        .groupBy("school_code", "academic_year")
        .agg(F.bool_or(in_turnaround).alias("in_turnaround"))
    )
    # Gaps and islands: the year minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("school_code").orderBy("academic_year")
    )
    return (
        concern_years_df.withColumn("run", F.col("academic_year") - row_number)
        .groupBy("school_code", "run")
        .agg(
            F.min("academic_year").alias("first_year"),
            F.max("academic_year").alias("last_year"),
            F.count("*").cast("int").alias("n_years"),
            F.count_if("in_turnaround").cast("int").alias("turnaround_years"),
            flag(F.max("academic_year") == rules.year).alias("is_current"),
        )
        .drop("run")
    )
