"""Map free-text ratings to tiers.

A rating maps to the worst tier it contains: 'Improvement Plan, was Turnaround' is Turnaround. The four
tier mappings below differ only in how they handle ratings that match no tier.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.columns import accepts_column_name

TIER_RANKS = {tier: rank for rank, tier in enumerate(labels.TIERS, start=1)}
NULLABLE_RANKS = TIER_RANKS | {"Insufficient": 0}
TIER_NAMES = {tier: tier for tier in labels.TIERS}
TIER_LABELS = TIER_NAMES | {"Insufficient": "Insufficient Data"}

# Bucket order for stacked charts.
DISPLAY_ORDER = (*reversed(labels.TIERS), labels.UNTIERED)

# The column that holds each bucket's count in wide reports.
COUNT_COLUMNS = {
    labels.TURNAROUND: "n_turnaround",
    labels.PRIORITY_IMPROVEMENT: "n_priority_improvement",
    labels.IMPROVEMENT: "n_improvement",
    labels.PERFORMANCE: "n_performance",
    labels.UNTIERED: "n_other",
}


def build_phrase_pattern(phrase: str) -> str:
    return rf"(?i)\Q{phrase}\E"


@accepts_column_name
def contains_phrase(rating: Column, phrase: str) -> Column:
    """Check whether the rating contains the phrase. Matching is case-insensitive for ASCII only."""
    return rating.rlike(build_phrase_pattern(phrase))


@accepts_column_name
def tier_label(rating: Column) -> Column:
    """The tier, else 'Insufficient Data' if the rating says so, else 'Other'."""
    return _map_first_match(rating, TIER_LABELS).otherwise("Other")


@accepts_column_name
def accreditation_class(rating: Column) -> Column:
    """Return the tier label, or the accreditation name for an 'Other' rating that starts with one."""
    case_expr = _map_first_match(rating, TIER_LABELS)
    for name in labels.ACCREDITED:
        case_expr = case_expr.when(rating.rlike(rf"(?i)\A *\Q{name}\E"), name)
    return case_expr.otherwise("Other")


@accepts_column_name
def tier_bucket(rating: Column) -> Column:
    """Return the tier name, grouping all unmatched ratings into one bucket."""
    return _map_first_match(rating, TIER_NAMES).otherwise(labels.UNTIERED)


@accepts_column_name
def tier_rank(rating: Column) -> Column:
    """Return the tier rank from 1 (worst) to 4 (best), or 0 if no tier matches."""
    return _map_first_match(rating, TIER_RANKS).otherwise(0)


@accepts_column_name
def tier_rank_nullable(rating: Column) -> Column:
    """Return the tier rank, falling back to 0 for insufficient data and null otherwise."""
    return _map_first_match(rating, NULLABLE_RANKS)


@accepts_column_name
def tier_position(bucket: Column) -> Column:
    """Return the bucket's 1-based position in the display order."""
    return F.array_position(F.lit(list(DISPLAY_ORDER)), bucket).cast("int")


def _map_first_match(rating: Column, outcomes: Mapping[str, object]) -> Column:
    (phrase, outcome), *remaining = outcomes.items()
    case_expr = F.when(contains_phrase(rating, phrase), outcome)
    for phrase, outcome in remaining:
        case_expr = case_expr.when(contains_phrase(rating, phrase), outcome)
    return case_expr
