"""Business rules defined as Spark SQL views, which, unlike DataFrames, can be persisted in a catalog.

Each .sql file in this package defines one view over the stored star schema. Its `$name` placeholders are filled with
SQL fragments derived from `Rules` and with column lists shared with the equivalent DataFrame plan.
"""

from collections.abc import Mapping
from importlib import resources
from string import Template

from schoolmark import labels
from schoolmark.functions.numeric import STABLE_ROUND_DECIMALS
from schoolmark.functions.sql import TIER_RULES, to_sql_literal, contains_phrase_sql
from schoolmark.functions.tiers import COUNT_COLUMNS
from schoolmark.operators.joins import NUM_SALTS
from schoolmark.plans.scorecards import (
    BREAKDOWN_MEASURES,
    DISTRICT_MEANS,
    SCORECARD_MEASURES,
)
from schoolmark.rules import Rules
from schoolmark.sources.layouts import DEMOGRAPHICS

RULE_VIEWS = (
    "v_school_performance",
    "v_indicator_breakdown",
    "v_data_quality",
    "v_district_summary",
    "v_school_trend",
    "v_equity_gaps",
)
SCORECARD_VIEW = "v_school_scorecard"
BRIEFING_VIEW = "v_district_briefing"


def analyst_views(rules: Rules) -> dict[str, str]:
    """Return the SQL for the six rule views, the exported scorecard and the briefing, in dependency order."""
    return {
        view_name: _render_view_sql(view_name, rules)
        for view_name in (*RULE_VIEWS, SCORECARD_VIEW, BRIEFING_VIEW)
    }


def export_views(rules: Rules) -> dict[str, str]:
    """Return the SQL for the four export views, where school ratings come from the history and ranks are never null."""
    return {
        "v_school_performance": _render_view_sql(SCORECARD_VIEW, rules),
        "v_school_trend": _render_view_sql(
            "v_school_trend", rules, trend_rank="tier_rank"
        ),
        "v_equity_gaps": _render_view_sql("v_equity_gaps", rules),
        "v_data_quality": _render_view_sql("v_data_quality", rules),
    }


def _render_view_sql(
    view_name: str, rules: Rules, trend_rank: str = "tier_rank_nullable"
) -> str:
    rating_column = (
        "rating_final" if view_name == "v_school_performance" else "final_rating"
    )
    rule_fields = (
        "year",
        "high_growth",
        "low_growth",
        "high_percentile",
        "low_percentile",
    )
    return Template(
        resources.files(__package__)
        .joinpath(f"{view_name}.sql")
        .read_text(encoding="utf-8")
    ).substitute(
        {name: to_sql_literal(getattr(rules, name)) for name in rule_fields}
        | _gap_sql_fragments(rules)
        | _district_sql_fragments(),
        tier_label=TIER_RULES["tier_label"].of(rating_column),
        tier_rank=TIER_RULES["tier_rank"].of(rating_column),
        trend_rank=TIER_RULES[trend_rank].of(rating_column),
        scorecard_measures=", ".join(SCORECARD_MEASURES),
        breakdown_measures=_format_select_list(BREAKDOWN_MEASURES),
        rating_key="school_code, district_code" if rules.repair else "school_code",
        salts=NUM_SALTS,
        settled_decimals=STABLE_ROUND_DECIMALS,
    )


def _gap_sql_fragments(rules: Rules) -> dict[str, str]:
    scores, gaps, flags = {}, {}, {}
    for group in rules.gap_groups:
        group_filter = f"indicator = {to_sql_literal(labels.ACHIEVEMENT)} AND subgroup = {to_sql_literal(group.subcategory)}"
        scores[group.score_column] = f"max(ach_pct_pts) FILTER (WHERE {group_filter})"
        gaps |= {
            group.score_column: group.score_column,
            group.gap_column: f"ach_all - {group.score_column}",
        }
        flags[group.flag_column] = (
            f"if({gaps[group.gap_column]} > {to_sql_literal(group.gap_limit)}, 1, 0)"
        )
    return {
        "growth_row": to_sql_literal(
            labels.GROWTH if rules.repair else labels.ACHIEVEMENT
        ),
        "group_scores": _format_select_list(scores),
        "group_gaps": _format_select_list(gaps),
        "group_flags": _format_select_list(flags),
        "flag_columns": ", ".join(flags),
    }


def _district_sql_fragments() -> dict[str, str]:
    tier_conditions = {
        tier: contains_phrase_sql("rating_final", tier) for tier in labels.TIERS
    }
    tier_conditions[
        labels.IMPROVEMENT
    ] += f" AND NOT {contains_phrase_sql('rating_final', 'Priority')}"
    count_exprs = {
        COUNT_COLUMNS[tier]: f"count_if({condition})"
        for tier, condition in tier_conditions.items()
    }
    return {
        "tier_counts": _format_select_list(count_exprs),
        "school_means": _format_select_list(
            {
                name: _round_to_one_decimal(f"avg({measure})")
                for name, measure in DISTRICT_MEANS.items()
            }
        ),
        "demographic_percents": _format_select_list(
            {name: _round_to_one_decimal(f"{name} * 100") for name in DEMOGRAPHICS}
        ),
        "counts_and_means": ", ".join(
            [
                _format_select_list(
                    {name: f"zeroifnull({name})" for name in count_exprs}
                ),
                *DISTRICT_MEANS,
            ]
        ),
    }


def _format_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {alias}" for alias, expression in expressions.items()
    )


def _round_to_one_decimal(expression: str) -> str:
    return f"round(round({expression}, {STABLE_ROUND_DECIMALS}), 1)"
