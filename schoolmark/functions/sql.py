"""Spark SQL UDFs for the cleaning and tier rules.

The UDFs are defined in SQL and share their patterns and labels with the column functions of the same names.
Spark inlines them into the query plan, so they are compiled and optimised like any expression and run no Python.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from schoolmark import labels
from schoolmark.functions import cells, tiers
from schoolmark.rules import DEFAULT_RULES, Rules


class SqlFunction(NamedTuple):
    parameter: str
    returns: str
    body: str
    comment: str


class TierRule(NamedTuple):
    """Maps a rating to the outcome of the first matching phrase in `outcomes`, or to `otherwise` if none matches."""

    outcomes: Mapping[str, str | int]
    otherwise: str | int | None
    comment: str

    def of(self, rating: str) -> str:
        """Build the SQL CASE expression that applies this rule to `rating`."""
        cases = (
            f"WHEN {contains_phrase_sql(rating, phrase)} THEN {to_sql_literal(value)}"
            for phrase, value in self.outcomes.items()
        )
        return f"CASE {' '.join(cases)} ELSE {to_sql_literal(self.otherwise)} END"


TIER_RULES = {
    "tier_label": TierRule(
        tiers.TIER_LABELS,
        "Other",
        "The worst tier mentioned, else Insufficient Data or Other",
    ),
    "tier_bucket": TierRule(
        tiers.TIER_NAMES,
        labels.UNTIERED,
        "The worst tier mentioned, with all else in one bucket",
    ),
    "tier_rank": TierRule(
        tiers.TIER_RANKS, 0, "1 for the worst tier up to 4 for the best, else 0"
    ),
    "tier_rank_nullable": TierRule(
        tiers.NULLABLE_RANKS, None, "The rank, else 0 for insufficient data, else null"
    ),
}


def to_sql_literal(value: str | float | None) -> str:
    """Format a Python value as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return (
        "NULL"
        if value is None
        else f"{value!r}D" if isinstance(value, float) else str(value)
    )


def contains_phrase_sql(rating: str, phrase: str) -> str:
    return f"{rating} RLIKE {to_sql_literal(tiers.build_phrase_pattern(phrase))}"


def build_rule_functions(rules: Rules = DEFAULT_RULES) -> dict[str, SqlFunction]:
    """Return the seven SQL UDF definitions by name. None calls another, so each can be replaced independently."""
    cell = f"cell {cells.CELL_SCHEMA.simpleString()}"
    is_text = f"(cell.kind IN ({to_sql_literal(cells.INT)}, {to_sql_literal(cells.FLOAT)})) IS NOT TRUE"
    may_be_fraction = (
        f"{is_text} AND NOT contains(cell.text, '%')" if rules.repair else is_text
    )
    percent_sql = _scale_fraction_sql(
        _parse_number_sql(f"if({is_text}, replace(cell.text, '%'), cell.text)"),
        may_be_fraction,
    )
    score_sql = _scale_fraction_sql(
        _parse_number_sql("cell.text"), f"cell.kind = {to_sql_literal(cells.FLOAT)}"
    )
    functions = {
        "read_number": SqlFunction(
            "cell string",
            "double",
            _parse_number_sql("cell"),
            "The finite decimal in a text, else null",
        ),
        "read_percent": SqlFunction(
            cell,
            "double",
            percent_sql,
            "A percent cell in points; text up to 1 is a fraction",
        ),
        "read_score": SqlFunction(
            cell,
            "double",
            score_sql,
            "A score cell in points; a float up to 1 is a fraction",
        ),
    }
    for name, rule in TIER_RULES.items():
        return_type = "string" if isinstance(rule.otherwise, str) else "int"
        functions[name] = SqlFunction(
            "rating string", return_type, rule.of("rating"), rule.comment
        )
    return functions


def register_functions(
    spark: SparkSession, rules: Rules = DEFAULT_RULES, database: str | None = None
) -> None:
    """Create or replace the seven SQL UDFs, as permanent functions in `database` if given, otherwise as temporary."""
    for name, function in build_rule_functions(rules).items():
        target = (
            f"FUNCTION {database}.{name}" if database else f"TEMPORARY FUNCTION {name}"
        )
        signature = f"({function.parameter}) RETURNS {function.returns} COMMENT {to_sql_literal(function.comment)}"
        spark.sql(f"CREATE OR REPLACE {target}{signature} RETURN {function.body}")


def _parse_number_sql(text: str) -> str:
    number_sql = f"try_cast(regexp_extract({text}, {to_sql_literal(cells.NUMBER_PATTERN)}) AS double)"
    return f"nullif(nullif({number_sql}, double('inf')), double('-inf'))"


def _scale_fraction_sql(value: str, may_be_fraction: str) -> str:
    return f"{value} * if({value} <= 1 AND {may_be_fraction}, 100D, 1D)"
