"""Audit how the cleaning and tier rules parse each raw cell by calling their registered Spark SQL functions."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from schoolmark.functions.cells import CELL_SCHEMA
from schoolmark.functions.sql import to_sql_literal
from schoolmark.operators.reshape import quote_identifier
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import InputFolder

RATING_RULE = "tier_label"

# Columns have far fewer distinct values than rows, so aggregate first and parse each value only once.
_CELL_COUNTS_SQL = """
    SELECT column_name, cell, count(*) AS n_cells
    FROM (SELECT {columns} FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({columns}))
    GROUP BY ALL
"""
_RATING_OUTCOMES_SQL = """
    SELECT {name} AS table_name, column_name, if(cell IS NULL, 'blank', tier_label(cell)) AS outcome, n_cells,
           double(tier_rank_nullable(cell)) AS value
    FROM ({cells})
"""
_PARSE_OUTCOMES_SQL = """
    SELECT {name} AS table_name, column_name,
           CASE WHEN text IS NULL THEN 'blank'
                WHEN text = '-' THEN 'withheld'
                WHEN value IS NULL THEN 'unreadable'
                WHEN value != read_number(replace(text, '%')) THEN 'rescaled'
                ELSE 'read' END AS outcome,
           n_cells, value
    FROM (SELECT column_name, n_cells, {text} AS text, {rule}(cell) AS value FROM ({cells}))
"""
_AUDIT_SQL = """
    SELECT table_name, column_name, outcome, sum(n_cells) AS n_cells, min(value) AS min_value, max(value) AS max_value
    FROM ({outcomes})
    GROUP BY ALL
"""


def audit_cells(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    columns: Mapping[tuple[str, str], Sequence[str]],
) -> DataFrame:
    """Count each column's cells by outcome, with the minimum and maximum parsed values.

    `columns` maps (table, rule) to column names. Each rule must be registered as a SQL function in the session.
    Outcomes are blank, withheld, unreadable, rescaled or read. A rating's outcome is its tier, and its value
    is the tier rank.
    """
    outcome_queries = []
    for (table, rule), column_names in columns.items():
        if column_names:
            # Escape braces, which spark.sql would otherwise treat as table placeholders.
            columns_sql = (
                ", ".join(map(quote_identifier, column_names))
                .replace("{", "{{")
                .replace("}", "}}")
            )
            counts_sql = _CELL_COUNTS_SQL.format(
                columns=columns_sql, table=f"{{{table}}}"
            )
            text = "cell" if rule == "read_number" else "cell.text"
            template = (
                _RATING_OUTCOMES_SQL if rule == RATING_RULE else _PARSE_OUTCOMES_SQL
            )
            outcome_queries.append(
                template.format(
                    name=to_sql_literal(table), cells=counts_sql, rule=rule, text=text
                )
            )
    return spark.sql(
        _AUDIT_SQL.format(outcomes="UNION ALL".join(outcome_queries)), **tables
    )


def audit_sheets(
    spark: SparkSession, inputs: InputFolder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Audit every number, percent, score and final-rating column in the four sheets using its parsing rule."""
    sheets = layouts.sheet_layouts(rules)
    tables = {name: inputs.table(name) for name in sheets}

    def get_typed_cell_columns(sheet: str) -> list[str]:
        return [
            column
            for column, data_type in sheets[sheet].types.items()
            if data_type == CELL_SCHEMA
        ]

    def get_rating_columns(sheet: str) -> list[str]:
        return [
            column
            for column in tables[sheet].columns
            if re.match(layouts.RATING_COLUMN_PATTERN, column)
        ]

    columns = {
        (layouts.DETAIL, "read_number"): layouts.detail_number_cells(rules.year),
        (layouts.DETAIL, "read_percent"): get_typed_cell_columns(layouts.DETAIL),
        (layouts.TOTALS, "read_number"): layouts.totals_number_cells(rules.year),
        (layouts.TOTALS, "read_percent"): get_typed_cell_columns(layouts.TOTALS),
        (layouts.SCHOOL_RATINGS, "read_score"): get_typed_cell_columns(
            layouts.SCHOOL_RATINGS
        ),
        (layouts.SCHOOL_RATINGS, RATING_RULE): get_rating_columns(
            layouts.SCHOOL_RATINGS
        ),
        (layouts.DISTRICT_RATINGS, RATING_RULE): get_rating_columns(
            layouts.DISTRICT_RATINGS
        ),
    }
    return audit_cells(spark, tables, columns)
