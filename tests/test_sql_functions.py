"""Tests that registered SQL functions match the column functions of the same name, using synthetic cells."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from schoolmark import Rules
from schoolmark.functions import cells, tiers
from schoolmark.functions.sql import TIER_RULES, to_sql_literal, register_functions
from schoolmark.plans.cell_audit import audit_cells
from tests.helpers import create_df, rows_of

NUMBERS = [
    "",
    "0",
    "1",
    "-5",
    "+.5",
    "1.",
    "1.0001",
    "45",
    "1e2",
    "-1E999",
    "1d",
    "NaN",
    "inf",
    "0x1",
    "1,000",
    "-",
    "٣",
]
TEXTS = [
    None,
    *map(
        "".join,
        product(
            ["", " ", "\xa0\n", "\x00", "%"], NUMBERS, ["", "%", " %", "　", "\x1f"]
        ),
    ),
]
PHRASES = [
    "",
    "Turnaround",
    "PRIORITY improvement",
    "Priority  Improvement",
    "performance",
    "Insufficient",
    "İmprovement",
]


@pytest.mark.parametrize("repair", [False, True])
def test_sql_functions_match_column_functions_without_python_udfs(
    spark, plan_of, repair
):
    session = spark.newSession()
    register_functions(session, Rules(repair=not repair))
    register_functions(session, Rules(repair=repair))
    texts = [*TEXTS, *map(" ".join, product(PHRASES, repeat=2))]
    kinds = ["text", "int", "float", "date", None]
    rows = [
        (text, {"text": text, "kind": kind}) for text, kind in product(texts, kinds)
    ]
    df = create_df(
        session,
        "text string, cell struct<text:string,kind:string>",
        [*rows, (None, None)],
    ).repartition(2)
    expected = {
        "read_number(text)": cells.read_number("text"),
        "read_percent(cell)": cells.read_percent("cell", repair),
        "read_score(cell)": cells.read_score("cell"),
        **{f"{name}(text)": getattr(tiers, name)("text") for name in TIER_RULES},
    }

    sql_df, column_api_df = (
        df.select("text", *columns)
        for columns in (map(F.expr, expected), expected.values())
    )

    assert rows_of(sql_df) == rows_of(column_api_df)
    assert [data_type for _, data_type in sql_df.dtypes] == [
        data_type for _, data_type in column_api_df.dtypes
    ]
    assert not re.search("Python|Arrow|UDF", plan_of(sql_df))


def test_cell_audit_accepts_any_table_and_uses_registered_functions(spark):
    session = spark.newSession()
    column = "score {a.`b}"
    register_functions(session)
    session.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION read_number(cell string) RETURNS double RETURN nullif(len(cell), 0)"
    )
    df = create_df(
        session, "text string", [(None,), ("-",), ("",), ("ab",), ("ab",), ("abc",)]
    ).toDF(column)

    audit_df = audit_cells(
        session, {"scores": df}, {("scores", "read_number"): [column]}
    )

    outcomes = [
        ("blank", 1, None, None),
        ("read", 3, 2, 3),
        ("unreadable", 1, None, None),
        ("withheld", 1, 1, 1),
    ]
    assert rows_of(audit_df) == [("scores", column, *outcome) for outcome in outcomes]


def test_sql_literals_round_trip(spark):
    values = ("it's", "\\Q'\\", "a\nb", 7, -2.5, 1e-30, None)

    assert rows_of(spark.sql(f"SELECT {', '.join(map(to_sql_literal, values))}")) == [
        values
    ]
