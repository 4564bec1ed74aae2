"""Tests for column functions against manually computed expected values."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolmark import Rules
from schoolmark.functions import cells, flags, numeric, tiers
from tests.helpers import cell, create_df

CELL_SCHEMA = "struct<text:string,kind:string>"


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (*inputs, expected) test cases."""

    def assert_cases(function, input_types, cases):
        names = [f"argument_{position}" for position in range(len(input_types))]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(names, input_types, strict=True)
        )
        result_df = create_df(spark, schema, [case[:-1] for case in cases]).select(
            function(*map(F.col, names))
        )
        assert [
            (*case[:-1], row[0])
            for case, row in zip(cases, result_df.collect(), strict=True)
        ] == cases

    return assert_cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numbers_and_counts(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    number_cases = [
        ("20", 20),
        (" 20.0\t", 20),
        ("1e2", 100),
        (".5", 0.5),
        ("5.", 5),
        ("+4", 4),
        ("\xa07\n", 7),
    ]
    invalid_inputs = [
        None,
        "",
        " ",
        "-",
        ".",
        "<16",
        "45%",
        "1,000",
        "1_000",
        "1d",
        "0x1A",
        "NaN",
        "inf",
        "５８",
        "1e999",
        "4 5",
    ]
    check(
        cells.read_number,
        ["string"],
        number_cases + [(text, None) for text in invalid_inputs],
    )
    count_cases = [
        ("19.9", 19),
        ("-1.9", -1),
        ("2147483647.5", 2147483647),
        ("2147483648", None),
        ("-", None),
    ]
    check(cells.parse_count, ["string"], count_cases)


def test_trims_all_whitespace_characters(check):
    check(
        cells.read_number,
        ["string"],
        [(f"{space}3{space}", 3) for space in cells.WHITE_SPACE],
    )


def test_long_malformed_number_returns_null(check):
    check(
        cells.read_number,
        ["string"],
        [("1" * 200_000 + "x", None), (" " * 200_000 + "x", None)],
    )


@given(
    st.lists(st.text("0123456789.eE+- \xa0", max_size=6), min_size=200, max_size=200)
)
def test_number_parsing_matches_python_float(check, texts):
    def parse(text):
        try:
            return value if math.isfinite(value := float(text)) else None
        except ValueError:
            return None

    check(cells.read_number, ["string"], [(text, parse(text)) for text in texts])


def test_read_percent_scales_text_fractions_but_not_numeric_cells(check):
    cases = {
        " 45.5% ": 45.5,
        "45.5 %": 45.5,
        "0.5": 50,
        "1%": 100,
        "-5": -500,
        "-": None,
        "%": None,
        0.5: 0.5,
        1: 1,
    }
    null_cases = [
        (None, None),
        ({"text": None, "kind": "int"}, None),
        ({"text": "0.5", "kind": None}, 50),
    ]
    check(
        cells.read_percent,
        [CELL_SCHEMA],
        [(cell(value), expected) for value, expected in cases.items()] + null_cases,
    )
    check(cells.read_percent, [CELL_SCHEMA], [({"text": "45%", "kind": "float"}, None)])


def test_trust_percent_sign_prevents_scaling(check):
    cases = [(cell("1%"), 1), (cell("0.5 %"), 0.5), (cell("0.5"), 50)]
    check(
        lambda column: cells.read_percent(column, trust_percent_sign=True),
        [CELL_SCHEMA],
        cases,
    )


def test_read_score_scales_only_float_fractions(check):
    cases = [
        (0.5, 50),
        (1.0, 100),
        (58.0, 58),
        (-0.25, -25),
        (1, 1),
        ("0.5", 0.5),
        ("58.2%", None),
        (None, None),
    ]
    check(
        cells.read_score,
        [CELL_SCHEMA],
        [(cell(value), expected) for value, expected in cases],
    )


def test_formats_numbers_as_text(check):
    cases = [
        (10.0, "10"),
        (900000000014.0, "900000000014"),
        (-0.0, "0"),
        (2.5, "2.5"),
        (math.nan, None),
        (None, None),
    ]
    check(cells.number_as_text, ["double"], cases)


def test_rating_maps_to_lowest_matching_tier(check):
    tier_functions = [
        tiers.tier_label,
        tiers.tier_bucket,
        tiers.tier_rank,
        tiers.tier_rank_nullable,
    ]
    cases = [
        (
            "priority improvement plan",
            ("Priority Improvement", "Priority Improvement", 2, 2),
        ),
        ("Priority\xa0Improvement Plan", ("Improvement", "Improvement", 3, 3)),
        ("Performance,\nwas TURNAROUND", ("Turnaround", "Turnaround", 1, 1)),
        ("Insufficient; last rated Performance", ("Performance", "Performance", 4, 4)),
        ("Insufficient State Data", ("Insufficient Data", "Other/Insufficient", 0, 0)),
        ("İmprovement", ("Other", "Other/Insufficient", 0, None)),
        (None, ("Other", "Other/Insufficient", 0, None)),
    ]
    check(
        lambda rating: F.struct(*[function(rating) for function in tier_functions]),
        ["string"],
        cases,
    )


def test_flags_small_groups(check):
    check(flags.small_n_flag, ["int"], [(19, 1), (20, 0), (None, 1)])
    check(
        lambda n: flags.small_n_flag(n, Rules(min_group_size=10)),
        ["int"],
        [(9, 1), (10, 0)],
    )


def test_growth_flags_have_strict_bounds(check):
    check(
        flags.growth_bright_spot,
        ["int", "int"],
        [(56, 39, 1), (55, 39, 0), (56, 40, 0), (None, 1, 0)],
    )
    check(
        flags.achievement_without_growth,
        ["int", "int"],
        [(39, 61, 1), (39, 60, 0), (40, 61, 0), (1, None, 0)],
    )


def test_completeness(check):
    check(
        flags.missing_count, ["int", "int"], [(0, 0, 0), (None, 0, 1), (None, None, 2)]
    )
    status_cases = [
        (None, 1, "Incomplete - No Composite"),
        (0, 1, "Flag - Small N"),
        (0, 0, "Complete"),
    ]
    check(flags.data_status, ["int", "int"], status_cases)


def test_anomalies_ignore_floating_point_noise(check):
    check(
        flags.anomaly_flag,
        ["double"],
        [(1.9999999999999996, 1), (-2.0, 1), (1.999999, 0), (None, 0)],
    )
    check(
        flags.anomaly_direction,
        ["int", "int"],
        [(1, 1, "spike"), (1, 0, "drop"), (1, -1, "drop"), (0, 9, "")],
    )


def test_percentages_round_half_away_from_zero(check):
    check(
        numeric.fraction_to_percent,
        ["double"],
        [(0.5705, 57.1), (0.2855, 28.6), (-0.0025, -0.3), (None, None)],
    )
    check(numeric.percent_of, ["int", "int"], [(1, 4, 25), (0, 0, None)])


def test_functions_accept_column_names(spark):
    df = create_df(spark, "a string, b string", [("1", "2")])
    assert tuple(df.select(*map(cells.read_number, "aba")).first()) == (1, 2, 1)
