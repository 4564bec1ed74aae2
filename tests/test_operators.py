"""Tests for DataFrame operators against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from schoolmark.functions.cells import CELL_SCHEMA
from schoolmark.operators import filters, joins
from schoolmark.operators.cleaning import (
    MissingColumnError,
    clean_percent,
    conform_columns,
)
from schoolmark.operators.dedup import keep_first, keep_last
from schoolmark.operators.graph import connected_components
from schoolmark.operators.ordered import (
    range_blocks,
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from schoolmark.operators.reshape import pivot_counts, unpivot_by_pattern
from schoolmark.operators.statistics import (
    group_zscore,
    histogram,
    least_squares,
    sigma_clip,
)
from tests.helpers import assert_same_rows, reference_sigma_clip, create_df, rows_of


def test_conform_columns_casts_types_and_adds_optional_columns(spark):
    raw_df = create_df(
        spark,
        "code double, a double, b int, c string, n string, other int",
        [(10.0, 0.5, 1, "0.5", "x", 3)],
    )
    types = {
        "code": StringType(),
        "a": CELL_SCHEMA,
        "b": CELL_SCHEMA,
        "c": CELL_SCHEMA,
        "n": IntegerType(),
        "d": CELL_SCHEMA,
    }

    conformed_df = conform_columns(raw_df, "sheet", types, optional={"d"})

    assert rows_of(clean_percent(conformed_df, "abcd")) == [
        ("10", 0.5, 1, 50, None, 3, None)
    ]
    with pytest.raises(MissingColumnError, match="sheet lacks required columns: d"):
        conform_columns(raw_df, "sheet", types)


def test_deduplication_keeps_entire_rows(spark):
    rows = [(2, "a", 5, 5), (1, "a", None, 1), (3, "a", 9, None), (4, None, 0, 0)]
    df = create_df(spark, "row_order int, key string, x int, y int", rows).repartition(
        3
    )

    assert rows_of(keep_first(df, ["key"])) == [rows[1], rows[3]]
    assert rows_of(keep_last(df, ["key"])) == [rows[2], rows[3]]


def test_filter_flagged_by_flag_and_direction(spark):
    scores_df = create_df(
        spark,
        "is_anomaly int, anomaly_direction string",
        [(0, ""), (1, "drop"), (1, "spike")],
    )

    assert rows_of(filters.filter_flagged(scores_df, flagged=False)) == [(0, "")]
    assert rows_of(filters.filter_flagged(scores_df, direction="spike")) == [
        (1, "spike")
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    keys = list(itertools.product(["a", "", None], [1, None]))
    df = create_df(spark, "k string, n int", [*keys, ("a", 1), ("z", 1)])
    lookup_df = create_df(
        spark,
        "k string, n int, found int",
        [(*key, i) for i, key in enumerate([*keys, ("", 1)])],
    )

    assert_same_rows(
        joins.lookup(df, lookup_df, ["k", "n"], how),
        df.join(lookup_df, ["k", "n"], how),
    )


def test_unpivot_by_pattern(spark):
    wide_df = create_df(
        spark,
        "id int, `y20 (a.b)` string, y21 int, note string",
        [(1, "x", None, "n"), (2, None, 4, "n")],
    )

    long_df = unpivot_by_pattern(wide_df, ["id"], r"y\d\d", "name", "value")

    assert rows_of(long_df) == [(1, "y20 (a.b)", "x"), (2, "y21", "4")]
    assert rows_of(unpivot_by_pattern(wide_df, ["id"], "absent", "name", "value")) == []


def test_pivoted_counts_are_zero_filled(spark):
    counts_df = create_df(
        spark, "year int, tier string, n int", [(1, "a", 2), (2, "b", 3)]
    )

    assert rows_of(
        pivot_counts(counts_df, ["year"], "tier", {"a": "n_a", "b": "n_b"})
    ) == [(1, 2, 0), (2, 0, 3)]


@given(
    st.sets(
        st.tuples(st.sampled_from("ab"), st.text("00112 \né🦉", max_size=6)),
        min_size=150,
        max_size=200,
    )
)
def test_lag_is_correct_across_range_blocks(spark, rows):
    sorted_rows = sorted(rows)
    expected = [
        (key, code, prev_row[1] if prev_row[0] == key else None)
        for prev_row, (key, code) in itertools.pairwise([(None, None), *sorted_rows])
    ]
    df = create_df(spark, "key string, code string", rows)

    block_id = range_blocks(df, ["key"], ["code"], one_in=1)

    assert df.select(block_id).distinct().count() > 30
    assert_same_rows(
        with_previous(df, ["key"], ["code"], {"before": "code"}, block_id), expected
    )


@pytest.mark.parametrize("coalesce", [True, False])
def test_running_totals_and_row_numbers_across_partitions(spark, configure, coalesce):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    rng = random.Random(3)
    rows = sorted(
        (rng.choice("aaaaaabc"), position, rng.randint(-5, 5))
        for position in range(600)
    )
    df = create_df(spark, "key string, position int, amount int", rows).repartition(5)
    expected = [
        (*row, sum(other[2] for other in rows if other[0] == row[0] and other <= row))
        for row in rows
    ]

    assert_same_rows(
        with_running_totals(df, ["key"], ["position"], {"total": F.col("amount")}),
        expected,
    )
    assert_same_rows(
        with_row_numbers(df, [], [F.desc("position")], "n"),
        [(*row, 600 - row[1]) for row in rows],
    )


@pytest.mark.parametrize("max_broadcast_rows", [100, 1])
def test_group_zscore(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    expected = (
        [(1, 0.0, -0.5)] * 4 + [(1, 10.0, 2.0), (2, 7.0, None)] + [(3, 0.1, None)] * 21
    )
    df = create_df(
        spark, "year int, change double", [row[:2] for row in expected]
    ).repartition(4)

    assert_same_rows(group_zscore(df, ["year"], "change"), expected)


@pytest.mark.parametrize("max_broadcast_rows", [100, 1])
def test_sigma_clip_matches_reference(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(5)
    groups = {
        "masked": [rng.gauss(0, 1) for _ in range(80)]
        + [9.0, -40.0, 300.0, 300.0, 1e4],
        "ends equal": [1.5] * 30 + [50.0],
        "exactly three": [0.0] * 9 + [1.0],
        "alone": [4.0],
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    expected = [
        (name, x, *clip_result)
        for name, values in groups.items()
        for x, clip_result in zip(values, reference_sigma_clip(values), strict=True)
    ]

    assert max(row[2] or 0 for row in expected) >= 4
    assert_same_rows(sigma_clip(df, ["name"], "x", limit=3).drop("zscore"), expected)


@pytest.mark.parametrize(
    "values", [[0.0, 10.0], [3.0, 3.0], [-2.0, -1.0, -1.0, 0.0, 0.5, 2.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=4)
    df = create_df(spark, "x double", [(value,) for value in [*values, None]])

    assert_same_rows(
        histogram(df, "x", 4),
        [(n + 1, edges[n], edges[n + 1], counts[n]) for n in range(4)],
    )


@pytest.mark.parametrize("size", [1, 2, 3, 60])
def test_least_squares_with_collinear_and_constant_predictors(spark, size):
    a, b, noise = np.random.default_rng(size).random((3, size))
    predictors = np.column_stack([a, b, a + 2 * b, np.full(size, 0.1)])
    target = 40 * a - 7 * b + noise
    design_matrix = np.column_stack([np.ones(size), predictors])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
    df = create_df(
        spark,
        "a double, b double, c double, d double, y double",
        np.column_stack([predictors, target]),
    )

    result_df = df.select("y", least_squares(df, "abcd", "y"))

    assert_same_rows(result_df, zip(target, fitted, strict=True))


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    graphs = [
        [(n, n + 1) for n in range(150)],
        [(1000, 1000 + n) for n in range(200)],
        [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)],
    ]
    edges_df = create_df(
        spark, "a int, b int", [*itertools.chain(*graphs), (3000, 3000)]
    )

    result_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )

    assert sorted(row.nodes for row in result_df.collect()) == [
        sorted(set(itertools.chain(*graph))) for graph in graphs
    ]
