"""Tests comparing rank-one updates and whitening with a dense eigendecomposition on synthetic vectors."""

import numpy as np
import pytest

from schoolmark.llm import rank_one, whitening
from schoolmark.llm.rank_one import add_outer_product, solve_secular_equation
from schoolmark.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from tests.helpers import create_df, rows_of
from tests.llm.corpora import corpus

RNG = np.random.default_rng(0)
UPDATES = {
    "generic": RNG.normal(size=(200, 24)),
    "low rank": RNG.normal(size=(100, 3)) @ RNG.normal(size=(3, 24)),
    "tied eigenvalues": np.tile(np.linalg.qr(RNG.normal(size=(24, 24)))[0], (3, 1)),
    "nearly tied": np.vstack(
        [np.diag(1 + 1e-14 * np.arange(24)), RNG.normal(size=(5, 24))]
    ),
    "along axes": np.vstack([np.eye(24), np.zeros((2, 24)), np.eye(24)[::2]]),
    "graded columns": RNG.normal(size=(100, 24)) * np.logspace(-12, 6, 24),
    "graded rows": RNG.normal(size=(100, 24)) * 10.0 ** RNG.integers(-90, 90, (100, 1)),
    "one dimension": RNG.normal(size=(10, 1)),
}


def embeddings(spark, vectors):
    return corpus(
        spark, [(None, None, vector) for vector in vectors], "embedding array<double>"
    )


@pytest.mark.parametrize("group_cells", [rank_one.GROUP_CELLS, 100])
@pytest.mark.parametrize("case", UPDATES)
def test_eigendecomposition_stays_accurate_after_each_update(
    monkeypatch, case, group_cells
):
    monkeypatch.setattr(rank_one, "GROUP_CELLS", group_cells)
    size = UPDATES[case].shape[1]
    eigenvalues = np.zeros(size)
    eigenvectors = np.eye(size)
    matrix = np.zeros((size, size))
    for update in UPDATES[case]:
        eigenvalues, eigenvectors = add_outer_product(eigenvalues, eigenvectors, update)
        matrix += np.outer(update, update)

        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-13
        assert (
            np.abs((eigenvectors * eigenvalues) @ eigenvectors.T - matrix).max()
            <= 1e-13 * eigenvalues[-1]
        )
        assert (
            np.abs(eigenvalues - np.linalg.eigvalsh(matrix)).max()
            <= 1e-13 * eigenvalues[-1]
        )


def test_secular_solver_preserves_precision_for_root_near_pole():
    _, distances = solve_secular_equation(np.array([1.0, 2.0]), np.array([1e-28, 1.0]))

    assert distances[0, 0] == pytest.approx(-0.5e-28, rel=1e-12, abs=0)


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (11, 3)])
def test_distributed_fit_matches_global_covariance(
    spark, configure, monkeypatch, partitions, fan_in
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(1)
    # The data has a large offset, a third of the rows are identical, and partition means differ.
    matrix = 1e6 + rng.normal(size=(600, 20)) @ rng.normal(size=(20, 20))
    matrix[:200] = matrix[0]
    df = embeddings(spark, matrix.tolist()).repartitionByRange(partitions, "embedding")
    variances, components = np.linalg.eigh(np.cov(matrix.T, bias=True))

    model = fit_whitening(df, n_components=5)

    assert model.n == 600
    assert np.allclose(
        model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert np.allclose(
        np.abs(model.components.T @ components[:, :-6:-1]), np.eye(5), rtol=0, atol=1e-9
    )
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    assert np.allclose(whitened.T @ whitened / 600, np.eye(5), rtol=0, atol=1e-12)
    assert identity_error(df, model) < 1e-12
    assert identity_error(
        embeddings(spark, (2 * matrix).tolist()), model
    ) == pytest.approx(3, rel=1e-3)


@pytest.mark.parametrize("dimensions", [3, 200])
def test_single_and_multi_batch_blocks_match_global_covariance(
    spark, configure, dimensions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    rng = np.random.default_rng(2)
    # The mean drifts from batch to batch.
    matrix = rng.normal(size=(500, dimensions)) + np.linspace(0, 3, 500)[:, None]
    variances, components = np.linalg.eigh(np.cov(matrix.T, bias=True))

    model = fit_whitening(
        embeddings(spark, matrix.tolist()).coalesce(2), n_components=3
    )

    assert np.allclose(model.variances, variances[:-4:-1], rtol=1e-12, atol=0)
    assert np.allclose(
        np.abs(model.components.T @ components[:, :-4:-1]), np.eye(3), rtol=0, atol=1e-9
    )


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e300, 1.0],
    ]
    df = embeddings(spark, valid_vectors + invalid_vectors)

    result_df = whiten(df, fit_whitening(df))

    assert result_df.columns == df.columns
    whitened = [
        vector and np.round(np.array(vector) / np.sqrt(2), 9).tolist()
        for (vector,) in rows_of(result_df, "whitened")
    ]
    assert whitened[: len(invalid_vectors)] == [None] * len(invalid_vectors)
    assert sorted(whitened[len(invalid_vectors) :]) == [
        [-1, 0],
        [0, -1],
        [0, 1],
        [1, 0],
    ]


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7, 1e6]] * 7, 0),
        ([[step, 2.0 * step, 5.0] for step in range(9)], 1),
        (np.vstack([np.eye(3), -np.eye(3)]).tolist(), 3),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = embeddings(spark, vectors)

    model = fit_whitening(df)

    assert len(model.variances) == n_components
    assert identity_error(df, model) < 1e-12
    assert [
        len(vector or []) for (vector,) in rows_of(whiten(df, model), "whitened")
    ] == [n_components] * len(vectors)


def test_integers_are_summed_exactly(spark):
    vectors = [[10**15 + step * step, -step] for step in range(101)]

    model = fit_whitening(
        create_df(spark, "counts array<long>", [(vector,) for vector in vectors]),
        column="counts",
    )

    sums = [
        101 * int(origin) + int(residual)
        for origin, residual in zip(model.origin, model.excess, strict=True)
    ]
    assert sums == [sum(entries) for entries in zip(*vectors, strict=True)]


@pytest.mark.parametrize("vectors", [UPDATES["generic"].tolist(), [[1.0] * 24] * 2, []])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, vectors):
    model = fit_whitening(embeddings(spark, vectors), n_components=5)
    new_df = embeddings(spark, [None, [1.0], *UPDATES["low rank"][:1].tolist()])

    model.save(spark, str(tmp_path / "fit"))
    loaded_model = Whitening.load(spark, str(tmp_path / "fit"))

    assert all(map(np.array_equal, loaded_model, model))
    assert rows_of(whiten(new_df, loaded_model), "whitened") == rows_of(
        whiten(new_df, model), "whitened"
    )
