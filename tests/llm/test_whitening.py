import itertools
import math

import numpy as np
import pytest

from tableferry.llm import bidiagonal, whitening
from tableferry.llm.bidiagonal import (
    PANEL_SIZE,
    bidiagonalise,
    dqds,
    apply_reflectors,
    right_singular_pairs,
)
from tableferry.llm.whitening import WhiteningModel, fit_whitening
from tests.llm.corpus import records
from tests.support import configured, create_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, count INT, mean INT, length INT"
SPECTRA = {
    "spread": np.linspace(1, 2, 24),
    "graded": np.logspace(0, -9, 24),
    "all equal": np.ones(24),
    "two values": 1.0 + np.arange(24) % 2,
    "nearly equal": 1 + 1e-11 * np.arange(24),
    "low rank": 1.0 * (np.arange(24) < 3),
    "single": np.ones(1),
}


def create_vectors_df(spark, vectors, partitions=3):
    rows = [
        (vec_id, None if vector is None else list(vector), 1, 2, 3)
        for vec_id, vector in enumerate(vectors)
    ]
    return create_df(spark, SCHEMA, rows).repartition(partitions)


@pytest.mark.parametrize("scale", [1e-150, 1.0, 1e150])
@pytest.mark.parametrize("name", SPECTRA)
def test_svd_recovers_known_spectrum(name, scale):
    spectrum = SPECTRA[name]
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0] for _ in range(2)
    )
    matrix = left * spectrum @ right
    values, vectors = right_singular_pairs(scale * matrix, len(matrix), scale * 1e-12)
    rank = np.count_nonzero(spectrum)
    assert values / scale == pytest.approx(np.sort(spectrum)[::-1], abs=1e-13)
    assert vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-12)
    assert matrix.T @ matrix @ vectors == pytest.approx(
        vectors * (values[:rank] / scale) ** 2, abs=1e-12
    )


@pytest.mark.parametrize(
    "size", [0, 1, 2, PANEL_SIZE, PANEL_SIZE + 1, 3 * PANEL_SIZE + 5]
)
@pytest.mark.parametrize("density", [0.02, 1.0])
def test_blocked_householder_reflections_bidiagonalise_matrix(size, density):
    rng = np.random.default_rng(size)
    matrix = rng.standard_normal((size, size)) * (rng.random((size, size)) < density)
    diagonal, superdiagonal, reflectors = bidiagonalise(matrix)
    banded = np.diag(diagonal) + np.diag(superdiagonal, 1)[:size, :size]
    rotation = apply_reflectors(np.eye(size), reflectors)
    assert np.allclose(rotation.T @ rotation, np.eye(size), rtol=0, atol=1e-13)
    assert np.allclose(
        (matrix @ rotation).T @ (matrix @ rotation),
        banded.T @ banded,
        rtol=0,
        atol=1e-11,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_svd_handles_large_matrix_with_repeated_singular_values(name):
    spectrum = np.resize(SPECTRA[name], 5 * PANEL_SIZE)
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0] for _ in range(2)
    )
    matrix = left * spectrum @ right
    rank = np.count_nonzero(spectrum)
    values, vectors = right_singular_pairs(matrix, len(matrix), 1e-12)
    assert values == pytest.approx(np.sort(spectrum)[::-1], abs=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), rtol=0, atol=1e-11)
    assert np.allclose(
        matrix.T @ matrix @ vectors, vectors * values[:rank] ** 2, rtol=0, atol=1e-11
    )


@pytest.mark.parametrize("spread", [0.3, 1e-8])
def test_dqds_converges_quickly_without_failed_shifts_even_for_clustered_values(
    monkeypatch, spread
):
    def capture_sweep(*args):
        sweeps.append(original_transform(*args))
        return sweeps[-1]

    original_transform = bidiagonal._transform
    sweeps = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(bidiagonal, "_transform", capture_sweep)
    dqds(*bidiagonalise(np.eye(100) + spread * rng.standard_normal((100, 100)))[:2])
    assert all(sweeps) and len(sweeps) < 6 * 100


def test_singular_vectors_are_correct_for_sparse_matrices_with_repeated_values():
    rng = np.random.default_rng(0)
    entries = itertools.product((-1, 0, 1), repeat=6)
    small_matrices = [
        np.array([[a, b, c], [0, d, e], [0, 0, f]]) for a, b, c, d, e, f in entries
    ]
    larger_matrices = [
        np.triu(rng.choice([-1, 0, 1], (size, size), p=[0.05, 0.9, 0.05]))
        for size in [5, 8, 16] * 200
    ]
    for matrix in [*small_matrices, *larger_matrices]:
        values, vectors = right_singular_pairs(matrix, len(matrix), 1e-9)
        rank = np.linalg.matrix_rank(matrix)
        assert np.allclose(vectors.T @ vectors, np.eye(rank), rtol=0, atol=1e-11)
        assert np.allclose(
            matrix.T @ matrix @ vectors,
            vectors * values[:rank] ** 2,
            rtol=0,
            atol=1e-11,
        )


def test_tiny_singular_values_retain_relative_precision():
    diagonal = np.logspace(0, -60, 12)[np.random.default_rng(1).permutation(12)]
    squared_values = dqds(diagonal, diagonal[:-1] / 3)
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_fit_matches_eigendecomposition_across_partitions_and_batches(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 1e6
    points = np.vstack([points, np.tile(points[0], (200, 1))])
    variances, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(6)]
    )
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :1:-1
    ]

    monkeypatch.setattr(whitening, "FAN_IN", 2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        df = create_vectors_df(spark, points, partitions=7)
        model = fit_whitening(df, components=4)
        actual = records(
            df.select("vec_id", model.whiten().alias("whitened")).orderBy("vec_id")
        )
    assert np.array([row["whitened"] for row in actual]) == pytest.approx(
        expected, abs=1e-7
    )
    assert model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-8
    )
    assert model.count == 600 and model.identity_error(
        df
    ) < 1e-8 < model.identity_error(df.where("vec_id < 50"))


def test_whitens_component_too_small_to_recover_from_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    points = (
        rng.standard_normal((300, 3))
        * [1, 1e-4, 1e-10]
        @ np.linalg.qr(rng.standard_normal((3, 3)))[0]
    )
    model = fit_whitening(create_vectors_df(spark, points))
    assert (
        len(model.variances) == 3
        and model.identity_error(create_vectors_df(spark, points)) < 1e-4
    )


def test_skips_invalid_vectors_and_drops_constant_dimension(spark):
    valid_vectors = [
        [1.0, 0.1, 0.0],
        [-1.0, 0.1, 0.0],
        [0.0, 0.1, 1.0],
        [0.0, 0.1, -1.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [math.inf, 1.0, 2.0],
        [1.0, -math.inf, 2.0],
        [5.0] * 9000,
    ]
    df = create_vectors_df(spark, [*invalid_vectors, *valid_vectors], partitions=1)
    model = fit_whitening(df, components=8)
    actual = [
        whitened
        for _, whitened in df.select("vec_id", model.whiten())
        .orderBy("vec_id")
        .collect()
    ]
    assert actual[: len(invalid_vectors)] == [None] * len(
        invalid_vectors
    ) and model.explained == pytest.approx([0.5, 0.5])
    assert np.cov(
        np.array(actual[len(invalid_vectors) :]).T, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    "rows",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 50],
    ids=["empty", "null", "one", "equal"],
)
def test_zero_variance_input_has_no_components(spark, rows):
    model = fit_whitening(create_vectors_df(spark, rows))
    assert (
        len(model.explained) == 0
        and model.identity_error(create_vectors_df(spark, rows)) == 0
    )
    assert [
        row[0]
        for row in create_vectors_df(spark, rows).select(model.whiten()).collect()
    ] == [row and [] for row in rows]


@pytest.mark.parametrize(
    "points",
    [np.random.default_rng(4).standard_normal((30, 3)), []],
    ids=["spread", "empty"],
)
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, points):
    model = fit_whitening(create_vectors_df(spark, points), components=2)
    model.save(spark, str(tmp_path / "fit"))
    loaded_model = WhiteningModel.load(spark, str(tmp_path / "fit"))
    assert all(
        np.array_equal(value, getattr(loaded_model, name))
        for name, value in vars(model).items()
    )
    before, after = (
        create_vectors_df(spark, [[1.0, 2.0, 3.0]], partitions=1)
        .select(model.whiten(), loaded_model.whiten())
        .first()
    )
    assert before == after
