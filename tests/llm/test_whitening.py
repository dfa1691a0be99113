"""Tests for whitening, checked against an eigendecomposition of the full covariance matrix."""

import numpy as np
import pytest

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.embeddings import make_embeddings_df, make_invalid_vector_rows
from tests.llm.texts import write_tables
from whistlebook.llm.corpus import read_table
from whistlebook.llm.queries import whitened_embeddings
from whistlebook.llm.whitening import fit_whitening, leading_components

SPECTRA = {
    "flat": np.linspace(58, 68, 64),
    "steep": 0.5 ** np.arange(64),
    "one outlier": [1e8, *np.linspace(58, 68, 63)],
    "a constant direction": [0, *np.linspace(58, 68, 63)],
    "low rank": [0] * 54 + [*range(1, 11)],
    "all equal": [3] * 64,
    "repeated among many": [9, 9, 9, *(5 / np.arange(1, 398))],
    "one dimension": [2],
}


def search(variances, n_components):
    """Return the leading variances, components, covariance and scan count for a matrix with the given spectrum."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(variances),) * 2)
    )
    matrix = np.sqrt(variances)[:, None] * rotation
    scans = []

    def compute_products(vector):
        scans.append(projection := matrix @ vector)
        return projection @ matrix, projection @ projection

    eigenpairs = leading_components(
        compute_products,
        len(variances),
        sum(variances),
        n_components,
        1e-11 * sum(variances),
    )
    return *eigenpairs, matrix.T @ matrix, len(scans)


def assert_matches_reference_whitening(result, rows, n_components):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    x = (
        np.floor(64 * np.array([vector for _, vector in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled_diffs = len(x) * x - x.sum(axis=0)
    centred = scaled_diffs / len(x)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    actual = collect_sorted_rows(
        result,
        "component",
        "vec_id",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )
    assert len(actual) == n_components * len(x)
    for k in range(1, n_components + 1):
        component_rows = actual[(k - 1) * len(x) : k * len(x)]
        assert [row[:4] for row in component_rows] == [
            (k, vec_id, len(x), diff @ diff)
            for (vec_id, _), diff in zip(rows, scaled_diffs)
        ]
        whitened, explained, errors = np.array([row[4:] for row in component_rows]).T
        expected = centred @ eigenvectors[:, -k] / np.sqrt(eigenvalues[-k])
        assert whitened == pytest.approx(
            np.sign(whitened @ expected) * expected, abs=1e-8
        )
        assert explained == pytest.approx(
            eigenvalues[-k] / eigenvalues.sum(), rel=1e-10
        )
        assert errors.max() < 1e-10


@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_eigenvectors_to_double_precision(name):
    variances, components, covariance, _ = search(SPECTRA[name], 32)
    expected = sorted(filter(None, SPECTRA[name]), reverse=True)[:32]
    assert variances == pytest.approx(expected, abs=1e-13 * expected[0], rel=0)
    assert components @ components.T == pytest.approx(np.eye(len(expected)), abs=1e-13)
    assert components @ covariance == pytest.approx(
        variances[:, None] * components, abs=1e-12 * expected[0]
    )


def test_leading_components_converge_in_few_scans():
    assert search(1 / np.arange(1, 769), 8)[-1] < 80
    assert search(SPECTRA["flat"], 32)[-1] <= 64


def test_whitened_corpus_embeddings_match_reference(spark, corpus_dir):
    rows = collect_rows(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
    )
    assert_matches_reference_whitening(whitened_embeddings(spark, corpus_dir), rows, 32)


def test_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    rows = [
        (vec_id, [*vector, 0.25])
        for vec_id, vector in enumerate(
            np.random.default_rng(0).normal(size=(12, 3)).tolist()
        )
    ]
    rows += [rows[0], (None, [1.0, 2.0, -3.0, 0.25])]
    folder = write_tables(
        tmp_path,
        embeddings=make_embeddings_df(spark, rows + make_invalid_vector_rows(4)),
    )
    assert_matches_reference_whitening(whitened_embeddings(spark, folder), rows, 3)


def test_fitted_model_whitens_unseen_vectors(spark):
    model = fit_whitening(
        make_embeddings_df(spark, enumerate([[1, 5], [5, 5], [3, 4], [3, 6]]), "int"),
        "embedding",
        1,
    )
    unseen = make_embeddings_df(
        spark, enumerate([[3.0, 0.0], [7.0, 9.0], None, [1.0], [1.0, None]])
    )
    actual = [
        row[1]
        for row in collect_sorted_rows(
            unseen.select("vec_id", model.whiten("embedding"))
        )
    ]
    assert actual == [
        [pytest.approx(0, abs=1e-12)],
        [pytest.approx(4 / 2**0.5)],
        None,
        None,
        None,
    ]


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    folder = write_tables(
        tmp_path, embeddings=make_embeddings_df(spark, enumerate([[-1e12], [1e12]]))
    )
    actual = collect_sorted_rows(
        whitened_embeddings(spark, folder), "vec_id", "deviation", "whitened"
    )
    assert actual == [(0, None, pytest.approx(-1)), (1, None, pytest.approx(1))]


@pytest.mark.parametrize("vectors", [[], [None, [None]], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = make_embeddings_df(spark, enumerate(vectors))
    assert (
        collect_rows(whitened_embeddings(spark, write_tables(tmp_path, embeddings=df)))
        == []
    )
    model = fit_whitening(df, "embedding", 2)
    assert collect_rows(df.select(model.whiten("embedding"))) == [
        ([] if model.n else None,)
    ] * len(vectors)
