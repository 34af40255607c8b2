import math

import numpy as np
import pytest

from lumaframe.llm import jobs
from lumaframe.llm.embedding_whitening import EmbeddingWhitening
from lumaframe.llm.jacobi import orthogonalize_columns, pivoted_cholesky, principal_axes
from tests.llm.support import get_executed_plan, with_clashing_columns
from tests.support.tables import read_rows, collect_rows, is_close


def create_vectors_df(spark, rows: list[tuple], element_type: str = "double"):
    schema = f"vec_id bigint, embedding array<{element_type}>"
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(3))


def make_invalid_vectors(dim: int) -> list:
    zeros = [0.0] * (dim - 1)
    return [
        None,
        [],
        zeros,
        [None, *zeros],
        [math.nan, *zeros],
        [*zeros, -math.inf],
        [0.5] * 50_000,
    ]


def reference_whitening(
    train: np.ndarray, values: np.ndarray, n_components: int
) -> tuple:
    """Return whitened ``values`` and explained variance ratios using LAPACK and our sign convention."""
    values = values - train[0]
    train = train - train[0]
    variances, axes = np.linalg.eigh(np.cov(train.T, bias=True))
    top_variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(n_components)])
    return (values - train.mean(axis=0)) @ axes / np.sqrt(
        top_variances
    ), top_variances / variances.sum()


@pytest.mark.parametrize(
    ("rows", "length"), [(200, 1), (200, 2), (200, 33), (9, 20), (0, 3)]
)
def test_cholesky_factor_is_triangular_and_jacobi_rotation_yields_eigenvectors(
    rows, length
):
    values = np.random.default_rng(5).normal(size=(rows, length)) * np.arange(
        1, length + 1
    )
    scatter = values.T @ values
    rank = min(rows, length)
    order, factor = pivoted_cholesky(scatter)
    assert factor.shape == (length, rank) and not np.triu(factor, 1).any()
    assert (np.diff(np.diag(factor)) <= 0).all()
    for columns in (factor, orthogonalize_columns(factor)):
        assert is_close(columns @ columns.T, scatter[order][:, order], 1e-7)

    eigenvalues, axes = principal_axes(scatter)
    assert is_close(eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank])
    assert is_close(axes.T @ axes, np.eye(rank), 1e-13) and is_close(
        scatter @ axes, axes * eigenvalues, 1e-7
    )


def test_whitening_handles_tiny_and_repeated_eigenvalues():
    values = np.random.default_rng(6).normal(size=(500, 8)) * 0.03 ** np.arange(8)
    for scatter in (values.T @ values, np.eye(5), np.eye(4) + 1):
        eigenvalues, axes = principal_axes(scatter)
        matrix = axes / np.sqrt(eigenvalues)
        assert is_close(matrix.T @ scatter @ matrix, np.eye(len(scatter)), 1e-10)


def test_whitening_matches_lapack_with_large_mean_and_skips_invalid_vectors(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e9
    # A third of the rows are duplicates of a single vector.
    values = np.concatenate([values, values[[0] * 100]])
    df = create_vectors_df(
        spark, list(enumerate(values.tolist() + make_invalid_vectors(6)))
    )
    model = EmbeddingWhitening.fit(df, components=4)
    whitened = [
        vector for _, vector in sorted(df.select("vec_id", model.transform()).collect())
    ]
    expected, variance_ratios = reference_whitening(values, values, 4)
    assert is_close(whitened[:300], expected, 1e-11) and whitened[300:] == [None] * 7
    assert (
        is_close(model.explained, variance_ratios) and model.identity_error(df) < 1e-12
    )
    assert model.identity_error(df.filter("vec_id < 20")) > 0.1


def test_drops_zero_variance_components(spark):
    low_rank_rows = [
        (n, [n % 7 / 3, 5.0, n % 5 * 0.1, n % 7 / 3 - n % 5 * 0.1]) for n in range(100)
    ]
    model = EmbeddingWhitening.fit(create_vectors_df(spark, low_rank_rows))
    assert model.components.shape == (4, 2) and model.explained.sum() == pytest.approx(
        1
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_job_returns_no_rows_when_input_has_no_variance(spark, tmp_path, rows):
    create_vectors_df(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_job_fits_on_distinct_quantized_vectors_and_outputs_every_valid_row(
    spark, small, tmp_path
):
    embeddings = [row["embedding"] for row in read_rows(small, "embeddings")]
    valid_vectors = embeddings + embeddings[:1] * 200
    rows = list(enumerate(valid_vectors + make_invalid_vectors(64) + [[3e38] * 64]))
    create_vectors_df(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = jobs.whiten_embeddings(spark, str(tmp_path))
    assert get_executed_plan(result).count("whiten(") == 1

    quantized = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    whitened, variance_ratios = reference_whitening(distinct, quantized, 16)
    actual = collect_rows(result, "vec_id", "component")
    assert [tuple(row.values())[:4] for row in actual] == [
        (n, component, len(distinct), deviation)
        for n, deviation in enumerate(deviations)
        for component in range(1, 17)
    ]
    assert is_close([row["whitened"] for row in actual], whitened)
    assert is_close(
        [row["explained"] for row in actual], np.tile(variance_ratios, len(quantized))
    )
    (error,) = {row["identity_error"] for row in actual}
    assert 0 < error < 1e-12
