"""Tests comparing whitening with a singular value decomposition of the full matrix."""

import math

import numpy as np
import pytest

from dugout.llm.jobs import whitened_embeddings
from dugout.llm.tables import EMBEDDINGS
from dugout.llm.whitening import Whitening, fit_whitening
from dugout.storage import materialize
from tests.support import dicts, query_duckdb

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def make_embeddings_df(spark, vectors, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return materialize(
        spark.createDataFrame(list(enumerate(vectors)), schema).coalesce(3)
    )


def make_vectors_with_stddevs(stddevs, count=400, seed=0):
    """Return zero-mean vectors with exactly these standard deviations along random axes, and the axes."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, len(stddevs)))
    left_singular_vectors = np.linalg.qr(noise - noise.mean(axis=0))[0]
    axes = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2))[0]
    return (left_singular_vectors * stddevs * math.sqrt(count)) @ axes, axes


def test_recovers_low_variance_components_lost_by_covariance_method(spark):
    stddevs = np.logspace(0, -11, 12)
    matrix, axes = make_vectors_with_stddevs(stddevs)
    covariance_eigenvalues = np.linalg.eigvalsh(matrix.T @ matrix / len(matrix))[::-1]
    assert not np.allclose(covariance_eigenvalues, stddevs**2, rtol=0.5, atol=0)

    df = make_embeddings_df(spark, matrix.tolist())
    whitening = fit_whitening(df)
    np.testing.assert_allclose(whitening.variances, stddevs**2, rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(whitening.components @ axes.T), np.eye(12), atol=1e-5
    )
    assert whitening.identity_error(df) < 1e-4


def test_large_mean_does_not_reduce_precision(spark):
    matrix = make_vectors_with_stddevs([3.0, 2.0, 1.0])[0] + 1e8
    whitening = fit_whitening(make_embeddings_df(spark, matrix.tolist()))
    np.testing.assert_allclose(whitening.variances, [9, 4, 1], rtol=1e-7)
    np.testing.assert_allclose(
        whitening.leading(2).explained, [9 / 14, 4 / 14], rtol=1e-7
    )


def test_skips_invalid_vectors_pads_short_ones_and_drops_zero_variance_components(
    spark,
):
    valid_vectors = [[2.0, 0.0, 0.0], [-2.0], [], [], [0.0, 1.0], [0.0, -1.0, 0.0]]
    df = make_embeddings_df(spark, valid_vectors + INVALID_VECTORS).selectExpr(
        "*", "1 AS vector", "2 AS cell", "3 AS value"
    )
    whitening = fit_whitening(df)
    assert whitening.count == 6
    np.testing.assert_allclose(whitening.variances, [8 / 6, 2 / 6])
    np.testing.assert_allclose(whitening.components, np.eye(3)[:2], atol=1e-12)
    whitened = dict(df.select("vec_id", whitening.whiten("embedding")).collect())
    assert whitened[1] == pytest.approx([-math.sqrt(3), 0]) and whitened[2] == [0, 0]
    assert [whitened[vec_id] for vec_id in range(6, 11)] == [None] * 5


def test_handles_tied_variances_and_more_dimensions_than_rows(spark):
    df = make_embeddings_df(spark, np.eye(9)[:4].tolist())
    whitening = fit_whitening(df)
    np.testing.assert_allclose(whitening.variances, [0.25] * 3)
    assert whitening.identity_error(df) < 1e-10


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.1, 0.7]] * 3])
def test_result_is_empty_with_fewer_than_two_distinct_valid_vectors(
    spark, tmp_path, vectors
):
    df = make_embeddings_df(spark, vectors, "float")
    assert not len(fit_whitening(make_embeddings_df(spark, vectors)).components)
    df.write.parquet(EMBEDDINGS.path(tmp_path))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def assert_job_matches_brute_force(spark, data_dir):
    quantized_by_id = {
        row["vec_id"]: tuple(math.floor(256 * value) for value in row["embedding"])
        for row in query_duckdb(data_dir, "FROM embeddings WHERE embedding IS NOT NULL")
        if all(value is not None and math.isfinite(value) for value in row["embedding"])
    }
    distinct_vectors = np.array(sorted(set(quantized_by_id.values())))
    count = len(distinct_vectors)
    totals = distinct_vectors.sum(axis=0).tolist()
    mean = distinct_vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct_vectors - mean, full_matrices=False
    )
    axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]

    rows = dicts(whitened_embeddings(spark, data_dir))
    assert sorted((row["vec_id"], row["component"]) for row in rows) == [
        (vec_id, component)
        for vec_id in sorted(quantized_by_id)
        for component in (1, 2, 3, 4)
    ]
    for row in rows:
        vector, component_index = quantized_by_id[row["vec_id"]], row["component"] - 1
        assert row["n"] == count and row["identity_error"] < 1e-12
        assert row["deviation"] == sum(
            (count * x - total) ** 2 for x, total in zip(vector, totals)
        )
        expected_whitened = (
            (vector - mean)
            @ axes[component_index]
            * math.sqrt(count)
            / singular_values[component_index]
        )
        assert row["whitened"] == pytest.approx(expected_whitened, abs=1e-9)
        assert row["explained"] == pytest.approx(
            singular_values[component_index] ** 2 / (singular_values**2).sum()
        )


def test_job_matches_brute_force_on_stored_embeddings(spark, small_tables):
    assert_job_matches_brute_force(spark, small_tables)


def test_job_fits_on_deduplicated_vectors_and_keeps_duplicates_in_output(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).normal(size=(40, 6)).tolist()
    vectors += [vectors[0]] * 30 + [
        [0.0] * 6,
        [-0.0] * 6,
        [1e-4] * 6,
        [-1e-4] * 6,
        *INVALID_VECTORS,
    ]
    make_embeddings_df(spark, vectors, "float").write.parquet(EMBEDDINGS.path(tmp_path))
    assert_job_matches_brute_force(spark, str(tmp_path))


@pytest.mark.parametrize("count", [0, 20])
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, count):
    df = spark.range(count).selectExpr("array(sin(id), cos(id), id / 7d) AS embedding")
    fitted = fit_whitening(df).leading(2)
    fitted.save(spark, f"{tmp_path}/fit")
    loaded = Whitening.load(spark, f"{tmp_path}/fit")
    assert all(
        np.array_equal(vars(loaded)[name], value)
        for name, value in vars(fitted).items()
    )
