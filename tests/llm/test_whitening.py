"""Tests that whitening matches a dense eigendecomposition, including for ill-conditioned and degenerate spectra."""

from itertools import product

import numpy as np
import pytest

from leaselens.llm import queries, whitening
from leaselens.llm.subspace import compute_top_eigenpairs
from leaselens.llm.whitening import Whitening, fit_whitening
from tests.llm.corpus import fail_first_task_attempt, make_jvm_df, with_extra_columns

SPECTRA = {
    "flat": np.linspace(68, 58, 64),
    "wide and flat": np.linspace(68, 58, 400),
    "steep": 10.0 ** -np.linspace(0, 40, 64),
    "one giant": np.append(1e9, np.linspace(2, 1, 99)),
    "few directions": np.append([5, 3, 1], np.zeros(61)),
    "many equal": np.append(np.full(100, 2.0), np.linspace(1.9, 1, 100)),
    "all equal": np.ones(64),
    "low outlier": np.append(np.linspace(68, 58, 99), 0),
    "nothing": np.zeros(64),
    "narrow": np.linspace(3, 1, 16),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum)))
    ).Q
    matrix = rotation * spectrum @ rotation.T
    eigenpairs = compute_top_eigenpairs(matrix.__matmul__, len(spectrum), 16)

    assert np.abs(eigenpairs.values - spectrum[:16]).max() <= 1e-13 * spectrum[0]
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= 1e-13 * spectrum[0]
    )
    assert np.abs(eigenpairs.vectors.T @ eigenpairs.vectors - np.eye(16)).max() < 1e-13
    assert eigenpairs.passes < (30 if name == "flat" else 150)


def test_raises_when_eigenpairs_do_not_converge():
    with pytest.raises(RuntimeError, match="certified"):
        compute_top_eigenpairs(
            np.diag(SPECTRA["wide and flat"]).__matmul__, 400, 16, max_passes=3
        )


def test_edge_case_embeddings_match_dense_decomposition(spark, tmp_path):
    points = np.random.default_rng(2).standard_normal((300, 56)).astype(np.float32)
    points[200:], points[1, 50:] = points[0], 0
    rows = [
        (vec_id, point[: 50 if vec_id == 1 else None].tolist())
        for vec_id, point in enumerate(points)
    ]
    rows += [
        (-1, None),
        (-2, [None] * 56),
        (-3, [float("nan")] * 56),
        (-4, [float("inf")] * 99),
    ]
    embeddings_df = with_extra_columns(
        make_jvm_df(spark, rows, "vec_id bigint, embedding array<float>"),
        "vector",
        "n",
        "whitened",
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    quantized = np.floor(64 * points.astype(float)).astype(np.int64)
    distinct_vectors = np.unique(quantized, axis=0)
    variances, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    )
    expected = (
        (quantized - distinct_vectors.mean(axis=0))
        @ eigenvectors[:, :16]
        / np.sqrt(variances[:16])
    )
    actual = {
        name: result[name].to_numpy().reshape(300, 16) for name in result.column_names
    }

    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == 200
    ).all()
    assert (
        actual["deviation"].T
        == np.square(200 * quantized - distinct_vectors.sum(axis=0)).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-10
    )
    assert np.allclose(
        actual["explained"], variances[:16] / variances.sum(), rtol=1e-12, atol=0
    )
    assert actual["identity_error"].max() < 1e-12


def test_tree_aggregation_and_task_retries_do_not_affect_fit(
    spark, scattered, monkeypatch
):
    points = np.random.default_rng(3).standard_normal((40, 3)) + 1e6
    monkeypatch.setattr(whitening, "_ENTRIES_PER_TASK", 20)
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    model = fit_whitening(
        fail_first_task_attempt(
            make_jvm_df(
                spark, [(point.tolist(),) for point in points], "vector array<double>"
            )
        )
    )
    assert np.allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1],
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, [], []], [None, [], []]),
        ([[7, 7], [7, 7]], [[], []]),
        ([[2**60, 5, 0], [2**60 + 2, 5], None], [[-1.0], [1.0], None]),
    ],
)
def test_component_count_is_limited_to_covariance_rank(spark, vectors, expected):
    df = make_jvm_df(
        spark, list(enumerate(vectors)), "vec_id bigint, vector array<bigint>"
    )
    whitened_df = df.select("vec_id", fit_whitening(df).whiten("vector"))
    assert [point for _, point in sorted(whitened_df.collect())] == [
        vector and pytest.approx(vector) for vector in expected
    ]


@pytest.mark.parametrize("vectors", [[], [[2**60, 1], [2**60 + 3, 5], [2**60 + 1, -7]]])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, vectors):
    model = fit_whitening(
        make_jvm_df(spark, list(zip(vectors)), "vector array<bigint>")
    )
    path = f"{tmp_path}/fit.json"
    model.save(spark, path)
    loaded_model = Whitening.load(spark, path)
    new_df = make_jvm_df(spark, [([2**60 + 2, 4],)], "vector array<bigint>")
    before, after = new_df.select(
        model.whiten("vector").alias("before"), loaded_model.whiten("vector")
    ).first()

    assert loaded_model.centre == model.centre and np.array_equal(
        loaded_model.components, model.components
    )
    assert after == (pytest.approx(before, rel=1e-14) if vectors else None)
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_deviation_is_null_on_int64_overflow(spark):
    df = make_jvm_df(spark, [([-(2**40)],), ([0],), ([2**40],)], "vector array<bigint>")
    assert {
        row[0]
        for row in df.select(fit_whitening(df).centre.deviation("vector")).collect()
    } == {0, None}


@pytest.mark.parametrize(
    ("count", "mean"), [(1, 0), (7, 2**62), (10**9, -(10**12)), (3, 2**63 - 1)]
)
def test_deviations_match_arbitrary_precision_up_to_int64_limit(spark, count, mean):
    centroid = whitening.Centroid(count, (count * mean - count // 2,) * 3)
    boundary = 3_037_000_499 // count
    offsets = [
        0,
        1,
        -1,
        boundary // 2,
        boundary - 1,
        boundary,
        boundary + 1,
        -boundary,
        -boundary - 1,
        -(2**32),
    ]
    vectors = [
        [mean + offset for offset in triple]
        for triple in product(offsets, repeat=3)
        if mean + max(triple) < 2**63
    ]
    exact_deviations = [
        sum((count * entry - centroid.sums[0]) ** 2 for entry in vector)
        for vector in vectors
    ]

    invalid_vectors = [None, [mean, None, mean], [mean] * 4]
    df = make_jvm_df(
        spark,
        list(enumerate(vectors + invalid_vectors)),
        "vec_id bigint, vector array<bigint>",
    )
    actual = [
        deviation
        for _, deviation in sorted(
            df.select("vec_id", centroid.deviation("vector")).collect()
        )
    ]
    assert (
        actual
        == [total if total < 2**63 else None for total in exact_deviations] + [None] * 3
    )
