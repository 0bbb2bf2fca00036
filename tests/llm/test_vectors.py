"""Tests for lossless binary encoding of vectors and for vector validation."""

import pyarrow as pa
import pytest

from leaselens.llm.vectors import VectorBytes, is_valid_vector
from tests.helpers import values
from tests.llm.corpus import make_jvm_df


@pytest.mark.parametrize(
    ("kind", "vectors", "entry_bytes"),
    [
        ("bigint", [[1_000_000, 1_000_255], [1_000_007, 1_000_007]], 1),
        ("bigint", [[1_000_000, 1_000_255], [1_000_007]], 4),
        ("bigint", [[-(2**63), 2**63 - 1], [0, -1]], 8),
        ("smallint", [[-128, 128], []], 2),
        ("tinyint", [[-128, 127]], 1),
        ("int", [[], []], 1),
        ("float", [[0.5, -(2.0**100)], [0.25]], 8),
    ],
)
def test_vectors_round_trip_with_narrowest_encoding(spark, kind, vectors, entry_bytes):
    df = make_jvm_df(
        spark, list(enumerate(vectors)), f"vec_id bigint, vector array<{kind}>"
    )
    codec = VectorBytes.covering(df)
    encoded = [bytes(vector) for _, vector in sorted(codec.encode(df).collect())]

    assert {len(vector) for vector in encoded} == {codec.width * entry_bytes}
    assert codec.decode(pa.array(encoded)).tolist() == [
        vector + [0] * (codec.width - len(vector)) for vector in vectors
    ]


def test_equal_vectors_have_equal_bytes(spark):
    df = make_jvm_df(
        spark, [([1.0, 0.0],), ([1.0, -0.0],), ([1.0],)], "vector array<double>"
    )
    assert VectorBytes.covering(df).encode(df).distinct().count() == 1


def test_valid_vector_contains_only_finite_values(spark):
    invalid_vectors = [
        None,
        [None],
        [1.0, None],
        *([1.0, float(text)] for text in ("nan", "inf", "-inf")),
        [None, float("nan")],
    ]
    df = make_jvm_df(
        spark,
        list(enumerate([[], [1e308, -1e308], *invalid_vectors])),
        "vec_id bigint, vector array<double>",
    )
    result_df = df.withColumn("usable", is_valid_vector("vector")).orderBy("vec_id")
    assert values(result_df, "usable") == [True, True] + [False] * len(invalid_vectors)
