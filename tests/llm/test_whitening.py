from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import whitening


@pytest.mark.parametrize("spread", [1, 300, 2**40, 2**63 - 1])
def test_bit_planes_give_exact_products(spread):
    rng = np.random.default_rng(1)
    block = rng.integers(-spread, spread, (150, 5), np.int64, endpoint=True)
    expected = block.astype(object).T @ block.astype(object)
    assert (whitening.cross_products(block) == expected).all()
    assert [whitening.unpack(whitening.pack(v)).tolist() for v in block] == block.tolist()


def plain_statistics(vectors):
    """Exact covariance of the different vectors, by fractions."""
    kept = sorted({tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for v in vectors})
    n, sums = len(kept), [sum(c) for c in zip(*kept)]
    centred = [[x - Fraction(s, n) for x, s in zip(v, sums)] for v in kept]
    return n, sums, np.array([[float(sum(a * b for a, b in zip(p, q)) / n) for q in zip(*centred)] for p in zip(*centred)])


@pytest.mark.parametrize("offset", [0, 5000])
def test_whitened_vectors_have_unit_covariance(spark, offset):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + offset).astype(np.float32).tolist()
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0] * 7]
    rows = [(i, v, 0.5) for i, v in enumerate([*vectors, *vectors[:50]])] + [(1000 + i, v, None) for i, v in enumerate(bad)]
    # The table has a column named like one of the result.
    df = spark.createDataFrame([*rows, (None, vectors[0], None)], "vec_id long, embedding array<float>, whitened double")
    found = whitening.whiten_embeddings(df.repartition(5)).toPandas()
    n, sums, covariance = plain_statistics(vectors)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 351 * 4 and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    for number in range(1, 5):
        part = found[(found["component"] == number) & found["vec_id"].notna()].sort_values("vec_id")
        x = np.floor(np.array([*vectors, *vectors[:50]]) * 256)
        expected = (x - np.array(sums) / n) @ axes[:, -number] / np.sqrt(values[-number])
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"] * sign, expected, atol=1e-6)
        assert np.allclose(part["explained"], values[-number] / values.sum(), rtol=1e-9)
        exact = [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
        assert [int(d) for d in part["deviation"]] == exact


def test_few_dimensions_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(9)], schema)
    found = whitening.whiten_embeddings(line)
    assert found.agg(F.count("*"), F.max("component"), F.round(F.max("explained"), 9)).first()[:] == (9, 1, 1.0)


def test_numbers_beyond_64_bits_do_not_stop_it(spark):
    rows = [(i, [float(i % 3), 1e300 if i == 4 else -1e300 if i == 5 else 0.0]) for i in range(9)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("component = 1").count() == 9
    assert found.first().identity_error < 1e-4
