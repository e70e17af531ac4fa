import os
from fractions import Fraction

import numpy as np
import pytest

from eventlens.llm.whitening import common_ones, planes, whiten, whitened_vectors


def _exact(rows):
    """Count, sums and covariance of distinct rows by plain fractions."""
    fit = sorted(set(map(tuple, rows)))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, n) for s in sums]
    cov = [[sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in fit) / n for j in range(len(sums))] for i in range(len(sums))]
    return n, sums, np.array([[float(c) for c in row] for row in cov])


def _check(found, rows, components=4):
    n, sums, cov = _exact([x for _, x in rows])
    values, axes = np.linalg.eigh(cov)
    got = {(r[0], r.component): r for r in found}
    assert len(got) == len(found) == len(rows) * components
    mean = np.array(sums) / n
    for k in range(components):
        axis, value = axes[:, -1 - k], values[-1 - k]
        want = np.array([(np.array(x) - mean) @ axis / value**0.5 for _, x in rows])
        have = np.array([got[i, k + 1].whitened for i, _ in rows])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6
        assert list({r.explained for r in found if r.component == k + 1}) == pytest.approx([value / np.trace(cov)])
    for i, x in rows:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        assert got[i, 1].deviation == (deviation if deviation < 2**63 else None) and got[i, 1].n == n
    assert max(r.identity_error for r in found) < 1e-8


def test_common_ones_give_all_products():
    x = np.random.default_rng(1).integers(0, 1000, (777, 5))
    ones = common_ones(planes(x, 10))
    assert np.array_equal(sum(ones[w] << w for w in range(len(ones))), x.T @ x)


@pytest.mark.parametrize("scale", [1, 300, 10**6])
def test_equals_exact_fractions(spark, scale):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 6)) * scale * np.arange(1, 7) + 5 * scale).round().astype(int).tolist()
    rows = list(enumerate(x + x[:1] * 200 + x[5:9]))  # many copies of one vector count once
    _check(whiten(spark.createDataFrame(rows, "id long, x array<long>").repartition(5)).collect(), rows)


def test_odd_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id long, x array<long>, component string")
    assert whiten(frame([]).drop("component")).count() == 0
    assert whiten(frame([(1, [2, 3], ""), (2, [2, 3], ""), (3, None, "")]).drop("component")).count() == 0
    line = whiten(frame([(1, [0, 0], ""), (None, [2, 2], ""), (1, [0, 0], "")]).drop("component")).collect()
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1, 1, 1]) and {r.component for r in line} == {1}
    with pytest.raises(ValueError):
        whiten(frame([(1, [2, 3], ""), (2, [2], "")]))


def test_all_embeddings(spark, root, odd_root):
    for folder in (root, odd_root):
        table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").collect()
        rows = [(r.vec_id, [int(np.floor(256 * float(c))) for c in r.embedding]) for r in table
                if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
        if len({i for i, _ in rows}) == len(rows):
            _check(whitened_vectors(spark, folder).collect(), rows)
        else:
            assert whitened_vectors(spark, folder).count() == 4 * len(rows)
