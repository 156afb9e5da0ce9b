"""Profiling figures and bounded streaming state against NumPy and plain recomputation, on made-up rows."""
import json

import numpy as np
import pytest

from riskflow.operators import profile


def test_density_equals_numpy(spark):
    rng = np.random.default_rng(1)
    a, b = np.round(rng.standard_normal(300), 1), 1e6 * rng.random(300)
    table = [(i, float(x), None if i % 3 else float(y), 5.0) for i, (x, y) in enumerate(zip(a, b, strict=True))]
    found = profile.density(spark.createDataFrame(table, "stay_id long, a double, b double, constant double").repartition(3)).collect()
    assert len(found) == 400
    for name, values in (("a", a), ("b", b[::3])):
        rows = sorted((r.point, r.x, r.density) for r in found if r.feature == name)
        grid, h = np.linspace(values.min(), values.max(), 200), values.std(ddof=1) * len(values) ** -0.2
        want = np.exp(-((grid[:, None] - values) / h) ** 2 / 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
        assert np.allclose([r[1] for r in rows], grid) and np.allclose([r[2] for r in rows], want, rtol=1e-12)


def test_correlations_keep_their_digits(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal(500)
    columns = {"large": 1e9 + x, "small": 1e-9 * (x + rng.standard_normal(500)), "constant": np.full(500, 0.1), "gaps": np.where(x > 1, np.nan, x ** 2)}
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values(), strict=True)], list(columns)).repartition(4)
    found = {(r.feature_a, r.feature_b): r.r for r in profile.correlation_matrix(table).collect()}
    for a in columns:
        for b in columns:
            both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
            if "constant" in (a, b):
                assert found[a, b] is None
            else:
                assert found[a, b] == pytest.approx(np.corrcoef(columns[a][both], columns[b][both])[0, 1], abs=1e-6)
