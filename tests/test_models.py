"""Fitted models against their objectives and planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.operators import models as MD


def test_logistic_reaches_the_weighted_l2_optimum(spark):
    rng = np.random.default_rng(11)
    n, k = 400, 3
    x = rng.standard_normal((n, k))
    y = (x @ np.array([1.5, -1.0, 0.0]) + 0.5 * rng.standard_normal(n) > 1.0).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(n)],
                               "stay_id long, label int, a double, b double, c double")
    fit = MD.fit_logistic(df, ["a", "b", "c"])
    w, b = fit.coefficients.toArray(), fit.intercept
    c = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = w + (c * (p - y)) @ x
    grad_b = np.sum(c * (p - y))
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3
    assert w[0] > 0 > w[1]


def test_forest_recovers_planted_signal(spark):
    rng = np.random.default_rng(5)
    n = 300
    x = rng.standard_normal((n, 2))
    y = (x[:, 0] > 0.8).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)],
                               "stay_id long, label int, signal double, noise double")
    fit = MD.fit_forest(df, ["signal", "noise"], trees=20, depth=4)
    imp = dict(MD.importance_table(fit, ["signal", "noise"]))
    assert imp["signal"] > imp["noise"]
    scored = MD.positive_score(fit, df, ["signal", "noise"])
    acc = scored.select(F.avg(((F.col("pred_proba") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_forest_rows_remember_the_node_they_have_reached(spark):
    df = spark.createDataFrame([(i, i % 2, float(i % 7)) for i in range(40)], "stay_id long, label int, x double")
    assert MD.fit_forest(df, ["x"], trees=2, depth=2).getCacheNodeIds()


def test_fits_get_no_more_partitions_than_cores(spark, monkeypatch):
    cores, seen = spark.sparkContext.defaultParallelism, {}
    for learner in (MD.LogisticRegression, MD.RandomForestClassifier, MD.GBTClassifier):
        def fit(self, data, learner=learner, fit=learner.fit):
            seen[learner.__name__] = data.count(), data.rdd.getNumPartitions()
            return fit(self, data)
        monkeypatch.setattr(learner, "fit", fit)
    df = spark.createDataFrame([(i, i % 2, float(i % 7)) for i in range(400)], "stay_id long, label int, x double").repartition(4 * cores)
    MD.fit_logistic(df, ["x"])
    MD.fit_forest(df, ["x"], trees=2, depth=2)
    MD.fit_boosted(df, df, ["x"], patience=2, maxDepth=2, maxIter=5)
    assert len(seen) == 3 and all(rows == 400 and partitions <= cores for rows, partitions in seen.values())


def test_smote_neighbours_are_exact_and_classes_balance(spark):
    from riskflow.operators import smote as SM
    rng = np.random.default_rng(3)
    pos = rng.standard_normal((40, 3))
    neg = rng.standard_normal((100, 3)) + 3
    rows = [(i, 1, list(map(float, v))) for i, v in enumerate(pos)] + \
           [(100 + i, 0, list(map(float, v))) for i, v in enumerate(neg)]
    df = spark.createDataFrame(rows, "stay_id long, label int, features array<double>")
    nn = SM.nearest_neighbours(df.where("label = 1"), 5, block_rows=7).collect()
    for q in range(40):
        d = np.sum((pos - pos[q]) ** 2, axis=1)
        d[q] = np.inf
        want = sorted(range(40), key=lambda j: (d[j], j))[:5]
        got = [r["nid"] for r in sorted((r for r in nn if r["qid"] == q), key=lambda r: r["rank"])]
        assert got == want
    out = SM.smote(df, k=5).collect()
    assert sum(1 for r in out if r["label"] == 1) == sum(1 for r in out if r["label"] == 0) == 100
    for r in out:
        if r["synthetic"]:
            x, y = pos[r["source_id"]], pos[r["neighbour_id"]]
            u = (np.array(r["features"]) - x) / np.where(y - x == 0, 1, y - x)
            assert np.allclose(u, u[0], atol=1e-9) and -1e-9 <= u[0] <= 1 + 1e-9


def test_tree_shap_matches_brute_force_shapley():
    from itertools import combinations
    from math import factorial

    from riskflow.operators.treeshap import Tree, leaf_tables, shapley_values

    def grown(rng, depth):
        """A random tree over four inputs that tests some of them several times."""
        nodes = []

        def grow(cover, depth):
            at = len(nodes)
            nodes.append([-1, -1, int(rng.integers(4)), rng.standard_normal(), rng.random(), cover])
            if depth and cover > 1:
                left = int(rng.integers(1, cover))
                nodes[at][:2] = grow(left, depth - 1), grow(cover - left, depth - 1)
            return at

        grow(60, depth)
        return Tree(*(np.array(c) for c in zip(*nodes, strict=True)))

    def cond(t, x, s, j=0):
        if t.left[j] < 0:
            return t.value[j]
        f = t.feature[j]
        if f in s:
            return cond(t, x, s, t.left[j] if x[f] <= t.threshold[j] else t.right[j])
        return (t.cover[t.left[j]] * cond(t, x, s, t.left[j]) + t.cover[t.right[j]] * cond(t, x, s, t.right[j])) / t.cover[j]

    rng = np.random.default_rng(6)
    trees, weights = [grown(rng, depth) for depth in (0, 1, 3, 7)], [1.0, 2.0, 0.5, 1.5]
    rows = rng.standard_normal((20, 4))
    rows[0, trees[1].feature[0]] = trees[1].threshold[0]
    found = shapley_values(leaf_tables(trees, weights), rows)
    for x, phi in zip(rows, found, strict=True):
        for i in range(4):
            want = 0.0
            for k in range(4):
                for s in combinations([j for j in range(4) if j != i], k):
                    w = factorial(k) * factorial(3 - k) / factorial(4)
                    want += w * sum(u * (cond(t, x, {*s, i}) - cond(t, x, set(s))) for t, u in zip(trees, weights, strict=True)) / 5
            assert abs(phi[i] - want) < 1e-12
        full = sum(u * (t.predict(x) - t.base()) for t, u in zip(trees, weights, strict=True)) / 5
        assert abs(phi.sum() - full) < 1e-12


def test_tree_shap_shares_work_between_rows_in_the_same_intervals():
    from time import perf_counter

    from riskflow.operators.treeshap import Tree, leaf_tables, shapley_values

    def full(rng, depth, inputs):
        inner, size = 2 ** depth - 1, 2 ** (depth + 1) - 1
        at, cover = np.arange(size), np.ones(size)
        cover[inner:] = rng.integers(2, 50, size - inner)
        for node in reversed(range(inner)):
            cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
        left, right = (np.where(at < inner, 2 * at + side, -1) for side in (1, 2))
        return Tree(left, right, rng.integers(0, inputs, size), rng.standard_normal(size), rng.random(size), cover)

    def seconds(rows):
        took = []
        for _ in range(3):
            start = perf_counter()
            shapley_values(tables, rows)
            took.append(perf_counter() - start)
        return min(took)

    rng = np.random.default_rng(9)
    tables = leaf_tables([full(rng, 9, 30) for _ in range(3)], [1.0, 2.0, 1.0])
    rows = rng.standard_normal((4000, 30))
    few = rows[:16]
    assert np.allclose(shapley_values(tables, rows)[:16], np.vstack([shapley_values(tables, row[None]) for row in few]), rtol=0, atol=1e-12)
    assert seconds(rows) / len(rows) < seconds(few) / len(few) / 2


def test_boosting_outlasts_a_plateau_shorter_than_its_patience():
    falling = [1.0, 0.9, 0.8]
    assert MD.best_round([*falling, *[0.85] * 49, 0.7, *[0.75] * 10]) == (53, False)
    assert MD.best_round([*falling, *[0.85] * 50, 0.7]) == (3, True)
    assert MD.best_round([*falling, *[0.8] * 50]) == (3, True)


def test_boosted_trees_end_at_their_best_round(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((300, 2))
    y = (x[:, 0] + 0.8 * rng.standard_normal(300) > 0.5).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(300)], "stay_id long, label int, a double, b double")
    train, val = df.where("stay_id < 200"), df.where("stay_id >= 200")
    model, losses = MD.fit_boosted(train, val, ["a", "b"], patience=4, maxDepth=2, stepSize=0.3)
    kept, settled = MD.best_round(losses, 4)
    assert settled and model.getNumTrees == kept < len(losses)
    held_out = MD.assemble(MD.with_balanced_weight(val, fitted=train), ["a", "b"])
    assert model.evaluateEachIteration(held_out) == pytest.approx(losses[:kept])


def test_the_best_rounds_of_a_boosted_fit_are_kept_without_another_fit(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((300, 2))
    y = (x[:, 0] + 0.8 * rng.standard_normal(300) > 0.5).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(300)], "stay_id long, label int, a double, b double")
    fit, tried = MD.GBTClassifier.fit, []

    def counted(self, data):
        tried.append(self.getMaxIter())
        return fit(self, data)

    monkeypatch.setattr(MD.GBTClassifier, "fit", counted)
    model, losses = MD.fit_boosted(df.where("stay_id < 200"), df.where("stay_id >= 200"), ["a", "b"], patience=4, maxDepth=2, stepSize=0.3)
    assert model.getNumTrees < len(losses) and tried == sorted(set(tried)) and tried[-1] == len(losses)


def test_random_search_is_seeded_and_marks_best(spark):
    from riskflow.operators.tuning import sample_settings, tune
    space = {"depth": ("int", 2, 6), "rate": ("log", 0.01, 0.3), "sub": ("uniform", 0.5, 1.0),
             "kind": ("choice", ["a", "b"])}
    a, b = sample_settings(space, 5, 1), sample_settings(space, 5, 1)
    assert a == b and all(2 <= s["depth"] <= 6 and 0.01 <= s["rate"] <= 0.3 for s in a)
    out = tune(spark, lambda s: -abs(s["depth"] - 4) - s["rate"], space, trials=6, seed=3).collect()
    best = [r for r in out if r["is_best"]]
    assert len(best) == 1 and best[0]["score"] == max(r["score"] for r in out)


def test_pipeline_scoring_matches_model_probabilities(spark):
    from riskflow.operators import models as MDL
    from riskflow.plans.preprocessing import _fitted
    from tests.conftest import data_dir
    pp, fm = _fitted(spark, data_dir("sf0.01"))
    wide = pp.transform_wide(fm)
    fit = MDL.fit_logistic(wide.where("split = 'train'"), pp.kept)
    got = {r["stay_id"]: r for r in MDL.score_with_pipeline(fm, pp, fit, pp.kept, "1", "logistic").collect()}
    want = {r["stay_id"]: r["pred_proba"] for r in MDL.positive_score(fit, wide, pp.kept).collect()}
    assert got.keys() == want.keys()
    for k, p in want.items():
        assert got[k]["risk_score"] == round(p, 4) and got[k]["error"] is None
        assert got[k]["risk_level"] == ("HIGH" if p >= 0.2 else "MEDIUM" if p >= 0.1 else "LOW")


def test_class_weights_of_validation_rows_come_from_training_rows(spark):
    from riskflow.operators.models import with_balanced_weight
    train = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    val = spark.createDataFrame([(1,), (1,), (0,)], "label int")
    got = sorted(tuple(r) for r in with_balanced_weight(val, fitted=train).collect())
    assert got == [(0, pytest.approx(4 / 6)), (1, 2.0), (1, 2.0)]


def test_a_failing_family_leaves_the_comparison_whole(spark):
    from riskflow.plans import training
    from tests.conftest import data_dir

    def fit(spark, root, name):
        if name != "logistic":
            raise RuntimeError(f"no {name} today")
        return training._family_fit(spark, root, name)

    board = training.compare_families(spark, data_dir("sf0.01"), fit)
    rows = board.collect()
    assert len(rows) == 3 * len(training.FAMILIES) and {r.split for r in rows} == {"train", "val", "test"}
    for r in rows:
        if r.model_name == "logistic":
            assert r.error is None and r.n > 0 and len(r.explanation) == 10 and 0 <= r.brier <= 1
        else:
            assert r.error == f"RuntimeError: no {r.model_name} today" and r.n is None and r.explanation is None


def test_permuting_the_planted_input_costs_most(spark):
    from riskflow.plans.training import permutation_drops
    rng = np.random.default_rng(12)
    x = rng.standard_normal((240, 3))
    y = (x[:, 1] > 0.8).astype(int)
    rows = spark.createDataFrame([(i, int(y[i]), x[i].tolist()) for i in range(240)], "stay_id long, label int, x array<double>")
    drops = permutation_drops(rows, [0.1, 2.0, 0.0], repeats=6).collect()
    mean = [np.mean([r["drop"] for r in drops if r.j == j]) for j in range(3)]
    assert len(drops) == 18 and mean[1] > 0.5 and abs(mean[0]) < 0.1 and mean[2] == pytest.approx(0, abs=1e-12)
    assert len({round(r["drop"], 9) for r in drops if r.j == 1}) > 1
