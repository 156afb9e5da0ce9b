"""Recalibration, dashboard figures and the whole extraction run (scores and labels are made up for the tests)."""

import json
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskflow.operators.calibrate import recalibrate
from riskflow.operators.evaluate import by_attribute, split_metrics
from riskflow.plans import extraction, jobs, scoring, splits
from tests.conftest import data_dir


def pooled(points):
    """Isotonic values of (score, label) pairs by pooling neighbours that fall."""
    by_score = defaultdict(list)
    for score, label in points:
        by_score[score].append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append([[score], sum(by_score[score]), len(by_score[score])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


def test_recalibration_equals_pooling(spark):
    rng = random.Random(21)
    val = [(m, s, int(rng.random() < s)) for m in "ab" for s in (round(rng.random(), 2) for _ in range(400))]
    val += [("c", 0.1, 0), ("c", 0.2, 1), ("c", 0.3, 0)]
    test = [(m, s) for m in "abcd" for s in (0.0, 0.15, 0.333, 0.5, 1.0)]
    found = recalibrate(spark.createDataFrame(val, "model_name string, pred_proba double, label int"),
                        spark.createDataFrame(test, "model_name string, pred_proba double")).collect()
    assert len(found) == len(test)
    for r in found:
        knots = sorted(pooled([(s, y) for m, s, y in val if m == r.model_name]).items())
        if not knots:
            assert r.calibrated is None
            continue
        below = [k for k in knots if k[0] <= r.pred_proba] or knots[:1]
        above = [k for k in knots if k[0] >= r.pred_proba] or knots[-1:]
        (x0, y0), (x1, y1) = below[-1], above[0]
        expected = y0 if x0 >= x1 else y0 + (y1 - y0) * (r.pred_proba - x0) / (x1 - x0)
        assert r.calibrated == pytest.approx(expected, abs=1e-9)
    assert [r.calibrated for r in found if (r.model_name, r.pred_proba) == ("c", 0.15)] == [pytest.approx(0.25)]


def test_split_metrics_by_hand(spark):
    rows = [("val", 1, 0.9), ("val", 0, 0.8), ("val", 1, 0.3), ("val", 0, 0.1), ("train", 0, 0.5)]
    found = {r.split: r for r in split_metrics(spark.createDataFrame(rows, "split string, label int, score double"), 0.5).collect()}
    val, train = found["val"], found["train"]
    assert (val.n, val.positives, val.auroc, val.precision, val.recall, val.specificity) == (4, 2, 0.75, 0.5, 0.5, 0.5)
    assert val.auprc == pytest.approx(0.5 + 0.5 * 2 / 3) and val.brier == pytest.approx((0.01 + 0.64 + 0.49 + 0.01) / 4)
    assert [(b.n, b.mean_true) for b in val.calibration_curve] == [(1, 0.0), (1, 1.0), (1, 0.0), (1, 1.0)]
    assert train.auroc is None and train.auprc is None and train.calibration_curve is None and train.recall == 0


def test_groups_ignore_case_and_outer_blanks(spark):
    rows = [("m", 0.3, 1, " White\t"), ("m", 0.1, 1, "WHITE"), ("m", 0.2, 0, "  "), ("m", 0.1, 0, None)]
    df = spark.createDataFrame(rows, "model_name string, pred_proba double, label int, race string")
    found = {r.group_value: (r.stays, r.caught, r.recall, r.precision) for r in by_attribute(df, {"race": F.col("race")}, 0.2).collect()}
    assert found == {"WHITE": (2, 1, 0.5, 1.0), None: (2, 0, None, 0.0)}


def test_extraction_run_fills_from_training_stays_only(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "run")
    found = defaultdict(dict)
    for r in jobs.run_full_extraction(spark, root, out).collect():
        found[r.feature][r.stay_id] = r
    matrix = {r.stay_id: r for r in extraction.feature_matrix(spark, root).collect()}
    split = {r.stay_id: r.split for r in splits.temporal_split(spark, root).collect()}
    assert list(found) and set(found) == set(extraction.feature_columns())
    for feature, cells in found.items():
        assert set(cells) == set(matrix)
        train = [float(matrix[s][feature]) for s in matrix if split[s] == "train" and matrix[s][feature] is not None]
        for stay, cell in cells.items():
            own = matrix[stay][feature]
            expected = own if own is not None else statistics.median(train) if train else None
            assert cell.value == (None if expected is None else pytest.approx(float(expected)))
            assert cell.imputed == (own is None and bool(train)) and cell.split == split[stay]
    stored = sum(spark.read.parquet(f"{out}/{name}").count() for name in jobs.SPLITS)
    assert stored == len(matrix) * len(found)
    names = spark.read.option("header", True).csv(f"{out}/features").orderBy(F.col("position").cast("int"))
    assert [r.feature for r in names.collect()] == extraction.feature_columns()


def test_dashboard_figures_are_written_by_split(spark):
    root = data_dir("sf0.01")
    before = set(_folders(spark))
    found = {r.split: r for r in jobs.dashboard_metrics_job(spark, root).collect()}
    folder, = set(_folders(spark)) - before
    written = json.loads(spark.read.text(f"{folder}/json").first()[0])
    assert {s: w["n"] for s, w in written.items()} == {s: r.n for s, r in found.items()}
    scored = scoring.linear_bundle_score(spark, root).join(splits.matrix_with_split(spark, root), "stay_id")
    for r in scored.groupBy("split").agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"), F.count("*").alias("n")).collect():
        assert (found[r.split].n, found[r.split].brier) == (r.n, pytest.approx(r.brier))


def _folders(spark):
    path = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath().toString() for f in found if f.getPath().getName().startswith("dashboard-metrics")]
