"""Small hand-built cases for boundaries, ties and NULLs (all rows are made up for the tests)."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.functions.columns import risk_level
from riskflow.functions.quantiles import exact_quantiles
from riskflow.operators import cohort as C
from riskflow.operators import evaluate as V
from riskflow.operators import features as X
from riskflow.operators import preprocess as PP
from riskflow.operators import registry as G
from riskflow.operators import sampling as S

T0 = datetime(2150, 1, 1, 8, 0, 0)


def h(hours, seconds=0):
    return T0 + timedelta(hours=hours, seconds=seconds)


def cohort_of(spark, stays):
    df = spark.createDataFrame([(s, T0) for s in stays], "stay_id long, intime timestamp_ntz")
    return C.anchor_windows(df)


def test_vital_statistics_clamp_and_window(spark):
    cohort = cohort_of(spark, [1])
    ev = spark.createDataFrame(
        [(1, 220045, h(0), 80.0), (1, 220045, h(12), 350.0), (1, 220045, h(24), 100.0),
         (1, 220045, h(24, 1), 60.0), (1, 678, h(1), 98.6), (1, 220045, h(2), None)],
        "stay_id long, itemid long, charttime timestamp_ntz, valuenum double")
    rows = {r["vital"]: r for r in X.vital_long(ev, cohort).collect()}
    hr = rows["hr"]
    assert hr["mean"] == pytest.approx(160.0)
    assert (hr["min"], hr["max"], hr["first"], hr["last"], hr["delta"], hr["n_obs"]) == (80, 300, 80, 100, 20, 3)
    assert hr["std"] == pytest.approx(121.6553, abs=1e-4)
    assert rows["temp_c"]["mean"] == pytest.approx(37.0)
    assert rows["temp_c"]["std"] is None and rows["temp_c"]["delta"] == 0


def test_vital_features_missing_stay_flags(spark):
    cohort = cohort_of(spark, [1, 2])
    ev = spark.createDataFrame([(1, 220045, h(1), 70.0)], "stay_id long, itemid long, charttime timestamp_ntz, valuenum double")
    rows = {r["stay_id"]: r for r in X.vital_features(ev, cohort).collect()}
    assert rows[2]["hr_mean"] is None and rows[2]["hr_n_obs"] is None and rows[2]["hr_was_missing"] == 1
    assert rows[1]["hr_was_missing"] == 0 and rows[1]["map_was_missing"] == 1


def test_first_outcome_windows(spark):
    offsets = [0, 1, 24, 25, 26, 27, 50, 51, None]
    cohort = cohort_of(spark, list(range(len(offsets)))).withColumn("deathtime", F.lit(None).cast("timestamp_ntz"))
    out = spark.createDataFrame([(i, h(o) if o is not None else None, None, None) for i, o in enumerate(offsets)],
                                "stay_id long, vaso_start timestamp_ntz, intub_start timestamp_ntz, rrt_start timestamp_ntz")
    got = {r["stay_id"]: (r["excluded"], r["label"]) for r in C.attach_outcomes(cohort, out).collect()}
    expect = [0, "x", "x", 0, 0, 1, 1, 0, 0]
    for i, e in enumerate(expect):
        if e == "x":
            assert got[i][0] is True
        else:
            assert got[i] == (False, e), (i, got[i])


def test_flow_balance(spark):
    df = spark.createDataFrame([(1, 1000.0, None), (2, None, 480.0)],
                               "stay_id long, total_input_ml double, total_urine_ml double")
    rows = {r["stay_id"]: r for r in X.flow_balance(df).collect()}
    assert (rows[1]["fluid_balance_ml"], rows[1]["urine_rate_ml_hr"], rows[1]["fluid_negative_flag"],
            rows[1]["oliguria_flag"]) == (1000.0, None, 0, 0)
    assert (rows[2]["fluid_balance_ml"], rows[2]["urine_rate_ml_hr"], rows[2]["fluid_negative_flag"],
            rows[2]["oliguria_flag"]) == (-480.0, 20.0, 1, 1)


@pytest.fixture
def four_scores(spark):
    return spark.createDataFrame(
        [("m", 1, "test", i, y, p) for i, (y, p) in enumerate(zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]))],
        "model_name string, model_version int, split string, stay_id long, label int, pred_proba double")


def test_curve_metrics(four_scores):
    assert V.roc_auc(four_scores).first()["auc"] == pytest.approx(0.75)
    assert V.average_precision(four_scores).first()["ap"] == pytest.approx(0.833333, abs=1e-6)
    assert V.brier(four_scores).first()["brier"] == pytest.approx(0.158125)
    c = V.confusion_at(four_scores, 0.35).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (2, 1, 1, 0)
    t = V.threshold_at_recall(four_scores).first()
    assert t["threshold"] == 0.35 and t["recall"] == 1.0
    c2 = V.confusion_at(four_scores, 0.2).first()
    assert c2["tp"] / 4 - c2["fp"] / 4 * 0.2 / (1 - 0.2 + 1e-9) == pytest.approx(0.4375, abs=1e-6)


def test_threshold_metric_rounding(spark):
    row = spark.range(1).select(*V.confusion_columns(F.lit(280), F.lit(1825), F.lit(6393), F.lit(70))).first()
    assert (row["precision"], row["recall"], row["f1"], row["specificity"]) == (0.133, 0.8, 0.2281, 0.7779)


def test_threshold_at_recall_without_positives(spark):
    df = spark.createDataFrame([("m", 1, "val", 1, 0, 0.3)],
                               "model_name string, model_version int, split string, stay_id long, label int, pred_proba double")
    t = V.threshold_at_recall(df).first()
    assert (t["threshold"], t["recall"], t["precision"]) == (0.5, None, None)


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.19996,), (0.20,), (None,)], "p double")
    got = [r[0] for r in df.select(risk_level(F.col("p"))).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", None]


def test_quantiles_and_mode(spark):
    long = spark.createDataFrame([("a", float(v)) for v in [4, 2, 3, 1]] + [("a", None)], "feature string, value double")
    q = {r["q"]: r["quantile"] for r in exact_quantiles(long, "feature", "value", [0.5, 0.99]).collect()}
    assert q[0.5] == pytest.approx(2.5) and q[0.99] == pytest.approx(3.97)
    wide = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "a double")
    assert PP.mode_of(wide, ["a"])["a"] == (1.0, 1)
    assert wide.agg(F.stddev_pop("a")).first()[0] == pytest.approx(1.1180, abs=1e-4)


def test_correlation_filter_keeps_first_of_chain(spark):
    rng = np.random.default_rng(7)
    x, y = rng.standard_normal(4000), rng.standard_normal(4000)
    rows = [(float(a), float(a + 0.3 * b), float(a + 0.6 * b)) for a, b in zip(x, y)]
    wide = spark.createDataFrame(rows, "a double, b double, c double")
    first, kept = PP.correlation_filter(wide, ["a", "b", "c"], 0.95)
    assert kept == ["a"] and first == {"a": None, "b": "a", "c": "b"}


def test_temporal_split_counts(spark):
    df = spark.createDataFrame([(i, h(10 - i)) for i in range(10)], "stay_id long, intime timestamp_ntz")
    rows = S.temporal_split(df).collect()
    counts = {s: sum(1 for r in rows if r["split"] == s) for s in ["train", "val", "test"]}
    assert counts == {"train": 7, "val": 1, "test": 2}
    assert sorted(r["position"] for r in rows) == list(range(1, 11))
    first = min(rows, key=lambda r: r["position"])
    assert first["stay_id"] == 9


def test_promotion_rules(spark):
    rows = [
        ("tie", 1, "r", "lr", "None", ["champion"], "0.30", None),
        ("tie", 2, "r", "lr", "None", [], "0.30", None),
        ("none", 1, "r", "lr", "Staging", [], None, 0.2),
        ("nometric", 1, "r", "lr", "Production", [], "0.1", None),
        ("nometric", 2, "r", "lr", "None", [], "n/a", None),
    ]
    v = spark.createDataFrame(rows, "name string, version int, run_id string, model_type string, current_stage string, "
                                    "aliases array<string>, tag_pr_auc string, run_pr_auc double")
    got = {r["name"]: (r["decision"], r["new_champion_version"]) for r in G.promotion_decisions(v).collect()}
    assert got == {"tie": ("keep", 1), "none": ("promote", 1), "nometric": ("keep", 1)}
    moved = {(r["name"], r["version"]): r["aliases"] for r in
             G.apply_promotion(v, G.promotion_decisions(v)).collect()}
    assert moved[("none", 1)] == ["champion"] and moved[("tie", 1)] == ["champion"]


def test_quantiles_over_many_ranges_with_hot_value(spark):
    rng = np.random.default_rng(11)
    hot = np.where(rng.random(4000) < 0.9, 0.0, rng.normal(size=4000).round(2))
    groups = {"hot": hot, "even": np.array([4.0, 2.0, 3.0, 1.0]), "one": np.array([8.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), ("none", None), ("even", float("nan"))]
    long = spark.createDataFrame(rows, "feature string, value double")
    qs = [0.0, 0.03, 0.25, 0.5, 0.99, 1.0]
    got = {(r["feature"], r["q"]): r["quantile"] for r in exact_quantiles(long, "feature", "value", qs, ranges=12).collect()}
    assert got == {(g, q): pytest.approx(np.quantile(v, q)) for g, v in groups.items() for q in qs}


def test_curves_over_many_distinct_scores(spark):
    rng = np.random.default_rng(5)
    label, score = rng.integers(0, 2, 600), rng.random(600).round(3)
    df = spark.createDataFrame([("m", int(y), float(s)) for y, s in zip(label, score)], "model_name string, label int, pred_proba double")
    pos, neg = score[label == 1], score[label == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + (pos[:, None] == neg[None, :]).sum() / 2
    assert V.roc_auc(df, ["model_name"]).first()["auc"] == pytest.approx(wins / len(pos) / len(neg))
    ap = sum((pos == t).sum() / len(pos) * (pos >= t).sum() / (score >= t).sum() for t in np.unique(score))
    assert V.average_precision(df, ["model_name"]).first()["ap"] == pytest.approx(ap)
    sweep = V.threshold_sweep(df, 0.2, ["model_name"]).collect()
    assert {r["threshold"]: (r["tp"], r["fp"]) for r in sweep} == {t: ((pos >= t).sum(), (neg >= t).sum()) for t in np.unique(score)}
    assert [r["threshold"] for r in sweep if r["nearest"]] == [min(np.unique(score), key=lambda t: (abs(t - 0.2), t))]


def test_label_candidates_fallback(spark):
    from riskflow.operators.profile import label_candidates
    df = spark.createDataFrame([(i, i % 2, i % 7, None if i % 3 else 1) for i in range(20)],
                               "id long, flag int, wide int, sparse int")
    got = {(r["feature"], r["value"]): r["count"] for r in label_candidates(df).collect()}
    assert {f for f, _ in got} == {"flag", "sparse"}
    assert got[("sparse", None)] == 13 and got[("flag", "0")] == 10
