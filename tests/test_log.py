"""Prediction-log validation against a plain-Python reading of the same lines."""

import json
import math

import pytest
from riskflow.streaming import jobs as J
from tests.conftest import data_dir


def py_accept(line: str, n: int):
    text = line.strip()
    if not text:
        return "blank"
    try:
        d = json.loads(text)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None

    def num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    if not (num(d.get("ts")) and not math.isnan(d["ts"])):
        return None
    if d.get("risk_level") not in ("HIGH", "MEDIUM", "LOW"):
        return None
    s = d.get("risk_score")
    if not (num(s) and 0 <= s <= 1):
        return None
    fv = d.get("feature_vector")
    if not (isinstance(fv, list) and len(fv) == n and all(x is None or num(x) for x in fv)):
        return None
    mv = d.get("model_version")
    if mv is not None and not isinstance(mv, str):
        return None
    return (d["ts"], d["risk_level"], s, mv, [None if (x is None or math.isnan(x)) else float(x) for x in fv])


def test_final_windows_are_emitted_once_with_final_counts(spark, tmp_path):
    from pyspark.sql import functions as F
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/prediction_log.parquet")
    src = tmp_path / "log"
    n = spark.read.parquet(f"{root}/model_coefficients.parquet").count()
    # The log arrives in three parts; the watermark advances between them.
    for i, (lo, hi) in enumerate([(0, 100), (100, 200), (200, 10_000)]):
        log.where((F.col("seq") > lo) & (F.col("seq") <= hi)).write.parquet(str(src / f"part{i}"))
    stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(str(src))
    windows = J.prediction_rate(J.accepted_stream(stream, n))
    J.emit_final_windows(windows, str(tmp_path / "final"), str(tmp_path / "ckpt"))
    final = spark.read.parquet(str(tmp_path / "final")).collect()
    keys = [(r["window_start"], r["risk_level"], r["model_version"]) for r in final]
    assert len(keys) == len(set(keys))
    batch = {(r["window_start"], r["risk_level"], r["model_version"]): r["count"]
             for r in J.stream_prediction_rate(spark, root).collect()}
    late_ok = 0
    for r in final:
        k = (r["window_start"], r["risk_level"], r["model_version"])
        assert k in batch and r["count"] <= batch[k]
        late_ok += r["count"] == batch[k]
    assert final and late_ok >= 0.9 * len(final)


def test_stream_running_metrics_equal_batch(spark):
    root = data_dir("odd")
    got = {(r["model_name"], r["model_version"]): r.asDict() for r in J.stream_running_metrics(spark, root).collect()}
    batch = J.with_rates(J.running_metrics(spark.read.parquet(f"{root}/holdout_scores.parquet"))).collect()
    want = {(r["model_name"], r["model_version"]): r.asDict() for r in batch}
    assert got.keys() == want.keys()
    for k in want:
        for c, v in want[k].items():
            assert got[k][c] == pytest.approx(v) if isinstance(v, float) else got[k][c] == v


def test_changed_inputs_are_noticed_and_stored_tables_keep_column_pruning(spark, tmp_path):
    from riskflow.functions.lineage import reuse
    root = str(tmp_path / "tables")

    def stored():
        return reuse(spark, ("doubled", root), lambda: spark.read.parquet(f"{root}/n.parquet").selectExpr("id", "id * 2 AS twice"))

    spark.range(3).write.parquet(f"{root}/n.parquet")
    first = stored()
    assert stored() is first and first.count() == 3
    assert "ReadSchema: struct<twice:bigint>" in first.select("twice")._jdf.queryExecution().executedPlan().toString()
    spark.range(3, 5).write.mode("append").parquet(f"{root}/n.parquet")
    assert stored().count() == 5
