"""Sinks round-trip exactly."""

from datetime import datetime
from pathlib import Path

import pytest

from riskflow.plans import preprocessing
from riskflow.sources.files import find_matching, read_latest, scan_matching, write_versioned
from tests.conftest import data_dir


def test_write_versioned_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "id long, s string, x double")
    snap = write_versioned(df, str(tmp_path), "t", "parquet", datetime(2026, 5, 28, 12, 47))
    assert snap.endswith("t_20260528_1247")
    newer = df.where("id = 1")
    write_versioned(newer, str(tmp_path), "t", "parquet", datetime(2026, 5, 28, 13, 0))
    assert sorted(map(tuple, spark.read.parquet(snap).collect()), key=repr) == \
        sorted(map(tuple, df.collect()), key=repr)
    assert [tuple(r) for r in read_latest(spark, str(tmp_path), "t").collect()] == [(1, "a", 0.5)]
    with pytest.raises(Exception):
        write_versioned(df, str(tmp_path), "t", "parquet", datetime(2026, 5, 28, 12, 47))
    with pytest.raises(ValueError):
        write_versioned(df, str(tmp_path), "t", "xlsx")


def test_scan_matching(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id long")
    df.write.parquet(str(tmp_path / "a" / "run_2"))
    df.write.parquet(str(tmp_path / "b" / "run_1"))
    assert find_matching(spark, str(tmp_path), "run_*").endswith("a/run_2")
    assert scan_matching(spark, str(tmp_path), "run_*").count() == 1
    with pytest.raises(FileNotFoundError):
        find_matching(spark, str(tmp_path), "nothing*")


def test_matrix_store_round_trip(spark, tmp_path):
    root = data_dir("sf0.01")
    model, fm = preprocessing._fitted(spark, root)
    long = model.transform_long(fm)
    back = preprocessing.store_matrix(long, model.kept, str(tmp_path / "m"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, long.collect()), key=repr)
    feats = spark.read.option("header", True).csv(str(tmp_path / "m" / "features")).collect()
    assert [r["feature"] for r in sorted(feats, key=lambda r: int(r["position"]))] == model.kept


def test_interrupted_writes_are_passed_over(spark, tmp_path):
    from riskflow.plans import scoring
    write_versioned(spark.range(5), str(tmp_path), "t", run_ts=datetime(2026, 1, 1))
    unfinished = write_versioned(spark.range(2), str(tmp_path), "t", run_ts=datetime(2026, 1, 2))
    (Path(unfinished) / "_SUCCESS").unlink()
    assert read_latest(spark, str(tmp_path), "t").count() == 5
    log_dir = tmp_path / "log"
    assert scoring.append_log_lines(spark, data_dir("sf0.001"), str(log_dir), ts=1.0) == 0
    before = scoring.current_log(spark, str(log_dir)).count()
    (log_dir / "version=1").mkdir()
    assert scoring.append_log_lines(spark, data_dir("sf0.001"), str(log_dir), ts=2.0) == 2
    assert scoring.current_log(spark, str(log_dir)).count() > before


def test_log_append_versions_and_retention(spark, tmp_path):
    from riskflow.plans import scoring
    root = data_dir("sf0.01")
    log_dir = str(tmp_path / "log")
    assert scoring.append_log_lines(spark, root, log_dir, ts=1.0) == 0
    first = scoring.current_log(spark, log_dir).collect()
    assert scoring.append_log_lines(spark, root, log_dir, ts=2.0) == 1
    second = scoring.current_log(spark, log_dir).collect()
    n_orig = spark.read.parquet(f"{root}/prediction_log.parquet").count()
    added = len(first) - n_orig
    assert added > 0 and len(second) == len(first) + added
    assert len({r["seq"] for r in second}) == len(second)
    top_first = max(r["seq"] for r in first)
    assert sorted(r["seq"] for r in second if r["seq"] > top_first) == list(range(top_first + 1, top_first + added + 1))
