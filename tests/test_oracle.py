"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from riskflow.plans import evaluation, extraction, preprocessing, scoring, splits
from riskflow.plans.oracle import ORACLE_SQL
from tests.helpers import assert_same_rows, duck, spark_rows, sql_rows

QUERIES = {
    "icu_cohort": extraction.icu_cohort,
    "horizon_labels": extraction.horizon_labels,
    "cohort_outcome_summary": extraction.cohort_outcome_summary,
    "lab_features": extraction.lab_features,
    "fluid_features": extraction.fluid_features,
    "vasopressor_features": extraction.vasopressor_features,
    "static_features": extraction.static_features,
    "calendar_features": extraction.calendar_features,
    "confusion_at_threshold": evaluation.confusion_at_threshold,
    "roc_auc": evaluation.roc_auc,
    "average_precision": evaluation.average_precision,
    "brier_score": evaluation.brier_score,
    "threshold_sweep": evaluation.threshold_sweep,
    "threshold_at_recall": evaluation.threshold_at_recall,
    "calibration_bins": evaluation.calibration_bins,
    "decision_curve": evaluation.decision_curve,
    "risk_tiers": evaluation.risk_tiers,
    "model_promotion_job": evaluation.model_promotion_job,
    "prediction_export_job": evaluation.prediction_export_job,
    "model_importance": scoring.model_importance,
    "log1p_skewed": extraction.log1p_skewed,
    "vital_features": extraction.vital_features,
    "gcs_total": extraction.gcs_total,
    "temporal_split": splits.temporal_split,
    "class_balance": splits.class_balance,
    "class_weights": splits.class_weights,
    "winsorize_upper": preprocessing.winsorize_upper,
    "probability_recalibration": evaluation.probability_recalibration,
    "subgroup_performance": evaluation.subgroup_performance,
    "vital_quality_audit": extraction.vital_quality_audit,
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("RISKFLOW_LARGE_TESTS") else []))
def test_matches_sql(spark, name, sf):
    from tests.conftest import data_dir
    root = data_dir(sf)
    df = QUERIES[name](spark, root)
    cols = df.columns
    got = spark_rows(df, cols)
    want = sql_rows(duck(root), ORACLE_SQL[name], cols)
    assert_same_rows(got, want)
