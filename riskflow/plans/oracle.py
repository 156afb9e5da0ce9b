"""Index of the reference SQL statements, by query name."""

from riskflow.plans import evaluation as V
from riskflow.plans import extraction as E
from riskflow.plans import preprocessing as PR
from riskflow.plans import scoring as S
from riskflow.plans import splits as SP

ORACLE_SQL = {
    "icu_cohort": E.COHORT_SQL,
    "horizon_labels": E.HORIZON_LABELS_SQL,
    "cohort_outcome_summary": E.COHORT_OUTCOME_SUMMARY_SQL,
    "lab_features": E.LAB_FEATURES_SQL,
    "fluid_features": E.FLUID_FEATURES_SQL,
    "vasopressor_features": E.VASOPRESSOR_FEATURES_SQL,
    "static_features": E.STATIC_FEATURES_SQL,
    "calendar_features": E.CALENDAR_FEATURES_SQL,
    "confusion_at_threshold": V.CONFUSION_AT_THRESHOLD_SQL,
    "roc_auc": V.ROC_AUC_SQL,
    "average_precision": V.AVERAGE_PRECISION_SQL,
    "brier_score": V.BRIER_SCORE_SQL,
    "threshold_sweep": V.THRESHOLD_SWEEP_SQL,
    "threshold_at_recall": V.THRESHOLD_AT_RECALL_SQL,
    "calibration_bins": V.CALIBRATION_BINS_SQL,
    "decision_curve": V.DECISION_CURVE_SQL,
    "risk_tiers": V.RISK_TIERS_SQL,
    "model_promotion_job": V.MODEL_PROMOTION_JOB_SQL,
    "prediction_export_job": V.PREDICTION_EXPORT_JOB_SQL,
    "model_importance": S.MODEL_IMPORTANCE_SQL,
    "log1p_skewed": E.LOG1P_SKEWED_SQL,
    "vital_features": E.VITAL_FEATURES_SQL,
    "gcs_total": E.GCS_TOTAL_SQL,
    "temporal_split": SP.TEMPORAL_SPLIT_SQL,
    "class_balance": SP.CLASS_BALANCE_SQL,
    "class_weights": SP.CLASS_WEIGHTS_SQL,
    "winsorize_upper": PR.WINSORIZE_UPPER_SQL,
    "probability_recalibration": V.PROBABILITY_RECALIBRATION_SQL,
    "subgroup_performance": V.SUBGROUP_PERFORMANCE_SQL,
    "vital_quality_audit": E.VITAL_QUALITY_AUDIT_SQL,
}
