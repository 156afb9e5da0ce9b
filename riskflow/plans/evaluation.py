"""Evaluation queries over held-out scores of registered models, and registry decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import risk_level
from riskflow.operators import evaluate as V
from riskflow.operators import registry as G
from riskflow.operators.calibrate import recalibrate
from riskflow.sources.tables import Tables


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return V.clean_scores(Tables(spark, root).holdout_scores)


def confusion_at_threshold(spark: SparkSession, root: str) -> DataFrame:
    return V.confusion_at(_scores(spark, root), presets.SERVING_THRESHOLD)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return V.roc_auc(_scores(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return V.average_precision(_scores(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return V.brier(_scores(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return V.threshold_sweep(_scores(spark, root), presets.SERVING_THRESHOLD)


def threshold_at_recall(spark: SparkSession, root: str) -> DataFrame:
    return V.threshold_at_recall(_scores(spark, root).where(F.col("split") == "val"))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    return V.calibration_bins(_scores(spark, root))


def decision_curve(spark: SparkSession, root: str) -> DataFrame:
    return V.decision_curve(_scores(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return V.leaderboard(_scores(spark, root))


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tier every held-out score as the serving layer does; NaN reads as NULL."""
    s = V.clean_scores(Tables(spark, root).holdout_scores, drop_missing=False)
    p = F.col("pred_proba")
    level = risk_level(p, presets.HIGH_CUT, presets.MEDIUM_CUT)
    return s.select("stay_id", "model_name", "model_version", "split",
                    F.round(p, 4).alias("risk_score"), level.alias("risk_level"),
                    F.when(level.isNotNull(), level == "HIGH").alias("alert"))


def model_promotion_job(spark: SparkSession, root: str) -> DataFrame:
    return G.promotion_decisions(Tables(spark, root).model_versions)


def run_promotion(spark: SparkSession, root: str, registry_out: str) -> DataFrame:
    """Decide per model name and write the registry with the champion alias moved."""
    versions = Tables(spark, root).model_versions
    decisions = G.promotion_decisions(versions)
    G.apply_promotion(versions, decisions).write.mode("errorifexists").parquet(registry_out)
    return decisions


def _serving_scores(spark: SparkSession, root: str, split: str) -> DataFrame:
    t = Tables(spark, root)
    serving = G.serving_versions(t.model_versions).select(
        F.col("name").alias("model_name"), F.col("version").alias("model_version"))
    s = V.clean_scores(t.holdout_scores, drop_missing=False).where(F.col("split") == split)
    return s.join(serving, ["model_name", "model_version"], "left_semi").select(
        "model_name", "model_version", "stay_id", "label", "pred_proba")


def prediction_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Test-set labels and probabilities of each name's serving version."""
    return _serving_scores(spark, root, "test")


def probability_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities of the serving models, made to match the event rates seen on validation stays."""
    val, test = (_serving_scores(spark, root, split).where("pred_proba is not null") for split in ("val", "test"))
    return recalibrate(val, test)


def subgroup_performance(spark: SparkSession, root: str) -> DataFrame:
    """Missed deteriorations and false alarms of the serving models by gender, race, insurance and age."""
    t = Tables(spark, root)
    stays = (t.icustays.select("stay_id", "subject_id", "hadm_id")
             .join(t.patients.select("subject_id", "gender", "anchor_age"), "subject_id", "left")
             .join(t.admissions.select("hadm_id", "race", "insurance").dropDuplicates(["hadm_id"]), "hadm_id", "left"))
    scored = prediction_export_job(spark, root).where("pred_proba is not null").join(stays, "stay_id", "left")
    attributes = {c: F.col(c) for c in ("gender", "race", "insurance")}
    attributes["age"] = F.floor(F.col("anchor_age") / 10) * 10
    return V.by_attribute(scored, attributes, presets.SERVING_THRESHOLD)


def export_predictions(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the serving models' test labels and probabilities as Parquet."""
    df = prediction_export_job(spark, root)
    df.write.mode("errorifexists").parquet(out_path)
    return df


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCORES = """
s AS (SELECT DISTINCT stay_id, model_name, model_version, split, label, pred_proba FROM holdout_scores
      WHERE pred_proba IS NOT NULL AND NOT isnan(pred_proba))"""

_CURVE = _SCORES + """,
d AS (SELECT model_name, model_version, split, pred_proba AS t, sum(label) AS pos, count(*) - sum(label) AS neg
      FROM s GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY model_name, model_version, split) AS P,
               sum(neg) OVER (PARTITION BY model_name, model_version, split) AS N
        FROM d WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY t DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

CONFUSION_AT_THRESHOLD_SQL = "WITH" + _SCORES + """,
c AS (SELECT model_name, model_version, split,
             count(*) FILTER (WHERE pred_proba >= 0.2 AND label = 1) AS tp,
             count(*) FILTER (WHERE pred_proba >= 0.2 AND label = 0) AS fp,
             count(*) FILTER (WHERE pred_proba < 0.2 AND label = 0) AS tn,
             count(*) FILTER (WHERE pred_proba < 0.2 AND label = 1) AS fn FROM s GROUP BY ALL),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM c)
SELECT model_name, model_version, split, 0.2::DOUBLE AS threshold, tp, fp, tn, fn,
       round(p, 4) AS precision, round(rc, 4) AS recall,
       round(CASE WHEN p + rc = 0 THEN 0 ELSE 2 * p * rc / (p + rc) END, 4) AS f1,
       round(CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END, 4) AS specificity,
       round(CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 4) AS accuracy
FROM r
"""

ROC_AUC_SQL = "WITH" + _SCORES + """,
c AS (SELECT model_name, model_version, split, sum(label) AS n_pos, count(*) - sum(label) AS n_neg FROM s GROUP BY ALL),
pairs AS (SELECT a.model_name, a.model_version, a.split,
                 sum(CASE WHEN a.pred_proba > b.pred_proba THEN 1.0 WHEN a.pred_proba = b.pred_proba THEN 0.5
                          ELSE 0.0 END) AS w
          FROM s a JOIN s b ON a.model_name = b.model_name AND a.model_version = b.model_version
               AND a.split = b.split AND a.label = 1 AND b.label = 0
          GROUP BY ALL)
SELECT c.model_name, c.model_version, c.split, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN pairs.w / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN pairs ON pairs.model_name = c.model_name AND pairs.model_version = c.model_version
     AND pairs.split = c.split
"""

AVERAGE_PRECISION_SQL = "WITH" + _CURVE + """
SELECT model_name, model_version, split, any_value(P) AS n_pos,
       CASE WHEN any_value(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS ap
FROM cum GROUP BY ALL
"""

BRIER_SCORE_SQL = "WITH" + _SCORES + """
SELECT model_name, model_version, split, count(*) AS n, avg((pred_proba - label) ^ 2) AS brier,
       1 - avg((pred_proba - label) ^ 2) AS one_minus_brier
FROM s GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = "WITH" + _CURVE + """
SELECT model_name, model_version, split, t AS threshold, tp, fp,
       tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN 0 ELSE tp / P END AS recall,
       CASE WHEN P = 0 OR tp = 0 THEN 0 ELSE 2 * (tp / (tp + fp)) * (tp / P) / (tp / (tp + fp) + tp / P) END AS f1,
       CASE WHEN N = 0 THEN 0 ELSE fp / N END AS fpr,
       row_number() OVER (PARTITION BY model_name, model_version, split ORDER BY abs(t - 0.2), t) = 1 AS nearest
FROM cum
"""

THRESHOLD_AT_RECALL_SQL = "WITH" + _CURVE.replace("FROM holdout_scores", "FROM holdout_scores") + """,
v AS (SELECT * FROM cum WHERE split = 'val'),
best AS (SELECT model_name, model_version, max(t) FILTER (WHERE P > 0 AND tp / P >= 0.8) AS bt FROM v GROUP BY ALL)
SELECT b.model_name, b.model_version, coalesce(b.bt, 0.5::DOUBLE) AS threshold,
       CASE WHEN b.bt IS NOT NULL THEN v.tp / v.P END AS recall,
       CASE WHEN b.bt IS NOT NULL THEN v.tp / (v.tp + v.fp) END AS precision
FROM best b LEFT JOIN v ON v.model_name = b.model_name AND v.model_version = b.model_version AND v.t = b.bt
"""

CALIBRATION_BINS_SQL = "WITH" + _SCORES + """,
b AS (SELECT *, CAST((pred_proba > 0.1) AS INT) + CAST((pred_proba > 0.2) AS INT) + CAST((pred_proba > 0.3) AS INT)
              + CAST((pred_proba > 0.4) AS INT) + CAST((pred_proba > 0.5) AS INT) + CAST((pred_proba > 0.6) AS INT)
              + CAST((pred_proba > 0.7) AS INT) + CAST((pred_proba > 0.8) AS INT) + CAST((pred_proba > 0.9) AS INT)
              AS bin FROM s)
SELECT model_name, model_version, split, bin, bin / 10 AS bin_start, (bin + 1) / 10 AS bin_end, count(*) AS n,
       avg(pred_proba) AS mean_pred, avg(label) AS mean_true
FROM b GROUP BY ALL
"""

DECISION_CURVE_SQL = "WITH" + _SCORES + """,
g AS (SELECT DISTINCT model_name, model_version, split FROM s),
grid AS (SELECT g.*, i::INT AS i, 0.01 + i * 0.49 / 199 AS t FROM g, range(200) r(i)),
c AS (SELECT grid.model_name, grid.model_version, grid.split, grid.i, grid.t,
             count(*) FILTER (WHERE s.pred_proba >= grid.t AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.pred_proba >= grid.t AND s.label = 0) AS fp,
             count(*) AS n, sum(s.label) AS pos
      FROM grid JOIN s ON s.model_name = grid.model_name AND s.model_version = grid.model_version
           AND s.split = grid.split
      GROUP BY ALL)
SELECT model_name, model_version, split, i, t AS threshold,
       tp / n - fp / n * t / (1 - t + 1e-9) AS net_benefit,
       pos / n - (1 - pos / n) * t / (1 - t + 1e-9) AS treat_all, 0.0::DOUBLE AS treat_none
FROM c
"""

RISK_TIERS_SQL = """
WITH s AS (SELECT DISTINCT stay_id, model_name, model_version, split, label,
                  CASE WHEN isnan(pred_proba) THEN NULL ELSE pred_proba END AS p FROM holdout_scores)
SELECT stay_id, model_name, model_version, split, round(p, 4) AS risk_score,
       CASE WHEN p IS NULL THEN NULL WHEN p >= 0.2 THEN 'HIGH' WHEN p >= 0.1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN p IS NULL THEN NULL ELSE p >= 0.2 END AS alert
FROM s
"""

MODEL_PROMOTION_JOB_SQL = """
WITH v AS (SELECT DISTINCT name, version, aliases, current_stage, tag_pr_auc, run_pr_auc FROM model_versions),
m AS (SELECT name, version, list_contains(aliases, 'champion') AS is_champ, current_stage,
             coalesce(CASE WHEN isnan(TRY_CAST(trim(tag_pr_auc) AS DOUBLE)) THEN NULL
                           ELSE TRY_CAST(trim(tag_pr_auc) AS DOUBLE) END,
                      CASE WHEN isnan(run_pr_auc) THEN NULL ELSE run_pr_auc END) AS metric
      FROM v),
per AS (SELECT name, max(version) AS candidate_version,
               coalesce(max(version) FILTER (WHERE is_champ),
                        max(version) FILTER (WHERE current_stage = 'Production')) AS champion_version
        FROM m GROUP BY name),
d AS (SELECT per.*, cm.metric AS candidate_metric, hm.metric AS champion_metric,
             coalesce(per.candidate_version = per.champion_version, false) = false
             AND cm.metric IS NOT NULL
             AND (per.champion_version IS NULL OR cm.metric > coalesce(hm.metric, 0.0) + 0.0) AS promote
      FROM per
      LEFT JOIN m cm ON cm.name = per.name AND cm.version = per.candidate_version
      LEFT JOIN m hm ON hm.name = per.name AND hm.version = per.champion_version)
SELECT name, champion_version, candidate_version, candidate_metric, champion_metric,
       CASE WHEN promote THEN 'promote' ELSE 'keep' END AS decision,
       CASE WHEN promote THEN candidate_version ELSE champion_version END AS new_champion_version
FROM d
"""

PREDICTION_EXPORT_JOB_SQL = """
WITH v AS (SELECT DISTINCT name, version, aliases FROM model_versions),
serving AS (SELECT name, coalesce(max(version) FILTER (WHERE list_contains(aliases, 'champion')), max(version)) AS version
            FROM v GROUP BY name),
s AS (SELECT DISTINCT stay_id, model_name, model_version, split, label,
             CASE WHEN isnan(pred_proba) THEN NULL ELSE pred_proba END AS pred_proba FROM holdout_scores)
SELECT s.model_name, s.model_version, s.stay_id, s.label, s.pred_proba
FROM s JOIN serving ON serving.name = s.model_name AND serving.version = s.model_version
WHERE s.split = 'test'
"""

_SERVING = """
v AS (SELECT DISTINCT name, version, aliases FROM model_versions),
serving AS (SELECT name, coalesce(max(version) FILTER (WHERE list_contains(aliases, 'champion')), max(version)) AS version
            FROM v GROUP BY name),
s AS (SELECT DISTINCT h.stay_id, h.model_name, h.model_version, h.split, h.label, h.pred_proba
      FROM holdout_scores h JOIN serving ON serving.name = h.model_name AND serving.version = h.model_version
      WHERE h.pred_proba IS NOT NULL AND NOT isnan(h.pred_proba))"""

# The isotonic value at a score is the greatest, over starts at or below it, of the least mean up to an end at or above it.
PROBABILITY_RECALIBRATION_SQL = "WITH" + _SERVING + """,
d AS (SELECT model_name, pred_proba AS x, sum(label) AS pos, count(*) AS n,
             row_number() OVER (PARTITION BY model_name ORDER BY pred_proba) AS i
      FROM s WHERE split = 'val' GROUP BY model_name, pred_proba),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(n) OVER w AS cum_n FROM d WINDOW w AS (PARTITION BY model_name ORDER BY i)),
means AS (SELECT a.model_name, a.i AS first, b.i AS last,
                 (b.cum_pos - a.cum_pos + a.pos)::DOUBLE / (b.cum_n - a.cum_n + a.n) AS mean
          FROM c a JOIN c b ON a.model_name = b.model_name AND a.i <= b.i),
least_mean AS (SELECT model_name, last AS i, min(mean) OVER (PARTITION BY model_name, first ORDER BY last DESC) AS m FROM means),
f AS (SELECT c.model_name, c.x, g.y FROM c JOIN (SELECT model_name, i, max(m) AS y FROM least_mean GROUP BY ALL) g
      ON g.model_name = c.model_name AND g.i = c.i),
t AS (SELECT * FROM s WHERE split = 'test'),
near AS (SELECT t.*, lo.x AS x0, lo.y AS y0, hi.x AS x1, hi.y AS y1
         FROM t ASOF LEFT JOIN f lo ON t.model_name = lo.model_name AND t.pred_proba >= lo.x
                ASOF LEFT JOIN f hi ON t.model_name = hi.model_name AND t.pred_proba <= hi.x)
SELECT model_name, model_version, stay_id, label, pred_proba,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x0 = x1 THEN y0
            ELSE y0 + (y1 - y0) * (pred_proba - x0) / (x1 - x0) END AS calibrated
FROM near
"""

SUBGROUP_PERFORMANCE_SQL = "WITH" + _SERVING + """,
a AS (SELECT DISTINCT hadm_id, race, insurance FROM admissions),
r AS (SELECT s.*, p.gender, a.race, a.insurance, CAST(p.anchor_age // 10 * 10 AS VARCHAR) AS age
      FROM s LEFT JOIN icustays i ON i.stay_id = s.stay_id LEFT JOIN patients p ON p.subject_id = i.subject_id
      LEFT JOIN a ON a.hadm_id = i.hadm_id WHERE s.split = 'test'),
g AS (SELECT model_name, label, pred_proba, 'gender' AS attribute, gender AS v FROM r
      UNION ALL SELECT model_name, label, pred_proba, 'race', race FROM r
      UNION ALL SELECT model_name, label, pred_proba, 'insurance', insurance FROM r
      UNION ALL SELECT model_name, label, pred_proba, 'age', age FROM r),
c AS (SELECT model_name, attribute, nullif(upper(regexp_replace(v, '^\\s+|\\s+$', '', 'g')), '') AS group_value, count(*) AS stays,
             count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE pred_proba >= 0.2) AS alerts,
             count(*) FILTER (WHERE label = 1 AND pred_proba >= 0.2) AS caught, avg(pred_proba) AS mean_score
      FROM g GROUP BY ALL)
SELECT *, caught / nullif(positives, 0) AS recall, caught / nullif(alerts, 0) AS precision, positives / stays AS event_rate FROM c
"""
