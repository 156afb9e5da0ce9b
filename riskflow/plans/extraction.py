"""Feature extraction: cohort -> labels -> observation-window features -> feature matrix.

Each function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. ``run_extraction`` writes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.operators import cohort as C
from riskflow.operators.audit import vital_quality
from riskflow.operators import features as X
from riskflow.functions.lineage import materialize, reuse
from riskflow.sources.tables import Tables


def icu_cohort(spark: SparkSession, root: str) -> DataFrame:
    """One row per ICU stay lasting at least a day, with patient, admission and window facts.

    Every feature block starts from the cohort, so it is checkpointed once per session."""
    t = Tables(spark, root)
    return reuse(spark, ("icu_cohort", root), lambda: C.build_cohort(t.icustays, t.patients, t.admissions))


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cohort after dropping stays with an outcome in the observation window."""
    t = Tables(spark, root)
    return C.horizon_labels(icu_cohort(spark, root), t.inputevents, t.procedureevents)


def cohort_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.outcome_summary(icu_cohort(spark, root), t.inputevents, t.procedureevents)


def vital_features(spark: SparkSession, root: str) -> DataFrame:
    return X.vital_features(Tables(spark, root).chartevents, icu_cohort(spark, root))


def vital_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Unusable, misplaced and implausible readings per charted vital sign."""
    t = Tables(spark, root)
    return vital_quality(t.chartevents, t.icustays)


def lab_features(spark: SparkSession, root: str) -> DataFrame:
    return X.lab_features(Tables(spark, root).labevents, icu_cohort(spark, root))


def fluid_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.fluid_features(t.inputevents, t.outputevents, icu_cohort(spark, root))


def vasopressor_features(spark: SparkSession, root: str) -> DataFrame:
    return X.vasopressor_features(Tables(spark, root).inputevents, icu_cohort(spark, root))


def static_features(spark: SparkSession, root: str) -> DataFrame:
    return X.static_features(icu_cohort(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of every ICU entry time (read as written, no zone shift)."""
    stays = Tables(spark, root).icustays
    return stays.select("stay_id", *X.calendar_columns("intime"))


def gcs_total(spark: SparkSession, root: str) -> DataFrame:
    return X.gcs_total(vital_features(spark, root))


def feature_columns() -> list[str]:
    """Feature-matrix columns after stay_id, intime and label, in matrix order."""
    return (X.STATIC_COLUMNS + X.vital_columns() + X.lab_columns() + X.FLUID_COLUMNS
            + X.VASO_COLUMNS)


def build_feature_matrix(t: Tables) -> DataFrame:
    """Spine (stay_id, intime, label) of the labelled cohort left-joined with every block.

    Blocks are computed for the whole cohort and each is one row per stay, so the chained
    left joins on stay_id share one hash partitioning.
    """
    # The cohort feeds the labels and every block: materialise it once.
    cohort = reuse(t.spark, ("icu_cohort", t.root),
                   lambda: C.build_cohort(t.icustays, t.patients, t.admissions))
    labelled = C.horizon_labels(cohort, t.inputevents, t.procedureevents)
    spine = labelled.select("stay_id", "intime", "label")
    blocks = [
        X.static_features(cohort),
        X.vital_features(t.chartevents, cohort),
        X.lab_features(t.labevents, cohort),
        X.fluid_and_vaso_features(t.inputevents, t.outputevents, cohort),
    ]
    out = spine
    for b in blocks:
        out = out.join(b, "stay_id", "left")
    return out.select("stay_id", "intime", "label", *feature_columns())


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The raw (unimputed) feature matrix: one row per labelled stay, 152 features.

    Checkpointed once per session and root; downstream jobs start from the stored rows."""
    return reuse(spark, ("feature_matrix", root), lambda: build_feature_matrix(Tables(spark, root)))


def log1p_skewed(spark: SparkSession, root: str) -> DataFrame:
    fm = feature_matrix(spark, root)
    return fm.select("stay_id", *[X.log1p_floor(c).alias(c) for c in presets.SKEWED_FEATURES])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement runs over the tables registered as views by name and states the same
# result as the query function of the same name; tests compare the two.

_VASO = ", ".join(str(i) for i in presets.VASOPRESSOR_ITEMS)
_URINE = ", ".join(str(i) for i in presets.URINE_ITEMS)
_RRT = ", ".join(str(i) for i in presets.DIALYSIS_ITEMS)
_INTUB = ", ".join(str(i) for i in presets.INTUBATION_ITEMS)

COHORT_SQL = """
WITH adm AS (
  SELECT DISTINCT hadm_id, admittime, deathtime, admission_type, race, hospital_expire_flag FROM admissions)
SELECT i.stay_id, i.subject_id, i.hadm_id, i.intime, i.outtime, i.first_careunit,
       round(i.los, 4) AS los_days, p.anchor_age AS age, p.gender, p.dod, a.deathtime, a.admittime,
       a.admission_type, a.race, a.hospital_expire_flag,
       round(date_sub('minute', a.admittime, i.intime) / 60.0, 2) AS pre_icu_hours,
       i.intime + INTERVAL 24 HOUR AS obs_end,
       i.intime + INTERVAL 26 HOUR AS pred_start,
       i.intime + INTERVAL 50 HOUR AS pred_end
FROM icustays i
JOIN patients p ON p.subject_id = i.subject_id
JOIN adm a ON a.hadm_id = i.hadm_id
WHERE i.los >= 1.0
"""

_OUTCOMES_SQL = f"""
c AS ({COHORT_SQL}),
v AS (SELECT stay_id, min(starttime) AS vaso_start FROM inputevents
      WHERE itemid IN ({_VASO}) AND amount > 0 GROUP BY stay_id),
pr AS (SELECT stay_id,
              min(starttime) FILTER (WHERE itemid IN ({_INTUB})) AS intub_start,
              min(starttime) FILTER (WHERE itemid IN ({_RRT})) AS rrt_start
       FROM procedureevents GROUP BY stay_id),
j AS (SELECT c.*, v.vaso_start, pr.intub_start, pr.rrt_start,
             coalesce(v.vaso_start > c.intime AND v.vaso_start <= c.obs_end, false)
          OR coalesce(pr.intub_start > c.intime AND pr.intub_start <= c.obs_end, false)
          OR coalesce(pr.rrt_start > c.intime AND pr.rrt_start <= c.obs_end, false)
          OR coalesce(c.deathtime > c.intime AND c.deathtime <= c.obs_end, false) AS excluded,
             coalesce(v.vaso_start > c.pred_start AND v.vaso_start <= c.pred_end, false) AS pv,
             coalesce(pr.intub_start > c.pred_start AND pr.intub_start <= c.pred_end, false) AS pi,
             coalesce(pr.rrt_start > c.pred_start AND pr.rrt_start <= c.pred_end, false) AS pr_,
             coalesce(c.deathtime > c.pred_start AND c.deathtime <= c.pred_end, false) AS pd
      FROM c LEFT JOIN v ON v.stay_id = c.stay_id LEFT JOIN pr ON pr.stay_id = c.stay_id)
"""

HORIZON_LABELS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT stay_id, subject_id, hadm_id, intime, obs_end, pred_start, pred_end, vaso_start, intub_start,
       rrt_start, deathtime, CAST(pv OR pi OR pr_ OR pd AS INTEGER) AS label
FROM j WHERE NOT excluded
"""

COHORT_OUTCOME_SUMMARY_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT first_careunit, admission_type, count(*) AS stays, count(*) FILTER (WHERE excluded) AS excluded,
       count(*) FILTER (WHERE NOT excluded) AS kept,
       count(*) FILTER (WHERE NOT excluded AND (pv OR pi OR pr_ OR pd)) AS positives,
       CASE WHEN count(*) FILTER (WHERE NOT excluded) > 0 THEN
         count(*) FILTER (WHERE NOT excluded AND (pv OR pi OR pr_ OR pd)) / count(*) FILTER (WHERE NOT excluded) END
         AS prevalence,
       count(*) FILTER (WHERE NOT excluded AND pd) AS death,
       count(*) FILTER (WHERE NOT excluded AND pv) AS vaso,
       count(*) FILTER (WHERE NOT excluded AND pi) AS intub,
       count(*) FILTER (WHERE NOT excluded AND pr_) AS rrt
FROM j GROUP BY first_careunit, admission_type
"""

_LAB_COLS = ",\n       ".join(
    [f"max(l.valuenum) FILTER (WHERE l.itemid = {k}) AS lab_{n}" for k, n in presets.LAB_ITEMS.items()]
    + [f"CASE WHEN count(l.valuenum) FILTER (WHERE l.itemid = {k}) = 0 THEN 1 ELSE 0 END AS lab_{n}_was_missing"
       for k, n in presets.LAB_ITEMS.items()])
_LAB_IDS = ", ".join(str(k) for k in presets.LAB_ITEMS)

LAB_FEATURES_SQL = f"""
WITH c AS ({COHORT_SQL}),
ev AS (SELECT c.stay_id, e.itemid, e.valuenum,
              row_number() OVER (PARTITION BY c.stay_id, e.itemid ORDER BY e.charttime DESC, e.labevent_id DESC) AS r
       FROM labevents e JOIN c ON e.hadm_id = c.hadm_id
       WHERE e.itemid IN ({_LAB_IDS}) AND e.valuenum IS NOT NULL
         AND e.charttime >= c.intime AND e.charttime <= c.obs_end),
l AS (SELECT * FROM ev WHERE r = 1)
SELECT c.stay_id,
       {_LAB_COLS}
FROM c LEFT JOIN l ON l.stay_id = c.stay_id
GROUP BY c.stay_id
"""

FLUID_FEATURES_SQL = f"""
WITH c AS ({COHORT_SQL}),
inp AS (SELECT c.stay_id, sum(e.amount) AS total_input_ml FROM inputevents e JOIN c ON e.stay_id = c.stay_id
        WHERE e.amountuom = 'mL' AND e.starttime >= c.intime AND e.starttime <= c.obs_end GROUP BY c.stay_id),
uri AS (SELECT c.stay_id, sum(o.value) AS total_urine_ml, count(*) AS urine_n_obs
        FROM outputevents o JOIN c ON o.stay_id = c.stay_id
        WHERE o.itemid IN ({_URINE}) AND o.charttime >= c.intime AND o.charttime <= c.obs_end GROUP BY c.stay_id)
SELECT c.stay_id, inp.total_input_ml, uri.total_urine_ml, uri.urine_n_obs,
       coalesce(inp.total_input_ml, 0) - coalesce(uri.total_urine_ml, 0) AS fluid_balance_ml,
       uri.total_urine_ml / 24 AS urine_rate_ml_hr,
       CASE WHEN coalesce(inp.total_input_ml, 0) - coalesce(uri.total_urine_ml, 0) < 0 THEN 1 ELSE 0 END
         AS fluid_negative_flag,
       CASE WHEN uri.total_urine_ml / 24 < 35 THEN 1 ELSE 0 END AS oliguria_flag
FROM c LEFT JOIN inp ON inp.stay_id = c.stay_id LEFT JOIN uri ON uri.stay_id = c.stay_id
"""

VASOPRESSOR_FEATURES_SQL = f"""
WITH c AS ({COHORT_SQL}),
e AS (SELECT c.stay_id, e.rate FROM inputevents e JOIN c ON e.stay_id = c.stay_id
      WHERE e.itemid IN ({_VASO}) AND e.amount > 0 AND e.starttime >= c.intime AND e.starttime <= c.obs_end)
SELECT c.stay_id, CASE WHEN count(e.stay_id) > 0 THEN 1 ELSE 0 END AS vaso_flag,
       coalesce(max(e.rate), 0) AS vaso_max_rate
FROM c LEFT JOIN e ON e.stay_id = c.stay_id GROUP BY c.stay_id
"""

_UNIT_COLS = ",\n       ".join(f"CASE WHEN first_careunit = '{v}' THEN 1 ELSE 0 END AS {k}"
                                for k, v in presets.CARE_UNITS.items())

STATIC_FEATURES_SQL = f"""
WITH c AS ({COHORT_SQL})
SELECT stay_id, age, pre_icu_hours, los_days,
       CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS gender_male,
       CASE WHEN regexp_matches(admission_type, '(?i)(EMERGENCY|URGENT)') THEN 1 ELSE 0 END AS emergency_flag,
       {_UNIT_COLS}
FROM c
"""

CALENDAR_FEATURES_SQL = """
SELECT stay_id, hour(intime) AS admit_hour, isodow(intime) - 1 AS admit_weekday, month(intime) AS admit_month,
       CASE WHEN isodow(intime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(intime) = 23 OR hour(intime) <= 6 THEN 1 ELSE 0 END AS is_night
FROM icustays
"""


def run_extraction(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write every extraction stage (cohort, labelled cohort, feature blocks, matrix) as
    versioned datasets under ``out``; returns the stored feature matrix."""
    from riskflow.sources.files import read_latest, write_versioned
    t = Tables(spark, root)
    cohort = materialize(C.build_cohort(t.icustays, t.patients, t.admissions))
    stages = {
        "01_cohort": cohort,
        "02_labeled_cohort": C.horizon_labels(cohort, t.inputevents, t.procedureevents),
        "03_vital_features": X.vital_features(t.chartevents, cohort),
        "04_lab_features": X.lab_features(t.labevents, cohort),
        "05_fluid_features": X.fluid_features(t.inputevents, t.outputevents, cohort),
        "06_vasopressor_features": X.vasopressor_features(t.inputevents, cohort),
        "07_static_features": X.static_features(cohort),
        "08_feature_matrix_raw": build_feature_matrix(t),
    }
    for name, df in stages.items():
        write_versioned(df, out, name, fmt)
    return read_latest(spark, out, "08_feature_matrix_raw", fmt)

LOG1P_SKEWED_SQL = f"""
WITH l AS ({HORIZON_LABELS_SQL}),
c AS ({COHORT_SQL}),
v AS ({VASOPRESSOR_FEATURES_SQL})
SELECT l.stay_id,
       ln(1 + CASE WHEN c.pre_icu_hours < 0 THEN 0 ELSE c.pre_icu_hours END) AS pre_icu_hours,
       ln(1 + CASE WHEN c.los_days < 0 THEN 0 ELSE c.los_days END) AS los_days,
       ln(1 + CASE WHEN v.vaso_max_rate < 0 THEN 0 ELSE v.vaso_max_rate END) AS vaso_max_rate
FROM l JOIN c ON c.stay_id = l.stay_id JOIN v ON v.stay_id = l.stay_id
"""

_VITAL_IDS = ", ".join(str(k) for k in presets.VITAL_ITEMS)
_VITAL_NAME = " ".join(f"WHEN {k} THEN '{v}'" for k, v in presets.VITAL_ITEMS.items())
_VITAL_CLIP = " ".join(f"WHEN '{n}' THEN greatest(least(v0, {hi}), {lo})" for n, (lo, hi) in presets.CLIP_RANGES.items())
_VITAL_COLS = ",\n       ".join(
    [f"max({s}) FILTER (WHERE vital = '{v}') AS {v}_{s}" for s in presets.VITAL_STATS for v in presets.VITALS]
    + [f"CASE WHEN max(mean) FILTER (WHERE vital = '{v}') IS NULL THEN 1 ELSE 0 END AS {v}_was_missing"
       for v in presets.VITALS])

VITAL_FEATURES_SQL = f"""
WITH c AS ({COHORT_SQL}),
ev AS (SELECT c.stay_id, e.charttime, CASE e.itemid {_VITAL_NAME} END AS raw_name, e.valuenum
       FROM chartevents e JOIN c ON e.stay_id = c.stay_id
       WHERE e.itemid IN ({_VITAL_IDS}) AND e.valuenum IS NOT NULL
         AND e.charttime >= c.intime AND e.charttime <= c.obs_end),
n AS (SELECT stay_id, charttime, CASE WHEN raw_name = 'temp_f' THEN 'temp_c' ELSE raw_name END AS vital,
             CASE WHEN raw_name = 'temp_f' THEN (valuenum - 32.0) * 5.0 / 9.0 ELSE valuenum END AS v0 FROM ev),
k AS (SELECT stay_id, charttime, vital, CASE vital {_VITAL_CLIP} ELSE v0 END AS v FROM n),
o AS (SELECT *, row_number() OVER (PARTITION BY stay_id, vital ORDER BY charttime, v) AS r_first,
                row_number() OVER (PARTITION BY stay_id, vital ORDER BY charttime DESC, v DESC) AS r_last FROM k),
s AS (SELECT stay_id, vital, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_samp(v) AS std,
             max(v) FILTER (WHERE r_first = 1) AS first, max(v) FILTER (WHERE r_last = 1) AS last,
             max(v) FILTER (WHERE r_last = 1) - max(v) FILTER (WHERE r_first = 1) AS delta,
             count(*) AS n_obs
      FROM o GROUP BY stay_id, vital)
SELECT c.stay_id,
       {_VITAL_COLS}
FROM c LEFT JOIN s ON s.stay_id = c.stay_id
GROUP BY c.stay_id
"""

GCS_TOTAL_SQL = f"""
SELECT stay_id, gcs_eye_mean + gcs_motor_mean + gcs_verb_mean AS gcs_total_mean FROM ({VITAL_FEATURES_SQL})
"""

_VITAL_RANGES = ", ".join("({}, {}, {})".format(i, *presets.CLIP_RANGES["temp_c" if name == "temp_f" else name])
                          for i, name in presets.VITAL_ITEMS.items())

VITAL_QUALITY_AUDIT_SQL = f"""
WITH ranges(itemid, low, high) AS (VALUES {_VITAL_RANGES}),
c AS (SELECT c.*, low, high, i.stay_id IS NULL AS unknown, i.intime, i.outtime,
             CASE WHEN isnan(valuenum) THEN NULL WHEN c.itemid = 678 THEN (valuenum - 32) * 5 / 9 ELSE valuenum END AS x
      FROM chartevents c JOIN ranges r ON r.itemid = c.itemid LEFT JOIN icustays i ON i.stay_id = c.stay_id),
u AS (SELECT itemid, count(*) AS n FROM (SELECT DISTINCT * FROM chartevents) GROUP BY itemid)
SELECT c.itemid, count(*) AS readings, count(*) - any_value(u.n) AS repeated, count(*) FILTER (WHERE x IS NULL) AS non_numeric,
       count(*) FILTER (WHERE x < low) AS too_low, count(*) FILTER (WHERE x > high) AS too_high,
       count(*) FILTER (WHERE unknown) AS unknown_stay,
       count(*) FILTER (WHERE charttime < intime OR charttime > outtime) AS outside_stay,
       count(*) FILTER (WHERE x < low OR x > high) / nullif(count(x), 0) AS altered_share
FROM c JOIN u ON u.itemid = c.itemid GROUP BY c.itemid
"""
