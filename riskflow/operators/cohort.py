"""Cohort building and horizon labelling.

A cohort is one row per entity (ICU stay) anchored at its entry time, with an observation
window [intime, obs_end], a gap (obs_end, pred_start] and a prediction window
(pred_start, pred_end]. Labels come from the *first* time of each outcome per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import hours, in_left_open

COHORT_COLUMNS = [
    "stay_id", "subject_id", "hadm_id", "intime", "outtime", "first_careunit", "los_days", "age",
    "gender", "dod", "deathtime", "admittime", "admission_type", "race", "hospital_expire_flag",
    "pre_icu_hours", "obs_end", "pred_start", "pred_end",
]


def anchor_windows(df: DataFrame, anchor: str = "intime", obs_hours: float = presets.OBS_HOURS,
                   gap_hours: float = presets.GAP_HOURS,
                   horizon_hours: float = presets.HORIZON_HOURS) -> DataFrame:
    """Add obs_end, pred_start and pred_end after the anchor time."""
    return df.withColumns({
        "obs_end": F.col(anchor) + hours(obs_hours),
        "pred_start": F.col(anchor) + hours(obs_hours + gap_hours),
        "pred_end": F.col(anchor) + hours(obs_hours + gap_hours + horizon_hours),
    })


def elapsed_hours(start: str, end: str) -> "F.Column":
    """Whole minutes elapsed from start to end, divided by 60, rounded half-up to 2 dp."""
    return F.round(F.expr(f"timestampdiff(MINUTE, {start}, {end})") / F.lit(60.0), 2)


def build_cohort(icustays: DataFrame, patients: DataFrame, admissions: DataFrame,
                 min_los_days: float = presets.MIN_LOS_DAYS, **windows) -> DataFrame:
    """One row per stay lasting at least ``min_los_days`` with patient and admission facts.

    Repeated admission rows are copies, so they are collapsed on hadm_id before the join.
    Both joins are key-unique on the dimension side; AQE picks broadcast or sort-merge.
    """
    stays = icustays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime",
                            "first_careunit", "los").where(F.col("los") >= min_los_days)
    pats = patients.select("subject_id", "anchor_age", "gender", "dod")
    adm = (admissions.select("hadm_id", "admittime", "deathtime", "admission_type", "race",
                             "hospital_expire_flag")
           .dropDuplicates(["hadm_id"]))
    joined = stays.join(pats, "subject_id", "inner").join(adm, "hadm_id", "inner")
    out = joined.select(
        "stay_id", "subject_id", "hadm_id", "intime", "outtime", "first_careunit",
        F.round("los", 4).alias("los_days"),
        F.col("anchor_age").alias("age"),
        "gender", "dod", "deathtime", "admittime", "admission_type", "race", "hospital_expire_flag",
        elapsed_hours("admittime", "intime").alias("pre_icu_hours"),
    )
    return anchor_windows(out, **windows).select(*COHORT_COLUMNS)


def first_outcomes(inputevents: DataFrame, procedureevents: DataFrame,
                   vaso_items=presets.VASOPRESSOR_ITEMS, intub_items=presets.INTUBATION_ITEMS,
                   rrt_items=presets.DIALYSIS_ITEMS) -> DataFrame:
    """Earliest outcome times per stay over the whole tables, with no time bound.

    One scan per event table; conditional minimums share the procedure scan. The aggregation
    runs partially on the map side, so a stay with many events costs one row per task.
    """
    vaso = (inputevents.where(F.col("itemid").isin(vaso_items) & (F.col("amount") > 0))
            .groupBy("stay_id").agg(F.min("starttime").alias("vaso_start")))
    proc = (procedureevents.where(F.col("itemid").isin(list(intub_items) + list(rrt_items)))
            .groupBy("stay_id").agg(
                F.min(F.when(F.col("itemid").isin(intub_items), F.col("starttime"))).alias("intub_start"),
                F.min(F.when(F.col("itemid").isin(rrt_items), F.col("starttime"))).alias("rrt_start"),
            ))
    return vaso.join(proc, "stay_id", "full_outer")


OUTCOME_COLUMNS = ["vaso_start", "intub_start", "rrt_start", "deathtime"]


def attach_outcomes(cohort: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join first outcome times onto the cohort, flag exclusion and label."""
    df = cohort.join(outcomes, "stay_id", "left")
    excluded = F.lit(False)
    positive = F.lit(False)
    for c in OUTCOME_COLUMNS:
        excluded = excluded | in_left_open(c, "intime", "obs_end")
        positive = positive | in_left_open(c, "pred_start", "pred_end")
    return df.withColumns({"excluded": excluded, "label": positive.cast("int")})


LABEL_COLUMNS = ["stay_id", "subject_id", "hadm_id", "intime", "obs_end", "pred_start", "pred_end",
                 "vaso_start", "intub_start", "rrt_start", "deathtime", "label"]


def horizon_labels(cohort: DataFrame, inputevents: DataFrame, procedureevents: DataFrame) -> DataFrame:
    """Labelled cohort: stays whose first outcome lies in the observation window are dropped;
    label 1 when any first outcome lies in the prediction window."""
    flagged = attach_outcomes(cohort, first_outcomes(inputevents, procedureevents))
    return flagged.where(~F.col("excluded")).select(*LABEL_COLUMNS)


def outcome_summary(cohort: DataFrame, inputevents: DataFrame, procedureevents: DataFrame) -> DataFrame:
    """Per care unit and admission type: size, exclusions, positives and first-outcome mix."""
    flagged = attach_outcomes(cohort, first_outcomes(inputevents, procedureevents))
    kept_pos = (~F.col("excluded")) & (F.col("label") == 1)

    def cnt(cond):
        return F.count_if(cond)

    agg = flagged.groupBy("first_careunit", "admission_type").agg(
        F.count(F.lit(1)).alias("stays"),
        cnt(F.col("excluded")).alias("excluded"),
        cnt(kept_pos).alias("positives"),
        *[cnt(kept_pos & in_left_open(c, "pred_start", "pred_end")).alias(a)
          for c, a in [("deathtime", "death"), ("vaso_start", "vaso"), ("intub_start", "intub"),
                       ("rrt_start", "rrt")]],
    )
    return agg.select(
        "first_careunit", "admission_type", "stays", "excluded",
        (F.col("stays") - F.col("excluded")).alias("kept"), "positives",
        F.when(F.col("stays") - F.col("excluded") > 0,
               F.col("positives") / (F.col("stays") - F.col("excluded"))).alias("prevalence"),
        "death", "vaso", "intub", "rrt",
    )
