"""Observation-window features per cohort stay.

Every block is computed in long form (entity, measure, statistic) with partial aggregation,
then pivoted to one row per stay and left-joined onto the cohort spine. The cohort side of
each interval join has one row per stay, so it is small relative to the events; AQE turns
the join into a broadcast join when its runtime size allows and splits skewed keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import between_closed, clamp, literal_map


def window_events(events: DataFrame, cohort: DataFrame, key: str, ts: str,
                  cohort_cols: tuple[str, ...] = ("stay_id", "intime", "obs_end")) -> DataFrame:
    """Interval join: events of the same key whose time lies in [intime, obs_end].

    The cohort side has one row per stay. Spark broadcasts it if it is small enough, and otherwise
    splits the events of a stay that holds a large share of them.
    """
    spine = cohort.select(*dict.fromkeys([key, *cohort_cols]))
    return events.join(spine, key, "inner").where(between_closed(ts, "intime", "obs_end"))


# ---------------------------------------------------------------- vitals

def vital_long(chartevents: DataFrame, cohort: DataFrame, items=presets.VITAL_ITEMS,
               ranges=presets.CLIP_RANGES) -> DataFrame:
    """Per stay and vital: mean, min, max, sample std, first, last, delta and count.

    Fahrenheit readings are converted to Celsius and merged into temp_c before clamping.
    First and last follow charttime, ties broken by value so the result is deterministic.
    """
    ev = chartevents.where(F.col("itemid").isin(list(items)) & F.col("valuenum").isNotNull()) \
        .select("stay_id", "itemid", "charttime", "valuenum")
    ev = window_events(ev, cohort, "stay_id", "charttime")
    raw_name = literal_map(items)[F.col("itemid")]
    is_f = raw_name == F.lit("temp_f")
    value = F.when(is_f, (F.col("valuenum") - 32.0) * 5.0 / 9.0).otherwise(F.col("valuenum"))
    name = F.when(is_f, F.lit("temp_c")).otherwise(raw_name)
    ev = ev.select("stay_id", "charttime", name.alias("vital"), value.alias("v"))
    lo = literal_map({k: float(v[0]) for k, v in ranges.items()})[F.col("vital")]
    hi = literal_map({k: float(v[1]) for k, v in ranges.items()})[F.col("vital")]
    ev = ev.withColumn("v", F.when(lo.isNull(), F.col("v")).otherwise(clamp(F.col("v"), lo, hi)))
    order = F.struct("charttime", "v")
    stats = ev.groupBy("stay_id", "vital").agg(
        F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("std"),
        F.min_by("v", order).alias("first"), F.max_by("v", order).alias("last"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    return stats.withColumn("delta", F.col("last") - F.col("first"))


def vital_columns(vitals=presets.VITALS, stats=presets.VITAL_STATS) -> list[str]:
    cols = [f"{v}_{s}" for s in stats for v in vitals]
    return cols + [f"{v}_was_missing" for v in vitals]


def vital_features(chartevents: DataFrame, cohort: DataFrame, vitals=presets.VITALS,
                   stats=presets.VITAL_STATS) -> DataFrame:
    """One row per cohort stay: <vital>_<stat> for every vital and statistic, NULL when the
    stay has no reading (n_obs too), plus <vital>_was_missing flags."""
    long = vital_long(chartevents, cohort)
    wide = long.groupBy("stay_id").pivot("vital", list(vitals)).agg(
        *[F.first(s).alias(s) for s in stats])
    out = cohort.select("stay_id").join(wide, "stay_id", "left")
    return out.select(
        "stay_id",
        *[F.col(f"{v}_{s}").alias(f"{v}_{s}") for s in stats for v in vitals],
        *[F.col(f"{v}_mean").isNull().cast("int").alias(f"{v}_was_missing") for v in vitals],
    )


def gcs_total(vitals: DataFrame, parts=("gcs_eye_mean", "gcs_motor_mean", "gcs_verb_mean"),
              name: str = "gcs_total_mean") -> DataFrame:
    """Total coma score: the NULL-propagating sum of the component means."""
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    return vitals.select("stay_id", total.alias(name))


# ---------------------------------------------------------------- labs

def lab_columns(labs=presets.LAB_ITEMS) -> list[str]:
    names = list(labs.values())
    return [f"lab_{n}" for n in names] + [f"lab_{n}_was_missing" for n in names]


def lab_features(labevents: DataFrame, cohort: DataFrame, labs=presets.LAB_ITEMS) -> DataFrame:
    """Last value of each lab drawn in each stay's own observation window.

    Labs are keyed by admission, so events join the cohort on hadm_id and are then
    aggregated per stay: two stays of one admission each use their own window.
    The latest charttime wins; ties go to the largest labevent_id.
    """
    ev = labevents.where(F.col("itemid").isin(list(labs)) & F.col("valuenum").isNotNull()
                         & F.col("hadm_id").isNotNull()) \
        .select("hadm_id", "labevent_id", "itemid", "charttime", "valuenum")
    ev = window_events(ev, cohort, "hadm_id", "charttime",
                       cohort_cols=("hadm_id", "stay_id", "intime", "obs_end"))
    last = ev.groupBy("stay_id", "itemid").agg(
        F.max_by("valuenum", F.struct("charttime", "labevent_id")).alias("value"))
    wide = last.groupBy("stay_id").pivot("itemid", list(labs)).agg(F.first("value"))
    out = cohort.select("stay_id").join(wide, "stay_id", "left")
    return out.select(
        "stay_id",
        *[F.col(str(code)).cast("double").alias(f"lab_{n}") for code, n in labs.items()],
        *[F.col(str(code)).isNull().cast("int").alias(f"lab_{n}_was_missing")
          for code, n in labs.items()],
    )


# ---------------------------------------------------------------- fluids and vasopressors

def input_window_totals(inputevents: DataFrame, cohort: DataFrame,
                        vaso_items=presets.VASOPRESSOR_ITEMS, unit: str = presets.FLUID_UNIT) -> DataFrame:
    """One scan of inputevents in the window: fluid input total and vasopressor exposure."""
    ev = inputevents.where((F.col("amountuom") == unit) | F.col("itemid").isin(vaso_items)) \
        .select("stay_id", "itemid", "starttime", "amount", "amountuom", "rate")
    ev = window_events(ev, cohort, "stay_id", "starttime")
    is_vaso = F.col("itemid").isin(vaso_items) & (F.col("amount") > 0)
    return ev.groupBy("stay_id").agg(
        F.sum(F.when(F.col("amountuom") == unit, F.col("amount"))).alias("total_input_ml"),
        F.count_if(F.col("amountuom") == unit).alias("n_input"),
        F.count_if(is_vaso).alias("n_vaso"),
        F.max(F.when(is_vaso, F.col("rate"))).alias("vaso_max_rate"),
    )


def urine_window_totals(outputevents: DataFrame, cohort: DataFrame,
                        items=presets.URINE_ITEMS) -> DataFrame:
    ev = outputevents.where(F.col("itemid").isin(items)).select("stay_id", "charttime", "value")
    ev = window_events(ev, cohort, "stay_id", "charttime")
    return ev.groupBy("stay_id").agg(F.sum("value").alias("total_urine_ml"),
                                     F.count(F.lit(1)).alias("urine_n_obs"))


FLUID_COLUMNS = ["total_input_ml", "total_urine_ml", "urine_n_obs", "fluid_balance_ml",
                 "urine_rate_ml_hr", "fluid_negative_flag", "oliguria_flag"]
VASO_COLUMNS = ["vaso_flag", "vaso_max_rate"]


def flow_balance(df: DataFrame, hours: float = presets.OBS_HOURS,
                 low_rate: float = presets.OLIGURIA_RATE) -> DataFrame:
    """Balance = in - out with NULL as 0; rate = out / hours keeping NULL; two flags."""
    bal = F.coalesce(F.col("total_input_ml"), F.lit(0.0)) - F.coalesce(F.col("total_urine_ml"), F.lit(0.0))
    rate = F.col("total_urine_ml") / F.lit(float(hours))
    return df.withColumns({
        "fluid_balance_ml": bal,
        "urine_rate_ml_hr": rate,
        "fluid_negative_flag": (bal < 0).cast("int"),
        "oliguria_flag": F.coalesce(rate < low_rate, F.lit(False)).cast("int"),
    })


def fluid_features(inputevents: DataFrame, outputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    inp = input_window_totals(inputevents, cohort)
    uri = urine_window_totals(outputevents, cohort)
    df = cohort.select("stay_id").join(inp, "stay_id", "left").join(uri, "stay_id", "left")
    df = df.withColumn("total_input_ml",
                       F.when(F.col("n_input") > 0, F.col("total_input_ml")))
    return flow_balance(df).select("stay_id", *FLUID_COLUMNS)


def vasopressor_features(inputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    inp = input_window_totals(inputevents, cohort)
    df = cohort.select("stay_id").join(inp, "stay_id", "left")
    return df.select(
        "stay_id",
        (F.coalesce(F.col("n_vaso"), F.lit(0)) > 0).cast("int").alias("vaso_flag"),
        F.coalesce(F.col("vaso_max_rate"), F.lit(0.0)).alias("vaso_max_rate"),
    )


def fluid_and_vaso_features(inputevents: DataFrame, outputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Fluid and vasopressor blocks from a single windowed inputevents scan."""
    inp = input_window_totals(inputevents, cohort)
    uri = urine_window_totals(outputevents, cohort)
    df = cohort.select("stay_id").join(inp, "stay_id", "left").join(uri, "stay_id", "left")
    df = df.withColumn("total_input_ml", F.when(F.col("n_input") > 0, F.col("total_input_ml")))
    df = flow_balance(df)
    return df.select(
        "stay_id", *FLUID_COLUMNS,
        (F.coalesce(F.col("n_vaso"), F.lit(0)) > 0).cast("int").alias("vaso_flag"),
        F.coalesce(F.col("vaso_max_rate"), F.lit(0.0)).alias("vaso_max_rate"),
    )


# ---------------------------------------------------------------- static and calendar

STATIC_COLUMNS = ["age", "pre_icu_hours", "los_days", "gender_male", "emergency_flag",
                  *presets.CARE_UNITS]


def static_features(cohort: DataFrame, units=presets.CARE_UNITS,
                    emergency_pattern: str = presets.EMERGENCY_PATTERN) -> DataFrame:
    """Demographic and admission flags; care-unit one-hots match the value exactly."""
    return cohort.select(
        "stay_id", "age", "pre_icu_hours", "los_days",
        F.coalesce(F.col("gender") == F.lit("M"), F.lit(False)).cast("int").alias("gender_male"),
        F.coalesce(F.col("admission_type").rlike(emergency_pattern), F.lit(False)).cast("int")
        .alias("emergency_flag"),
        *[F.coalesce(F.col("first_careunit") == F.lit(v), F.lit(False)).cast("int").alias(k)
          for k, v in units.items()],
    )


def calendar_columns(ts: Column | str, prefix: str = "admit_") -> list[Column]:
    """Hour, weekday (Monday = 0), month, weekend and night flags of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(ts)
    wd = F.weekday(ts)
    return [
        hour.alias(f"{prefix}hour"),
        wd.alias(f"{prefix}weekday"),
        F.month(ts).alias(f"{prefix}month"),
        wd.isin(5, 6).cast("int").alias("is_weekend"),
        ((hour == 23) | (hour <= 6)).cast("int").alias("is_night"),
    ]


def log1p_floor(col: str) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL."""
    x = F.col(col)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double")))
